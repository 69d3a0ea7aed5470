"""Strict and lossless handling of JSON text.

``from_json`` alone is unsuitable for a raw layer: it ignores trailing content after the first value and
reformats the values it returns as strings (``12.50`` becomes ``12.5``). This module uses it for validation,
then splits the validated text with regexes to preserve values verbatim.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from malthouse.functions.expressions import evaluate_once

# Raise the limits of Spark's JSON parser, which treats valid JSON that exceeds them as malformed.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_JSON_WHITESPACE = " \t\r\n"
# Possessive quantifiers prevent backtracking, so matching is linear and long inputs cannot overflow the stack.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"[-0-9][-+.0-9eE]*+"
# Valid JSON never contains this character unescaped, so it is safe to use as a marker.
_SENTINEL = "\x01"


def _split_at_nested_values(text: Column) -> Column:
    """Split a valid array or object before and after each direct child array or object, whatever its depth.

    The children end up at odd indexes. Depth is computed without parsing: if it is the n-th bracket overall,
    the k-th opening bracket leads to depth 2k - n, and the k-th closing bracket to depth n - 2k.
    """
    delimited = regexp_replace(
        text,
        rf'\G((?:[^\[\]{{}}"]++|{_STRING_PATTERN})*+)([\[\]{{}}])',
        f"$1{_SENTINEL}$2{_SENTINEL}",
    )

    def find_boundaries(tokens: Column) -> Column:
        bracket_numbers = sequence(lit(1), shiftright(size(tokens), 1))
        opening = F.filter(
            bracket_numbers, lambda n: get(tokens, 2 * n - 1).isin("[", "{")
        )
        closing = F.filter(
            bracket_numbers, lambda n: get(tokens, 2 * n - 1).isin("]", "}")
        )
        starts = transform(
            F.filter(opening, lambda n, index: 2 * (index + 1) - n == 2),
            lambda n: 2 * n - 1,
        )
        ends = transform(
            F.filter(closing, lambda n, index: n - 2 * (index + 1) == 1),
            lambda n: 2 * n,
        )
        return sort_array(concat(starts, ends, array(size(tokens))))

    def join_tokens(tokens: Column, ends: Column) -> Column:
        def build_segment(end: Column, segment_index: Column) -> Column:
            start = coalesce(get(ends, segment_index - 1), lit(0))
            return array_join(
                transform(sequence(start, end - 1), lambda index: get(tokens, index)),
                "",
            )

        return transform(ends, build_segment)

    return evaluate_once(
        split(delimited, _SENTINEL),
        lambda tokens: evaluate_once(
            find_boundaries(tokens), lambda ends: join_tokens(tokens, ends)
        ),
    )


def parse_array(text: Column, *fields: str) -> Column:
    """Parse exactly one JSON array of objects, reading ``fields`` as strings. Return null for any other input."""
    # Wrap the text in two hash-based guards that it cannot contain. Both parse at their expected positions
    # only if the text is exactly one complete value.
    digest = xxhash64(text).cast("string")
    guard = concat(lit('[{"_seal":"'), digest, lit('"}]'))
    wrapped = concat(
        lit('{"parts":['), guard, lit(","), text, lit(","), guard, lit("]}")
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        leading_guard, elements, trailing_guard = (
            get(parsed["parts"], index) for index in range(3)
        )
        guards_match = concat(
            leading_guard["_seal"], trailing_guard["_seal"]
        ) == array_repeat(digest, 2)
        is_valid = (
            parsed["fault"].isNull() & (size(parsed["parts"]) == 3) & guards_match
        )
        return when(
            is_valid & forall(elements, lambda element: element.isNotNull()), elements
        )

    fields_ddl = ", ".join(f"{name}: string" for name in ("_seal", *fields))
    return evaluate_once(
        from_json(
            wrapped,
            f"parts array<array<struct<{fields_ddl}>>>, fault string",
            _STRICT_JSON_OPTIONS,
        ),
        validate_and_unwrap,
    )


def object_count(text: Column) -> Column:
    """Return the element count if the text is exactly one JSON array of objects, otherwise null."""
    return array_size(parse_array(text))


def _starts_with_object(text: Column) -> Column:
    return text.rlike(rf"^[{_JSON_WHITESPACE}]*+\{{")


def parse_line(line: Column, *fields: str) -> Column:
    """Parse a line like ``parse_array``, but also accept a single top-level object."""
    starts_with_object = _starts_with_object(line)
    objects = parse_array(
        when(starts_with_object, concat(lit("["), line, lit("]"))).otherwise(line),
        *fields,
    )
    return evaluate_once(
        objects, lambda parsed: when((size(parsed) == 1) | ~starts_with_object, parsed)
    )


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object."""
    return _starts_with_object(text) & parse_line(text).isNotNull()


def split_objects(text: Column) -> Column:
    """Split an already validated JSON array of objects into the raw text of each element."""
    return F.filter(_split_at_nested_values(text), lambda _, index: index % 2 == 1)


def line_objects(line: Column) -> Column:
    """Return the raw text of each object if the line is one object or one array of objects, otherwise null."""
    singleton_array = array(btrim(line, lit(_JSON_WHITESPACE)))
    return (
        when(parse_line(line).isNull(), None)
        .when(_starts_with_object(line), singleton_array)
        .otherwise(split_objects(line))
    )


def _rewrite_object(
    text: Column, flat: Callable[[Column], Column], nested: Callable[[Column], Column]
) -> Column:
    """Apply ``nested`` to a valid object's child arrays and objects, and ``flat`` to the text around them."""
    segments = transform(
        _split_at_nested_values(text),
        lambda segment, index: when(index % 2 == 1, nested(segment)).otherwise(
            flat(segment)
        ),
    )
    return when(text.rlike(r"^[^{]*+\{[^\[{]*+\z"), flat(text)).otherwise(
        array_join(segments, "")
    )


def parse_object(text: Column, schema: StructType | str) -> Column:
    """Parse a valid object into string and boolean fields, preserving the raw text of non-string values.

    Numbers, arrays and objects are quoted first so that the parser cannot reformat them.
    """
    quoted = _rewrite_object(
        text,
        flat=lambda segment: regexp_replace(
            segment,
            rf'\G((?:[^-0-9"]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})',
            '$1"$2"',
        ),
        nested=lambda segment: concat(
            lit('"'), regexp_replace(segment, r'["\\]', r"\\$0"), lit('"')
        ),
    )
    return from_json(
        quoted, schema, {**UNLIMITED_JSON_OPTIONS, "allowUnquotedControlChars": "true"}
    )


def ascii_line(text: Column) -> Column:
    """Format a JSON object as a single line with non-ASCII characters escaped."""

    def escape_non_ascii(line: Column) -> Column:
        # Serialize the line as a JSON string to escape non-ASCII characters, then undo the extra quoting.
        escaped = to_json(array(line), {"writeNonAsciiCharacterAsCodePoint": "true"})
        for search, replacement in (
            (r"\\", _SENTINEL),
            (r"\"", '"'),
            (_SENTINEL, "\\"),
        ):
            escaped = replace(escaped, lit(search), lit(replacement))
        return when(octet_length(line) == length(line), line).otherwise(
            btrim(escaped, lit('["]'))
        )

    return evaluate_once(regexp_replace(text, r"[\t\r\n]", " "), escape_non_ascii)


def object_shape(text: Column) -> Column:
    """Return a valid object's shape: string values are emptied and other values reduced to their first character."""
    member_pattern = (
        rf'({_STRING_PATTERN})\s*+:\s*+(?=([^"])?)(?:{_STRING_PATTERN}|[^,}}]++)'
    )
    collapsed = _rewrite_object(
        text,
        flat=lambda segment: segment,
        nested=lambda segment: substring(segment, 1, 1),
    )
    return regexp_replace(collapsed, member_pattern, '$1:"$2"')


def field_names(shape: Column) -> Column:
    """Return the distinct field names in an ``object_shape`` result."""
    return array_distinct(json_object_keys(shape))


def member_types(shape: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each member of a shape. Duplicate keys keep their last value."""

    def infer_type(member: Column) -> Column:
        first_char = substring(member["value"], 1, 1)
        json_type = (
            when(first_char == "", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char == "n", "null")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(member["key"].alias("field_name"), json_type.alias("json_type"))

    def deduplicate_by_key(members: Column) -> Column:
        return F.filter(
            members,
            lambda member, index: array_position(members["key"], member["key"])
            == index + 1,
        )

    reversed_members = reverse(map_entries(from_json(shape, "map<string, string>")))
    return transform(evaluate_once(reversed_members, deduplicate_by_key), infer_type)
