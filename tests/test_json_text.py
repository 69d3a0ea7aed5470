"""The JSON expressions against Python's own parser. All texts, the corrupted ones too, are made up for the tests."""

import json
from random import Random

from malthouse.functions.json_text import (
    ascii_line,
    line_objects,
    member_types,
    object_shape,
    parse_line,
    parse_object,
)
from tests.awkward import BROKEN_JSON, TRAILED_JSON
from tests.support import evaluate_expression

TRICKY_TEXTS = [
    "",
    "a",
    '"',
    "\\",
    '\\"',
    "},{",
    "]",
    ": 12,",
    "é\U0001f37a",
    "\x01\n",
    "$1",
    "\\u00e9",
    "_seal",
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    list: "array",
    dict: "object",
}


def random_value(rng: Random, depth: int):
    scalars = [None, True, False, -3, 2.5e-9, *TRICKY_TEXTS]
    if depth == 0 or rng.random() < 0.6:
        return rng.choice(scalars)
    return rng.choice(
        [
            random_object(rng, depth - 1),
            [random_value(rng, depth - 1) for _ in range(2)],
        ]
    )


def random_object(rng: Random, depth: int = 3) -> dict:
    return {
        key: random_value(rng, depth)
        for key in rng.sample(TRICKY_TEXTS, rng.randrange(5))
    }


def to_random_format_json(rng: Random, value) -> str:
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1, "\t"])
    )


def random_json_objects() -> list[str]:
    rng, nested = Random(3), {"a": 1}
    for _ in range(14):
        nested = {"a": [nested], "b": 2}
    return [
        to_random_format_json(rng, value)
        for value in [nested, *(random_object(rng) for _ in range(300))]
    ]


def reference_parse_objects(line: str) -> list | None:
    try:
        value = json.loads(line)
    except ValueError:
        return None
    elements = value if isinstance(value, list) else [value]
    return elements if all(isinstance(element, dict) for element in elements) else None


def test_line_objects_matches_python_json_parser():
    rng, texts = Random(4), random_json_objects()
    valid = [
        *texts,
        *(
            f" [{' , '.join(texts[start : start + start % 4])}]\r"
            for start in range(100)
        ),
        f"[{texts[0]}]",
    ]
    mutation_points = [(text, rng.randrange(len(text))) for text in valid * 3]
    mutated = [
        text[:pos] + rng.choice(["", *'",:[]{} ']) + text[pos + 1 :]
        for text, pos in mutation_points
    ]
    lines = [
        *valid,
        *mutated,
        *filter(None, BROKEN_JSON),
        *TRAILED_JSON,
        '[{}],[{"_seal":"0"}]]',
    ]

    extracted = evaluate_expression(line_objects, lines)
    parsed = {
        line: None if texts is None else [json.loads(text) for text in texts]
        for line, texts in extracted.items()
    }
    assert parsed == {line: reference_parse_objects(line) for line in lines}


def test_parse_line_returns_null_when_parsed_field_is_malformed():
    cases = dict.fromkeys(
        [
            '{"id": "a\\q}',
            '{"id": "a\t, "b": 1}',
            '{"id": [1 2]}',
            '[{"id": {"a" 1}]',
            '{"id": 01}',
        ]
    )
    cases |= {
        '{"id": 1, "id": "b"}': ["b"],
        '[{"id": [null]}, {"ID": "a"}]': ["[null]", None],
        "[]": [],
    }
    assert (
        evaluate_expression(lambda line: parse_line(line, "id")["id"], cases) == cases
    )


def test_parse_object_preserves_raw_text_of_non_string_values():
    values = [
        "12.50",
        "-0",
        "1E+3",
        "0.10000000000000000000001",
        "true",
        '[1.0, "a\\"]" ]',
        '{ "b": {"c":\t2.0} }',
    ]
    cases = {
        f'{{"x": ": 1,", "a": {value}, "ok": true}}': (value, True) for value in values
    }
    cases |= {
        '{"a": "\\u00e9\\n", "ok": "true"}': ("é\n", None),
        '{"ok": [true], "A": 1, "a": null}': (None, None),
    }
    assert (
        evaluate_expression(
            lambda text: parse_object(text, "a string, ok boolean"), cases
        )
        == cases
    )


def test_ascii_line_round_trips_as_printable_ascii():
    for text, line in evaluate_expression(ascii_line, random_json_objects()).items():
        assert line.isascii() and line.isprintable()
        assert json.loads(line) == json.loads(text)


def test_member_types_uses_last_value_for_duplicate_keys():
    texts = [*random_json_objects(), '{"a": 1, "\\u0061": [], "b": null}']
    for text, members in evaluate_expression(
        lambda text: member_types(object_shape(text)), texts
    ).items():
        expected = [
            (key, JSON_TYPES.get(type(value), "null"))
            for key, value in json.loads(text).items()
        ]
        assert sorted(members) == sorted(expected)
