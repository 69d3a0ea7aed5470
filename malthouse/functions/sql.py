"""DuckDB SQL versions of the text rules, used by the ``sql`` modules that define expected query results for tests."""


def clean(text: str) -> str:
    """Return SQL that trims spaces and converts to lowercase."""
    return f"lower(trim({text}, ' '))"


def blank(text: str) -> str:
    """Return SQL that checks whether a string is null, empty or only spaces."""
    return f"(coalesce(trim({text}, ' '), '') = '')"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return (
        rf"regexp_replace({text}, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g')"
    )


def or_unknown(text: str) -> str:
    """Return SQL that replaces nulls and empty strings with ``unknown``."""
    return f"coalesce(nullif({text}, ''), 'unknown')"


def slug(cleaned: str) -> str:
    """Return SQL that converts a cleaned value to a directory name."""
    return or_unknown(rf"regexp_replace({cleaned}, '[\t-\r ]+', '_', 'g')")


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is zero."""
    return f"(CAST({numerator} AS DOUBLE) / nullif({denominator}, 0))"


def parse_object_array(text: str) -> str:
    """Return SQL that parses a JSON array of objects into a list, yielding null for any other input."""
    elements = f"json_extract({text}, '$[*]')"
    only_objects = f"len(list_filter({elements}, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0"
    return f"""CASE WHEN json_valid({text}) THEN
        CASE WHEN json_type({text}) = 'ARRAY' AND {only_objects} THEN {elements} END END"""


def format_run_id(instant: str) -> str:
    """Return SQL that formats a timestamp as a run id."""
    return f"strftime(make_timestamp(epoch_us({instant})), '%Y%m%dT%H%M%SZ')"
