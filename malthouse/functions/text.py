"""Cleaning rules for text.

Two definitions of whitespace are used. The silver layer only trims the space character (U+0020), so it
preserves tabs and non-breaking spaces. Payload validation and the dashboard filter strip all
Unicode whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
)

UNKNOWN = "unknown"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase, preserving nulls."""
    return lower(trim(text))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def is_void(text: Column | str) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return coalesce(strip(text), lit("")) == ""


def or_unknown(text: Column | str) -> Column:
    """Replace nulls and empty strings with ``unknown``."""
    return coalesce(nullif(text, lit("")), lit(UNKNOWN))


def slug(cleaned: Column | str) -> Column:
    """Convert a cleaned value to a directory name, replacing each sequence of ASCII whitespace with one ``_``."""
    return regexp_replace(or_unknown(cleaned), r"\s+", "_")


def strict_slug(raw: Column | str) -> Column:
    """Convert a raw value to a directory name: strip Unicode whitespace, lowercase and replace each space with ``_``."""
    return replace(lower(or_unknown(strip(raw))), lit(" "), lit("_"))
