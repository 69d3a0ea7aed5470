"""Small corpora. All their texts are made up for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from malthouse.llm.corpus import SCHEMAS
from tests.support import frame

_SYLLABLES = "ka lo mi ren sa tu vel no pi dra é ü an or is".split()
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    key count size shard slot position epoch offset copies target words shingles start band node digest row item
    rank line line_no dropped score kept verdict held_out segment n_lines class_id row_key tokens _lane _queue
""".split()


def words(seed: object, count: int) -> list[str]:
    """Generate synthetic words, deterministic for a given seed."""
    rng = Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 60) -> str:
    """Generate a single line of synthetic words."""
    return " ".join(words(seed, count))


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    return frame(
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows],
        SCHEMAS["documents"],
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add placeholder string columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("in the way")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words on ASCII whitespace only."""
    return (text or "").encode().split()
