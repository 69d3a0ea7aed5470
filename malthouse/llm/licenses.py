"""Find license notices in texts. No Python runs on the executors, and no text is shuffled.

Texts are cut into overlapping windows of word shingles, and notices into probes so short that, wherever one
occurs, some window holds all of it. A window retrieves the probes with which it shares a MinHash band. The
text around it is then checked exactly for the share of the notice's shingles that it contains.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    broadcast,
    ceil,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    rank,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from malthouse.llm.license_notices import NOTICES, LicenseNotice
from malthouse.operators.frames import literal_frame

# The band index is broadcast, so it may have no more rows than this: some tens of megabytes.
MAX_INDEX_ROWS = 1_000_000


@dataclass(frozen=True)
class ScanSettings:
    """What counts as a match, and how surely it is retrieved. ``window`` and ``stride`` count shingles."""

    min_containment: float = 0.8
    miss_probability: float = 1e-4
    shingle_words: int = 3
    window: int = 6
    stride: int = 4
    band_rows: int = 1

    def __post_init__(self):
        if not (
            0 < self.stride < self.window
            and 0 < self.min_containment <= 1
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Windows must overlap, and shares and probabilities must lie between 0 and 1."
            )

    @property
    def probe(self) -> int:
        """The most consecutive shingles that are sure to lie within one window."""
        return self.window - self.stride + 1

    def least_similarity(self, shingles: int) -> float:
        """The Jaccard similarity that some probe and window reach when a notice of this length matches.

        Of the shingles that are left in place, the best probe has at least the average.
        """
        shared = math.ceil(
            self.min_containment * shingles / math.ceil(shingles / self.probe) - 1e-9
        )
        return shared / (self.window + min(shingles, self.probe) - shared)

    def bands(self, shingles: int) -> int:
        """The fewest bands with which that probe and window fail to collide with at most ``miss_probability``."""
        one_band = self.least_similarity(shingles) ** self.band_rows
        return math.ceil(math.log(self.miss_probability) / math.log1p(-one_band))


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Give one row per document and license found: ``doc_id``, ``license``, ``containment`` and ``near_word``.

    Words are runs of letters and digits in lower case, so punctuation, comment marks and line breaks do not
    matter. ``containment`` is the share of a notice's distinct shingles in one stretch of the text, which lies
    at about word number ``near_word``. Within a family only the closest notices are reported.

    Null and empty texts match nothing, and texts of any length are scanned whole. Rows that share an id, null
    included, are reported as one document. Other columns are ignored, and an empty table gives an empty result.
    """
    numbered = [
        {"notice_no": number, **notice._asdict()}
        for number, notice in enumerate(notices)
    ]
    schema = "notice_no int, license string, family string, text string"
    templates = _with_shingles(
        literal_frame(documents.sparkSession, numbered, schema), settings
    )
    bands = _compute_band_count(
        [row[0] for row in templates.select(array_size("shingles")).collect()], settings
    )

    probes = _compute_band_keys(
        templates, settings.probe, settings.probe, bands, settings.band_rows
    )
    index = probes.select("band_key", "notice_no", col("start").alias("offset"))
    wording = templates.withColumns(
        {"length": size("shingles"), "wanted": array_distinct("shingles")}
    )

    texts = _with_shingles(documents.select("doc_id", "text"), settings)
    hits = (
        _compute_band_keys(
            texts, settings.window, settings.stride, bands, settings.band_rows
        )
        .join(broadcast(index), "band_key")
        .join(broadcast(wording.drop("shingles")), "notice_no")
    )
    return _select_best_matches(_verify_candidates(hits, settings))


def _compute_band_count(lengths: Sequence[int | None], settings: ScanSettings) -> int:
    if not lengths or not all(lengths):
        raise ValueError(
            f"A scan needs notices, each of at least {settings.shingle_words} words."
        )
    bands = max(map(settings.bands, lengths))
    if (
        bands * sum(math.ceil(length / settings.probe) for length in lengths)
        > MAX_INDEX_ROWS
    ):
        raise ValueError(
            "These notices are too many to broadcast. Scan for a few families at a time."
        )
    return bands


def _with_shingles(rows: DataFrame, settings: ScanSettings) -> DataFrame:
    """Replace ``text`` by the hashes of its ``shingles`` in order; null if it is too short to have one."""
    words = rows.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    last = size("words") - settings.shingle_words

    def shingle(first: Column) -> Column:
        return xxhash64(
            *(get("words", first + step) for step in range(settings.shingle_words))
        )

    shingles = when(last >= 0, transform(sequence(lit(0), last), shingle))
    return words.withColumn("shingles", shingles).drop("text", "words")


def _compute_band_keys(
    rows: DataFrame, width: int, stride: int, bands: int, band_rows: int
) -> DataFrame:
    """One row per window and band, with the window's ``start`` and its ``band_key``.

    Windows and bands are exploded rather than mapped over, which compiles to two nested loops that copy nothing.
    """
    last = array_size("shingles") - 1
    members = {
        f"member_{step}": get("shingles", least(col("start") + step, last))
        for step in range(width)
    }

    def min_hash(row: int) -> Column:
        return least(
            *(
                xxhash64(col(member).bitwiseXOR(col("band") * band_rows + row))
                for member in members
            )
        )

    return (
        rows.withColumn("start", explode(sequence(lit(0), last, lit(stride))))
        .withColumns(members)
        .withColumn("band", explode(sequence(lit(0).cast("long"), lit(bands - 1))))
        .withColumn("band_key", xxhash64(*map(min_hash, range(band_rows))))
        .drop("band", *members)
    )


def _verify_candidates(hits: DataFrame, settings: ScanSettings) -> DataFrame:
    """The hits around which the notice is really there. The stretch leaves room for inserted words."""
    slack = settings.window + ceil(col("length") * (1 - settings.min_containment)).cast(
        "int"
    )
    aligned = col("start") - col("offset")
    stretch = F.slice(
        "shingles", greatest(aligned - slack, lit(0)) + 1, col("length") + 2 * slack
    )
    return hits.select(
        "doc_id",
        "license",
        "family",
        (size(array_intersect(stretch, "wanted")) / size("wanted")).alias(
            "containment"
        ),
        greatest(aligned, lit(0)).cast("long").alias("near_word"),
    ).filter(col("containment") >= settings.min_containment)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_first = F.min(
        struct((-col("containment")).alias("rank"), "containment", "near_word")
    )
    return (
        matches.groupBy("doc_id", "family", "license")
        .agg(best_first.alias("best"))
        .withColumn(
            "place",
            rank().over(Window.partitionBy("doc_id", "family").orderBy("best.rank")),
        )
        .filter(col("place") == 1)
        .select("doc_id", "license", "best.containment", "best.near_word")
    )
