"""Pagination logic for the listing API.

The listing is split into feeds. Each feed is read from page 1 up to its first empty page, using the first
successful attempt for each page. Sources only supply raw responses; this module selects the ones to use,
across all runs and feeds at once.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    from_json,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from malthouse.functions.expressions import sum_where
from malthouse.functions.json_text import (
    UNLIMITED_JSON_OPTIONS,
    parse_array,
    split_objects,
)
from malthouse.functions.text import is_void, strip
from malthouse.operators.joins import broadcast_if_small, lookup_join
from malthouse.operators.ordered import range_partition_id, running_total
from malthouse.operators.runs import filter_runs, collect_run_ids
from malthouse.storage.scratch import checkpoint

FEED_KEY = ("run_id", "feed_id")
PAGE_KEY = (*FEED_KEY, "page")
MIN_ERROR_STATUS = 400
# Target number of records per ingestion task: about 128 MB of text.
RECORDS_PER_PARTITION = 300_000


@dataclass(frozen=True)
class FetchOptions:
    """Request and retry settings. Backoff is linear: the failed attempt's number times ``backoff_seconds``."""

    page_size: int = 200
    timeout_seconds: float = 30
    max_tries: int = 3
    backoff_seconds: float = 2

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.max_tries < 1:
            raise ValueError("page_size and max_tries must be at least 1")


class PageSource(Protocol):
    """Interface for sources of listing API responses."""

    options: FetchOptions

    def responses(self, run_ids: Collection[str]) -> DataFrame:
        """Return one ``RESPONSE_SCHEMA`` row per request for the given runs. The result may be read repeatedly."""


@dataclass(frozen=True)
class RecordedSource:
    """Page source that replays previously recorded responses."""

    recording: DataFrame
    options: FetchOptions = FetchOptions()

    def responses(self, run_ids: Collection[str]) -> DataFrame:
        return filter_runs(self.recording, run_ids)


def _records_without_id() -> Column:
    """Count the missing or blank ``ids`` in a ``body``. JSON nulls are left to the silver quality checks."""
    # Only a variant distinguishes a missing id from a JSON null, so re-parse the few bodies with null or blank ids.
    variants = from_json("body", "array<struct<id: variant>>", UNLIMITED_JSON_OPTIONS)[
        "id"
    ]
    missing_ids = F.filter(
        variants, lambda value: value.isNull() | (strip(value.cast("string")) == "")
    )
    return when(exists("ids", is_void), array_size(missing_ids)).otherwise(0)


def _aggregate_page_responses(responses: DataFrame, options: FetchOptions) -> DataFrame:
    is_usable = col("attempt").between(1, options.max_tries) & (
        col("http_status") < MIN_ERROR_STATUS
    )
    parsed = responses.withColumn(
        "ids", when(is_usable, parse_array(col("body"), "id")["id"])
    )
    attempts = parsed.withColumns(
        {"record_count": array_size("ids"), "missing_id_count": _records_without_id()}
    )
    valid_attempt = when(col("record_count").isNotNull(), col("attempt"))
    aggs = [
        min_by(name, valid_attempt).alias(name)
        for name in ("attempt", "record_count", "missing_id_count")
    ]
    return attempts.groupBy(*PAGE_KEY).agg(*aggs)


def _find_end_pages(pages: DataFrame) -> DataFrame:
    """Return each feed's first page without records, and whether it was empty rather than failed or missing.

    The end page is either page 1 or follows a page with records. It is found with two aggregations, because
    scanning the pages in order would put an entire feed in a single task.
    """

    def build_candidate(page: Column, record_count: Column) -> Column:
        return struct(
            page.cast("long").alias("end_page"),
            record_count.cast("int").alias("record_count"),
        )

    page = col("page").cast("long")
    null = lit(None)
    candidates = array(
        build_candidate(page, col("record_count")),
        build_candidate(page + 1, null),
        build_candidate(lit(1), null),
    )
    return (
        pages.select(*FEED_KEY, inline(candidates))
        .filter(col("end_page") >= 1)
        .groupBy(*FEED_KEY, "end_page")
        .agg(F.max("record_count").alias("record_count"))
        .filter(coalesce("record_count", lit(0)) == 0)
        .groupBy(*FEED_KEY)
        .agg(
            F.min("end_page").alias("end_page"),
            min_by(col("record_count").isNotNull(), "end_page").alias("complete"),
        )
    )


@dataclass(frozen=True)
class Listing:
    """API responses for a set of runs, with a page index that excludes the response bodies.

    ``pages`` holds the ``attempt``, ``record_count`` and ``missing_id_count`` of each page's first successful
    response (null if there is none), plus the ``end_page`` and ``complete`` flag of its feed.
    """

    responses: DataFrame
    options: FetchOptions
    pages: DataFrame

    @classmethod
    def index(
        cls, responses: DataFrame, options: FetchOptions = FetchOptions()
    ) -> "Listing":
        """Build the page index by validating each response once and finding each feed's end page."""
        pages = checkpoint(_aggregate_page_responses(responses, options))
        return cls(
            responses,
            options,
            lookup_join(pages, _find_end_pages(pages), FEED_KEY, spread="page"),
        )

    def retry_outcomes(self) -> DataFrame:
        """Return the outcome of each requested page and whether sequential pagination would reach it."""
        record_count = col("record_count")
        num_attempts = coalesce("attempt", lit(self.options.max_tries))
        return self.pages.select(
            *PAGE_KEY,
            when(record_count > 0, "records")
            .when(record_count == 0, "empty")
            .otherwise("failed")
            .alias("outcome"),
            num_attempts.alias("tries"),
            (self.options.backoff_seconds * num_attempts * (num_attempts - 1) / 2)
            .cast("int")
            .alias("wait_seconds"),
            "record_count",
            col("page").between(1, col("end_page")).alias("reached"),
        )

    def payloads(self) -> DataFrame:
        """Return each run's ``record_count``, ``missing_id_count`` and first ``unanswered`` feed and page."""
        counts = [
            sum_where(name, _is_page_in_range()).alias(name)
            for name in ("record_count", "missing_id_count")
        ]
        unanswered = when(
            ~col("complete"), struct("feed_id", col("end_page").alias("page"))
        )
        return self.pages.groupBy("run_id").agg(
            *counts, F.min(unanswered).alias("unanswered")
        )

    def bodies(self, record_counts: Mapping[str, int]) -> DataFrame:
        """Return the pages holding the given runs' records, with their ``body``, range-partitioned in page order.

        Partition boundaries come from the page index, whose rows are unioned with the responses to select the
        successful attempts. The bodies are therefore read once and shuffled once, regardless of index size.
        """
        spark = self.pages.sparkSession
        request_key = [*PAGE_KEY, "attempt"]
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            sum(record_counts.values()) // RECORDS_PER_PARTITION,
        )
        pages = filter_runs(self._read_pages(), record_counts)
        responses = filter_runs(self.responses, record_counts).select(
            *request_key, "body"
        )
        unioned = responses.unionByName(pages, allowMissingColumns=True).withColumn(
            "part", range_partition_id(pages, PAGE_KEY, num_partitions)
        )
        record_count = F.max("record_count").over(
            Window.partitionBy("part", *request_key)
        )
        matched = unioned.repartitionById(num_partitions, "part").withColumn(
            "record_count", record_count
        )
        return matched.dropna(subset=["body", "record_count"]).drop("part")

    def records(self) -> DataFrame:
        """Return the records of all fully fetched runs, each with its page and ``item_no``."""
        return explode_page_records(
            _with_bodies(self._pages_of_complete_runs(), self.responses)
        )

    def numbered_records(self) -> DataFrame:
        """Return the records of all fully fetched runs, with a consecutive ``record_no`` within each run."""
        pages = running_total(
            self._pages_of_complete_runs(),
            ["run_id"],
            ["feed_id", "page"],
            col("record_count"),
        )
        record_no = col("running_total") - col("record_count") + col("item_no")
        records = explode_page_records(_with_bodies(pages, self.responses))
        return records.select(
            "run_id",
            record_no.alias("record_no"),
            "feed_id",
            "page",
            "item_no",
            "record",
        )

    def _read_pages(self) -> DataFrame:
        return self.pages.filter(_is_page_in_range()).select(
            *PAGE_KEY, "attempt", "record_count"
        )

    def _pages_of_complete_runs(self) -> DataFrame:
        complete_runs = self.payloads().filter(col("unanswered").isNull())
        return filter_runs(self._read_pages(), collect_run_ids(complete_runs))


def _with_bodies(pages: DataFrame, responses: DataFrame) -> DataFrame:
    request_key = [*PAGE_KEY, "attempt"]
    return responses.select(*request_key, "body").join(
        broadcast_if_small(pages), request_key
    )


def _is_page_in_range() -> Column:
    return (col("page") >= 1) & (col("page") < col("end_page"))


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode each page body into one row per element, with a 1-based ``item_no`` and its JSON text as ``record``."""
    elements = posexplode(split_objects(col("body"))).alias("item_no", "record")
    return (
        pages.select("*", elements)
        .withColumn("item_no", col("item_no") + 1)
        .drop("body")
    )
