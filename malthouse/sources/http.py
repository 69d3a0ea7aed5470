"""Fetch the listing from the live API on the executors."""

import json
import time
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from malthouse.errors import FetchError
from malthouse.sources.paging import FEED_KEY, MIN_ERROR_STATUS, FetchOptions
from malthouse.sources.tables import RESPONSE_SCHEMA
from malthouse.storage.scratch import checkpoint, scratch_folder

# Takes a URL and a timeout in seconds. Returns (status, body), or (None, None) if there was no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]


def http_get(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Send a GET request (the default transport). A non-UTF-8 body counts as no response, so the page is retried."""
    request = Request(
        url, headers={"Accept": "application/json", "User-Agent": "malthouse"}
    )
    try:
        with urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8-sig")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, UnicodeDecodeError):
        return None, None


@dataclass(frozen=True)
class HttpSource:
    """Page source that fetches ``feeds``, a DataFrame of ``feed_id`` and ``url``, over HTTP.

    Feed lengths are unknown up front, so pages are fetched in rounds of blocks. One task reads a block
    sequentially, stopping at the first page without records. Each round doubles the number of blocks, up to
    ``max_blocks`` per feed, and skips feeds that have ended. All responses are persisted to the shared
    scratch directory, so downstream steps never call the API again.
    """

    feeds: DataFrame
    options: FetchOptions = FetchOptions()
    transport: Transport = http_get
    block_pages: int = 32
    max_blocks: int = 64
    parallel_requests: int = 16
    max_pages: int = 100_000_000

    def responses(self, run_ids: Collection[str]) -> DataFrame:
        spark = self.feeds.sparkSession
        responses_path = scratch_folder(spark, "responses")
        run_id = explode(lit(list(run_ids)).cast("array<string>")).alias("run_id")
        active_feeds = self.feeds.select(run_id, col("feed_id").cast("long"), "url")
        first_page, num_blocks = 1, 1
        while first_page <= self.max_pages:
            last_page = first_page + num_blocks * self.block_pages - 1
            self._fetch(active_feeds, first_page, last_page).write.mode(
                "append"
            ).parquet(responses_path)
            responses_df = spark.read.parquet(responses_path)
            unfinished_feeds = (
                responses_df.where((col("page") >= first_page) & col("has_records"))
                .groupBy(*FEED_KEY)
                .count()
                .where(col("count") == num_blocks * self.block_pages)
            )
            active_feeds = checkpoint(
                active_feeds.join(unfinished_feeds, list(FEED_KEY), "semi")
            )
            if active_feeds.isEmpty():
                return responses_df.drop("has_records")
            first_page = last_page + 1
            num_blocks = min(2 * num_blocks, self.max_blocks)
        raise FetchError(f"The listing has not ended after {self.max_pages} pages.")

    def _fetch(self, feeds: DataFrame, first_page: int, last_page: int) -> DataFrame:
        start_pages = explode(
            sequence(lit(first_page), lit(last_page), lit(self.block_pages))
        )
        blocks = feeds.withColumn("start", start_pages).repartition(
            self.parallel_requests, *FEED_KEY, "start"
        )
        fetch = partial(_fetch_blocks, self.transport, self.options, self.block_pages)
        return blocks.mapInPandas(fetch, f"{RESPONSE_SCHEMA}, has_records boolean")


def _fetch_blocks(
    transport: Transport,
    options: FetchOptions,
    block_pages: int,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for block in batch.itertuples():
            attempts = []
            for page in range(block.start, block.start + block_pages):
                attempts += request_page(transport, options, block.url, page)
                if not attempts[-1]["has_records"]:
                    break
            yield pd.DataFrame(attempts).assign(
                run_id=block.run_id, feed_id=block.feed_id
            )


def request_page(
    transport: Transport, options: FetchOptions, feed_url: str, page: int
) -> list[dict]:
    """Request a page, retrying until it succeeds or ``max_tries`` is reached. Return one row per attempt."""
    query = urlencode({"page": page, "per_page": options.page_size})
    url = f"{feed_url}{'&' if '?' in feed_url else '?'}{query}"
    attempts, records = [], None
    while records is None and len(attempts) < options.max_tries:
        time.sleep(options.backoff_seconds * len(attempts))
        requested_at = datetime.now(UTC)
        start_time = time.monotonic()
        status, body = transport(url, options.timeout_seconds)
        elapsed_ms = int(1000 * (time.monotonic() - start_time))
        records = _parse_records(status, body)
        attempts.append(
            {
                "page": page,
                "attempt": len(attempts) + 1,
                "requested_at": requested_at,
                "elapsed_ms": elapsed_ms,
                "http_status": status,
                "body": body,
                "has_records": bool(records),
            }
        )
    return attempts


def _parse_records(status: int | None, body: str | None) -> list | None:
    if status is None or status >= MIN_ERROR_STATUS or body is None:
        return None
    try:
        # NaN and Infinity are not valid JSON; ``int`` rejects them with a ValueError.
        records = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    return (
        records
        if isinstance(records, list)
        and all(isinstance(record, dict) for record in records)
        else None
    )
