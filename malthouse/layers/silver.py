"""Silver layer: one cleaned row per run and id, stored as Parquet partitioned by run, country and state."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, desc, lit, sha2, when

from malthouse.functions.text import clean, is_blank, slug
from malthouse.operators.frames import first_per_key
from malthouse.schema import LOCATION_COLUMNS
from malthouse.session import default_settings
from malthouse.storage import files
from malthouse.storage.run_folders import (
    RunFolders,
    partition_folder,
    partition_folder_bytes,
)

# The listing fields that silver retains in addition to the id, and the slug columns it adds.
SILVER_FIELDS = (
    "name",
    "brewery_type",
    "city",
    "state",
    "state_province",
    "country",
    "latitude",
    "longitude",
    "website_url",
    "is_closed",
)
SILVER_COLUMNS = (
    "run_id",
    "id",
    *SILVER_FIELDS,
    "city_partition",
    "state_partition",
    "country_partition",
)
SILVER_SCHEMA = ", ".join(
    f"{name} {'boolean' if name == 'is_closed' else 'string'}"
    for name in SILVER_COLUMNS
)
PARTITION_COLUMNS = ("country_partition", "state_partition")

# Maximum directory name length, in bytes, on common file systems.
_MAX_DIR_NAME_LENGTH = 255
# Prefix for hashed partition values. Slugs are lowercase, so they cannot collide with it.
_DIGEST_PREFIX = "SHA256-"
# Each partition directory has a fixed write overhead regardless of size, so avoid coalescing small write tasks.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1kb"}


def state_or_province() -> Column:
    """Return ``state``, falling back to ``state_province`` when it is null. An empty string does not fall back."""
    return coalesce("state", "state_province")


def is_missing_location() -> Column:
    """Return whether city, state and country are all blank. Works on both raw and cleaned records."""
    return is_blank("city") & is_blank(state_or_province()) & is_blank("country")


def clean_records(records: DataFrame) -> DataFrame:
    """Trim and lowercase the brewery type and location columns."""
    cleaned_columns = {
        name: clean(name) for name in ("brewery_type", "city", "country")
    }
    return records.withColumns({**cleaned_columns, "state": clean(state_or_province())})


def with_slugs(records: DataFrame) -> DataFrame:
    """Add a partition slug for each cleaned location column."""
    return records.withColumns(
        {f"{name}_partition": slug(name) for name in LOCATION_COLUMNS}
    )


def first_copies(records: DataFrame) -> DataFrame:
    """Deduplicate by run and id, keeping the first ingested record. Null ids are treated as equal."""
    return first_per_key(records, ["id", "run_id"], ["ingest_seq"])


def to_silver(records: DataFrame) -> DataFrame:
    """Transform bronze records to silver. The input needs ``run_id``, ``ingest_seq`` and the listing fields."""
    return with_slugs(clean_records(first_copies(records))).select(*SILVER_COLUMNS)


def get_place_snapshots(records: DataFrame) -> DataFrame:
    """Return the silver rows with a non-null id, which can be tracked across runs."""
    return to_silver(records.filter(col("id").isNotNull()))


def get_current_places(records: DataFrame) -> DataFrame:
    """Return each id's first record from the latest run that contains it."""
    return first_per_key(
        records.filter(col("id").isNotNull()), ["id"], [desc("run_id"), "ingest_seq"]
    )


def find_largest_state(silver: DataFrame) -> tuple[str | None, str | None]:
    """Return the (country, state) slugs with the most rows, breaking ties by name, or ``(None, None)`` if empty."""
    state_counts = (
        silver.groupBy(*PARTITION_COLUMNS)
        .count()
        .orderBy(desc("count"), *PARTITION_COLUMNS)
    )
    return state_counts.select(*PARTITION_COLUMNS).first() or (None, None)


class SilverStore:
    """Reads and writes the silver layer under a root directory, optionally as a view of specific ``builds``."""

    def __init__(
        self, spark: SparkSession, root: str, builds: Mapping[str, int] | None = None
    ) -> None:
        self.folders = RunFolders(spark, root, inner=PARTITION_COLUMNS, builds=builds)

    def write(self, silver: DataFrame, run_ids: Collection[str] | None = None) -> None:
        """Write complete runs. Rebalancing yields one file per small partition and splits large ones across tasks."""
        output_df = silver.withColumns(
            {name: _safe_partition_value(name, col(name)) for name in PARTITION_COLUMNS}
        )
        with default_settings(output_df.sparkSession, _WRITE_SETTINGS):
            self.folders.write(
                output_df.hint("rebalance", "run_id", *PARTITION_COLUMNS), run_ids
            )

    def read(self, run_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default. Filters on run, country slug or state slug prune partitions."""
        # Passing country directories instead of run directories lets Spark list them all in one parallel job.
        return self._load(run_ids, "country_partition=*")

    def read_location(
        self,
        country: str | None,
        state: str | None,
        run_ids: Collection[str] | None = None,
    ) -> DataFrame:
        """Read one state, listing only its partitions. Accepts slugs or any names that normalize to them."""
        slugs = [slug(clean(lit(name).cast("string"))) for name in (country, state)]
        partition_values = (
            self.folders.spark.sql("SELECT 1")
            .select(*map(_safe_partition_value, PARTITION_COLUMNS, slugs))
            .first()
        )
        return self._load(
            run_ids,
            files.escape_glob(
                "/".join(map(partition_folder, PARTITION_COLUMNS, partition_values))
            ),
        )

    def _load(self, run_ids: Collection[str] | None, partition_glob: str) -> DataFrame:
        stored = self.folders.read(SILVER_SCHEMA, run_ids, partition_glob).select(
            *SILVER_COLUMNS
        )
        is_country_hashed, is_state_hashed = (
            col(name).startswith(_DIGEST_PREFIX) for name in PARTITION_COLUMNS
        )
        return stored.filter(~(is_country_hashed | is_state_hashed)).union(
            with_slugs(stored.filter(is_country_hashed | is_state_hashed))
        )


def _safe_partition_value(column: str, name: Column) -> Column:
    """Return the slug, or its prefixed SHA-256 digest if the directory name would be too long or contain a NUL."""
    needs_hashing = (
        partition_folder_bytes(column, name) > _MAX_DIR_NAME_LENGTH
    ) | name.contains("\0")
    return when(needs_hashing, concat(lit(_DIGEST_PREFIX), sha2(name, 256))).otherwise(
        name
    )
