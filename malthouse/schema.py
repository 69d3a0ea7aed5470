"""The listing record schema and the column groups shared by all layers."""

from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# String fields returned by the listing API. Coordinates are also sent as strings.
TEXT_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)
LISTING_FIELDS = (*TEXT_FIELDS, "is_closed")
LISTING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TEXT_FIELDS]
    + [StructField("is_closed", BooleanType())]
)

LOCATION_COLUMNS = ("country", "state", "city")
GOLD_GROUP_COLUMNS = (*LOCATION_COLUMNS, "brewery_type")

# Run report statuses.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Stage duration keys used in run reports, in execution order.
STAGE_TIMINGS = (
    "api_fetch_seconds",
    "bronze_write_seconds",
    "transform_and_quality_seconds",
    "silver_write_seconds",
    "gold_write_seconds",
)


class Event:
    """Names of a load's structured log events, in the order they are emitted."""

    STARTED = "pipeline_started"
    FETCHED = "api_fetch_completed"
    BRONZE_WRITTEN = "bronze_written"
    CHECKED = "quality_checks_passed"
    SILVER_WRITTEN = "silver_written"
    GOLD_WRITTEN = "gold_written"
    FINISHED = "pipeline_finished"
    FAILED = "pipeline_failed"
