"""Schema drift detection and field profiling for each run's raw data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from malthouse.functions.expressions import most_frequent, sum_where
from malthouse.functions.json_text import line_objects, member_types, object_shape
from malthouse.operators.frames import get_input_bytes
from malthouse.schema import LISTING_FIELDS, TEXT_FIELDS
from malthouse.session import default_settings
from malthouse.storage.scratch import checkpoint

# On-disk input bytes per task. In memory, the values of all fields take over ten times as much space.
TASK_BYTES = 8 << 20
# Maximum runs per task for hash aggregation. Above this, the task falls back to sorting by run and field.
_UNSORTED_RUNS = 1000


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count records per run, field name and JSON type, and check each field and type against the listing schema."""
    # There are few distinct record shapes, so aggregate by shape first and explode only the shapes into fields.
    objects = lines.select("run_id", explode(line_objects(col("line"))).alias("text"))
    shape_counts = objects.groupBy(
        "run_id", object_shape(col("text")).alias("shape")
    ).count()
    field_types = shape_counts.select(
        "run_id", "count", inline(member_types(col("shape")))
    )
    type_counts = field_types.groupBy("run_id", "field_name", "json_type").agg(
        F.sum("count").alias("record_count")
    )

    in_schema = col("field_name").isin(*LISTING_FIELDS)
    expected_type = when(col("field_name").isin(*TEXT_FIELDS), "string").otherwise(
        "boolean"
    )
    first_run = F.min("run_id").over(Window.partitionBy("field_name", "json_type"))
    return type_counts.withColumns(
        {
            "in_schema": in_schema,
            "fits": in_schema & col("json_type").isin(lit("null"), expected_type),
            "is_new": col("run_id") == first_run,
        }
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and most frequent value per run and text field.

    The profile is computed eagerly. Larger inputs use more tasks rather than larger ones.
    """
    spark = records.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        get_input_bytes(records) // TASK_BYTES + 1,
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            _UNSORTED_RUNS * len(TEXT_FIELDS)
        ),
    }
    with default_settings(spark, settings):
        return checkpoint(_compute_profile(records))


def _compute_profile(records: DataFrame) -> DataFrame:
    field_values = records.select(
        "run_id", posexplode(array(*TEXT_FIELDS)).alias("field_no", "value")
    )
    value_counts = field_values.groupBy("run_id", "field_no", "value").count()
    value = col("value")
    field_stats = value_counts.groupBy("run_id", "field_no").agg(
        F.sum("count").alias("row_count"),
        sum_where("count", value.isNull()).alias("null_count"),
        sum_where("count", trim(value) == "").alias("blank_count"),
        count(value).alias("distinct_count"),
        # Without a collection aggregate, keeping a string per group makes Spark sort all distinct values.
        array_max(collect_set(length(value))).alias("max_length"),
        most_frequent("value", "count").alias("top_value"),
        F.max(when(value.isNotNull(), col("count")).otherwise(0)).alias("top_count"),
    )
    field_name = lit(list(TEXT_FIELDS))[col("field_no")]
    return field_stats.withColumn("field_no", field_name).withColumnRenamed(
        "field_no", "field_name"
    )
