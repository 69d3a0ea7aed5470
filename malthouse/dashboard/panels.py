"""Dashboard panels, computed for any number of filter selections at once.

Panels take gold rows with a ``selection`` column: the filter option under which the row is displayed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    format_number,
    lit,
    struct,
    when,
)

from malthouse.functions.text import strip
from malthouse.layers.gold import labelled, sum_brewery_counts
from malthouse.operators.frames import literal_frame, top_n_per_key
from malthouse.operators.ordered import number_rows
from malthouse.schema import GOLD_GROUP_COLUMNS, LOCATION_COLUMNS

# The filter option that selects all countries, and the number of bars in the state chart.
ALL_COUNTRIES = "Todos"
TOP_STATES = 15

KPI_COLUMNS = ("total_breweries", "total_types", "total_locations")


def get_filter_countries(gold: DataFrame) -> DataFrame:
    """Return the countries listed in the filter. Names are trimmed, so they do not match whitespace-padded rows."""
    return (
        gold.filter(col("country") != "")
        .select(strip("country").alias("country"))
        .distinct()
    )


def get_numbered_countries(gold: DataFrame) -> DataFrame:
    """Return the filter countries with an ``option_no`` assigned in code point order."""
    return number_rows(get_filter_countries(gold), [], ["country"], "option_no").select(
        "country", col("option_no").cast("int")
    )


def get_filter_options(gold: DataFrame) -> DataFrame:
    """Return all filter options, including ``ALL_COUNTRIES``."""
    all_countries_option = literal_frame(
        gold.sparkSession, [{"country": ALL_COUNTRIES}], "country string"
    )
    return (
        get_filter_countries(gold)
        .filter(col("country") != ALL_COUNTRIES)
        .union(all_countries_option)
        .toDF("selection")
    )


def filter_by_country(gold: DataFrame, selection: str | None) -> DataFrame:
    """Return the rows matching a filter selection. None selects all countries."""
    if selection in (None, ALL_COUNTRIES):
        return gold.withColumn("selection", lit(ALL_COUNTRIES))
    return gold.filter(col("country") == selection).withColumn(
        "selection", col("country")
    )


def _is_filter_option(gold: DataFrame) -> Column:
    """Return whether a row's untrimmed country is in ``get_filter_countries``, where trimming can yield ``""``."""
    country = col("country")
    has_empty_option = gold.agg(
        bool_or((country != "") & (strip(country) == ""))
    ).scalar()
    return (country == strip(country)) & ((country != "") | has_empty_option)


def expand_by_selection(gold: DataFrame, offered_only: bool = True) -> DataFrame:
    """Emit each row for ``ALL_COUNTRIES`` and again for its own country (by default, only if it is a filter option)."""
    country = col("country")
    is_selectable = (country != ALL_COUNTRIES) & (
        _is_filter_option(gold) if offered_only else lit(True)
    )
    selections = array_compact(array(lit(ALL_COUNTRIES), when(is_selectable, country)))
    return gold.withColumn("selection", selections).withColumn(
        "selection", explode("selection")
    )


def compute_kpis(
    gold: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the three KPIs for each group. Distinct counts treat a null type or location field as a value."""
    return gold.groupBy(*keys).agg(
        F.sum("brewery_count").alias("total_breweries"),
        count_distinct(struct("brewery_type")).alias("total_types"),
        count_distinct(struct(*LOCATION_COLUMNS)).alias("total_locations"),
        *extra_aggs,
    )


def with_formatted_kpis(kpis: DataFrame) -> DataFrame:
    """Add display strings for the KPIs. Brewery and location totals use thousands separators, e.g. ``12,345``."""
    formatted_columns = {
        f"{name}_text": format_number(f"total_{name}", 0)
        for name in ("breweries", "locations")
    }
    return kpis.withColumns(
        {**formatted_columns, "types_text": col("total_types").cast("string")}
    )


def compute_kpis_by_selection(gold: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute one run's raw and formatted KPIs for every filter option."""
    kpis = compute_kpis(
        expand_by_selection(gold, offered_only=False), ["selection"], *extra_aggs
    )
    return with_formatted_kpis(
        get_filter_options(gold).join(kpis, "selection", "left").fillna(0)
    )


def build_bar_chart(
    df: DataFrame, label_column: str, limit: int | None = None
) -> DataFrame:
    """Sum brewery counts by ``label_column`` and assign ``rank_no`` per selection, highest count first."""
    bars = sum_brewery_counts(labelled(df), "selection", label_column)
    order = [desc("brewery_count"), label_column]
    if limit is not None:
        return top_n_per_key(bars, ["selection"], order, limit)
    return number_rows(bars, ["selection"], order, "rank_no").withColumn(
        "rank_no", col("rank_no").cast("int")
    )


def build_detail_table(df: DataFrame) -> DataFrame:
    """Assign ``row_no`` per selection by descending count, then location and type, sorting nulls as empty strings."""
    order = [
        desc("brewery_count"),
        *(coalesce(name, lit("")) for name in GOLD_GROUP_COLUMNS),
        *GOLD_GROUP_COLUMNS,
    ]
    numbered = number_rows(
        df.select("selection", *GOLD_GROUP_COLUMNS, "brewery_count"),
        ["selection"],
        order,
        "row_no",
    )
    return numbered.select("selection", "row_no", *GOLD_GROUP_COLUMNS, "brewery_count")
