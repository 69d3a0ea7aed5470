"""Test the physical plan properties that determine performance at scale."""

import re

from pyspark.sql.functions import spark_partition_id

from malthouse.dashboard.page import build_page
from malthouse.layers.gold import to_gold
from malthouse.layers.silver import SilverStore, to_silver
from malthouse.sources.paging import Listing
from malthouse.sources.tables import read_table, table_path
from tests.support import RUN_1, get_physical_plan, recorded, records


def test_gold_scan_prunes_unused_columns(spark, sample_data):
    plan = get_physical_plan(
        to_gold(to_silver(read_table(spark, sample_data, "bronze_records")))
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "ingest_seq",
        "run_id",
        "id",
        "brewery_type",
        "city",
        "state_province",
        "country",
        "state",
    ]


def test_silver_partially_deduplicates_before_its_only_shuffle(spark, sample_data):
    _, before_shuffle = get_physical_plan(
        to_silver(read_table(spark, sample_data, "bronze_records"))
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_dashboard_run_and_country_filters_are_pushed_down(spark, sample_data):
    page = build_page(read_table(spark, sample_data, "gold_archive"), "ys")
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", get_physical_plan(page.panels["state"])
    )[1]
    assert (
        f"EqualTo(run_id,{page.run_id})" in pushed_filters
        and "EqualTo(country,ys)" in pushed_filters
    )


def test_slug_filter_prunes_silver_partitions(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "silver"))
    store.write(
        to_silver(
            records({"id": "a", "country": "Ys"}, {"id": "b", "country": "Avalon"})
        )
    )
    plan = get_physical_plan(store.read().filter("country_partition = 'ys'"))
    assert re.search(r"PartitionFilters: \[[^\]]*country_partition#\d+ = ys", plan)


def test_json_lines_are_repartitioned_only_for_single_file_input(
    spark, tmp_path, awkward_data
):
    lines = read_table(spark, awkward_data, "bronze_lines")
    assert (
        "RoundRobinPartitioning" in get_physical_plan(lines)
        or spark.sparkContext.defaultParallelism == 1
    )
    lines.repartition(2).write.parquet(table_path(str(tmp_path), "bronze_lines"))
    assert "Exchange" not in get_physical_plan(
        read_table(spark, str(tmp_path), "bronze_lines")
    )


def test_response_bodies_are_shuffled_once_and_partitioned_in_page_order(as_if_large):
    source = recorded(
        RUN_1, *([{"id": page}] for page in range(60)), [], [{"id": "past the end"}]
    )
    bodies = Listing.index(source.recording).bodies({RUN_1: 60})
    plan = bodies._sc._jvm.PythonSQLUtils.explainString(
        bodies._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"Exchange\nInput .*body#", plan)) == 1

    page_partitions = (
        bodies.select("page", spark_partition_id()).orderBy("page").collect()
    )
    pages, partitions = map(list, zip(*page_partitions))
    assert pages == list(range(1, 61)) and partitions == sorted(partitions)
