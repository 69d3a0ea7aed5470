"""Dashboard and gold report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from malthouse.dashboard import breakdowns, panels
from malthouse.dashboard.page import RunView, build_page
from malthouse.dashboard.replay import (
    find_empty_selections,
    replay_requests,
    get_displayed_runs,
)
from malthouse.dashboard.session import DashboardSession
from malthouse.layers.silver import to_silver
from malthouse.operators.frames import union_all
from malthouse.operators.runs import filter_latest_run
from malthouse.plans.lake import Lake
from malthouse.plans.load import catch_up
from malthouse.schema import Event
from malthouse.sources.tables import read_table
from malthouse.storage.scratch import checkpoint, scratch_folder


def _load_latest_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest run from the gold archive and checkpoint it, since most panels read it more than once."""
    return checkpoint(filter_latest_run(read_table(spark, data_dir, "gold_archive")))


def _replay_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "dashboard_requests")
    return replay_requests(requests, read_table(spark, data_dir, "gold_archive"))


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contents of the dashboard's landing page: KPIs, both charts and the detail table.

    One row per panel and item, covering all countries in the latest run.
    """
    return build_page(read_table(spark, data_dir, "gold_archive")).items()


def country_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered options for the dashboard's country filter.

    These are the non-empty countries in the latest run, with leading and trailing whitespace stripped.
    """
    return panels.get_numbered_countries(_load_latest_gold(spark, data_dir))


def country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and formatted KPIs for each country filter selection.

    One row per selection in the latest run, with zeros if it matches no rows.
    """
    return panels.compute_kpis_by_selection(_load_latest_gold(spark, data_dir)).drop(
        "types_text"
    )


def counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of brewery counts by type for each country filter selection.

    One row per selection and bar, ranked by descending count. A missing type is shown as ``unknown``.
    """
    return panels.build_bar_chart(
        panels.expand_by_selection(_load_latest_gold(spark, data_dir)), "brewery_type"
    )


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of top states by brewery count for each country filter selection.

    Up to 15 rows per selection. States are grouped by name only, so same-named states in different countries
    share a bar.
    """
    return panels.build_bar_chart(
        panels.expand_by_selection(_load_latest_gold(spark, data_dir)),
        "state",
        panels.TOP_STATES,
    )


def gold_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted detail table for each country filter selection.

    Each gold row in the latest run is numbered under the all-countries selection and again under its own country.
    """
    return panels.build_detail_table(
        panels.expand_by_selection(_load_latest_gold(spark, data_dir))
    )


def dashboard_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs displayed for each page view, using the latest run as of the request time.

    One row per view. KPIs are zero if the country matched no rows, and null before the first run.
    """
    return _replay_page_views(spark, data_dir).drop("selection")


def dashboard_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested countries that returned an empty page, e.g. because of a stale link or a spelling change.

    One row per selection with at least one empty view.
    """
    return find_empty_selections(_replay_page_views(spark, data_dir))


def dashboard_after_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run and KPIs displayed after each load.

    One row per run. Failed runs publish nothing, so the dashboard keeps showing the last successful run.
    """
    return get_displayed_runs(to_silver(read_table(spark, data_dir, "bronze_records")))


def lake_dashboard_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish runs to a lake with a dashboard session open, capturing every filter selection after each run.

    One row per published run and selection, with the formatted KPIs, the detail table's row count and the path
    of the displayed gold dataset.
    """
    lake = Lake(spark, scratch_folder(spark, "lake"))
    overviews = [RunView(None, lake.latest_gold()).overview()]
    with DashboardSession(lake) as session:

        def capture_overview(event: dict) -> None:
            if event["event"] == Event.FINISHED:
                overviews.append(checkpoint(session.shown().overview()))

        catch_up(read_table(spark, data_dir, "bronze_records"), lake, capture_overview)
    text_columns = ("breweries_text", "types_text", "locations_text")
    return union_all(overviews).select(
        "run_id", "selection", "option_no", *text_columns, "detail_rows", "dataset_path"
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run subtotals for drilling down from the grand total to countries, states and cities.

    One row per run and node, at ``depth`` 0 to 3, with its share of the parent node.
    """
    return breakdowns.build_location_rollup(read_table(spark, data_dir, "gold_archive"))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities per state in the latest run, with their shares of the state total.

    Ties are broken by city name.
    """
    return breakdowns.get_top_cities(_load_latest_gold(spark, data_dir))


def state_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's brewery type distribution with the overall distribution.

    One row per run, state and type. A ``lift`` above 1 means the type is overrepresented in that state.
    """
    return breakdowns.compute_type_mix(read_table(spark, data_dir, "gold_archive"))


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each state's brewery count between consecutive runs.

    One row per run (except the first) and state present in that run or the previous one.
    """
    return breakdowns.compute_state_growth(read_table(spark, data_dir, "gold_archive"))
