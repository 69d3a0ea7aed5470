"""Dashboard pages as DataFrames that any front end can render."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count, inline, lit, struct

from malthouse.dashboard.panels import (
    ALL_COUNTRIES,
    KPI_COLUMNS,
    TOP_STATES,
    build_bar_chart,
    build_detail_table,
    compute_kpis,
    compute_kpis_by_selection,
    filter_by_country,
    get_filter_options,
    with_formatted_kpis,
)
from malthouse.operators.frames import union_all
from malthouse.operators.ordered import number_rows
from malthouse.schema import GOLD_GROUP_COLUMNS


@dataclass(frozen=True)
class Page:
    """The data for one dashboard page. ``run_id`` is None if there is no gold data yet.

    ``options`` lists each filter ``selection`` with its ``option_no``. ``figures`` is a single row of raw and
    formatted KPIs. ``panels`` holds the ``kpi``, ``type``, ``state`` and ``detail`` DataFrames.
    """

    run_id: str | None
    dataset_path: str | None
    options: DataFrame
    figures: DataFrame
    panels: dict[str, DataFrame]

    def items(self) -> DataFrame:
        """Union all panels into one DataFrame with columns ``panel``, ``item_no``, ``label`` and ``amount``."""
        return union_all(
            df.select(lit(name).alias("panel"), "*") for name, df in self.panels.items()
        )


@dataclass(frozen=True)
class RunView:
    """One run's gold data, reusable across dashboard pages."""

    run_id: str | None
    gold: DataFrame
    dataset_path: str | None = None

    @cached_property
    def options(self) -> DataFrame:
        """The filter options, with ``ALL_COUNTRIES`` first. Computed once and shared by all pages."""
        order = [col("selection") != ALL_COUNTRIES, "selection"]
        numbered = number_rows(get_filter_options(self.gold), [], order, "option_no")
        return numbered.select("selection", col("option_no").cast("int")).filter(
            lit(self.run_id is not None)
        )

    def overview(self) -> DataFrame:
        """Return the KPIs, ``detail_rows`` count and dataset path for every filter option in a single pass."""
        kpis = compute_kpis_by_selection(
            self.gold, count("brewery_count").alias("detail_rows")
        )
        run_metadata = {"run_id": self.run_id, "dataset_path": self.dataset_path}
        pages = self.options.join(kpis, "selection")
        return pages.withColumns(
            {name: lit(value).cast("string") for name, value in run_metadata.items()}
        )

    def page(self, selection: str | None = ALL_COUNTRIES) -> Page:
        """Build the page for a filter selection. None selects all countries."""
        filtered = filter_by_country(self.gold, selection)
        kpis = with_formatted_kpis(compute_kpis(filtered, []).fillna(0))
        row_label = array_join(array(*GOLD_GROUP_COLUMNS), "|", null_replacement="")
        panels = {
            "kpi": _build_kpi_items(kpis).filter(lit(self.run_id is not None)),
            "type": _build_panel_items(
                build_bar_chart(filtered, "brewery_type"),
                "rank_no",
                col("brewery_type"),
            ),
            "state": _build_panel_items(
                build_bar_chart(filtered, "state", TOP_STATES), "rank_no", col("state")
            ),
            "detail": _build_panel_items(
                build_detail_table(filtered), "row_no", row_label
            ),
        }
        return Page(self.run_id, self.dataset_path, self.options, kpis, panels)


def build_page(gold: DataFrame, selection: str | None = ALL_COUNTRIES) -> Page:
    """Build one page for the latest run in ``gold``. Use ``DashboardSession`` to serve multiple pages from a lake."""
    run_id = gold.agg(F.max("run_id")).first()[0]
    return RunView(run_id, gold.filter(col("run_id") == run_id)).page(selection)


def _build_kpi_items(kpis: DataFrame) -> DataFrame:
    items = [
        struct(
            lit(item_no).cast("long"),
            lit(name.removeprefix("total_")),
            col(name).alias("amount"),
        )
        for item_no, name in enumerate(KPI_COLUMNS, 1)
    ]
    return kpis.select(inline(array(*items))).toDF("item_no", "label", "amount")


def _build_panel_items(df: DataFrame, item_no_column: str, label: Column) -> DataFrame:
    return df.select(col(item_no_column).cast("long"), label, "brewery_count").toDF(
        "item_no", "label", "amount"
    )
