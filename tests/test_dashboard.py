"""Tests for dashboard pages, the country filter and session caching."""

from collections import defaultdict

from malthouse.dashboard.page import build_page
from malthouse.dashboard.queries import lake_dashboard_session
from malthouse.dashboard.session import DashboardSession
from malthouse.layers.sql import SILVER_CTES
from malthouse.plans.load import catch_up
from tests.support import (
    RUN_1,
    RUN_2,
    data_files,
    frame,
    get_physical_plan,
    records,
    collect_sorted_rows,
    run_sql,
)

GOLD = [
    (RUN_1, "ys", "old", "old", "old", 99),
    (RUN_2, "ys", None, "rio", "micro", 2),
    (RUN_2, "ys", "", "rio", None, 1),
    (RUN_2, "ys", "east", "rio", "unknown", 3),
    (RUN_2, "avalon", "west", "tor", "nano", 50),
]


def test_page_filters_latest_run_by_country():
    page = build_page(frame(GOLD, "gold_archive"), "ys")
    assert page.run_id == RUN_2
    assert collect_sorted_rows(page.items()) == [
        ("detail", 1, "ys|east|rio|unknown", 3),
        ("detail", 2, "ys||rio|micro", 2),
        ("detail", 3, "ys||rio|", 1),
        ("kpi", 1, "breweries", 6),
        ("kpi", 2, "types", 3),
        ("kpi", 3, "locations", 3),
        ("state", 1, "east", 3),
        ("state", 2, "unknown", 3),
        ("type", 1, "unknown", 4),
        ("type", 2, "micro", 2),
    ]


def test_unmatched_country_returns_zero_kpis():
    page = build_page(frame(GOLD, "gold_archive"), "YS")
    assert collect_sorted_rows(page.items()) == [
        ("kpi", 1, "breweries", 0),
        ("kpi", 2, "types", 0),
        ("kpi", 3, "locations", 0),
    ]


def test_page_has_no_run_id_for_empty_lake(lake):
    assert build_page(lake.latest_gold()).run_id is None


def test_session_caches_gold_until_new_build_is_published(lake):
    breweries = [{"id": str(i), "country": "Ys", "city": str(i)} for i in range(1200)]
    with DashboardSession(lake) as session:
        assert session.view() is None
        catch_up(records(*breweries, {"id": "x", "country": "Avalon\t"}), lake)
        page = session.view("ys")
        first_snapshot = session.shown()
        assert (page.run_id, page.dataset_path) == (RUN_1, lake.paths(RUN_1).gold)
        assert collect_sorted_rows(page.options) == [
            ("Todos", 1),
            ("avalon", 2),
            ("ys", 3),
        ]
        kpis = page.figures.first()
        assert (kpis.breweries_text, kpis.types_text, kpis.locations_text) == (
            "1,200",
            "1",
            "1,200",
        )
        assert (
            session.shown() is first_snapshot
            and "InMemoryTableScan" in get_physical_plan(session.view().panels["state"])
        )

        catch_up(records(*breweries[:5]), lake)
        assert (
            session.view().figures.first().breweries_text == "5"
            and not first_snapshot.gold.is_cached
        )
        last_snapshot = session.shown()
    assert not last_snapshot.gold.is_cached


def test_session_renders_every_filter_option_for_each_published_run(spark, any_data):
    rows_by_run, expected = defaultdict(list), []
    sql = f"WITH {SILVER_CTES} SELECT run_id, id, country, state, city, brewery_type FROM silver"
    for run_id, *row in collect_sorted_rows(run_sql(sql, any_data)):
        rows_by_run[run_id].append(row)
    for run_id, rows in rows_by_run.items():
        if all((row[0] or "").strip(" ") for row in rows):
            for position, option in enumerate(
                ["Todos", *sorted({row[1].strip() for row in rows if row[1]})], 1
            ):
                filtered = [
                    tuple(row[1:]) for row in rows if option in ("Todos", row[1])
                ]
                type_count = len({group[3] for group in filtered})
                location_count = len({group[:3] for group in filtered})
                kpi_texts = f"{len(filtered):,}", str(type_count), f"{location_count:,}"
                expected.append(
                    (run_id, option, position, *kpi_texts, len(set(filtered)))
                )

    views = collect_sorted_rows(lake_dashboard_session(spark, any_data))
    assert [view[:-1] for view in views] == sorted(expected)
    assert all(view[0] in view[-1] and data_files(view[-1]) for view in views)
