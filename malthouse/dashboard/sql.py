"""DuckDB reference queries defining the expected results of the dashboard and gold reports."""

from malthouse.functions.sql import (
    blank,
    or_unknown,
    safe_divide,
    format_run_id,
    strip_whitespace,
)
from malthouse.layers.sql import LATEST_GOLD_RUN, SILVER_CTES
from malthouse.schema import GOLD_GROUP_COLUMNS

LABELLED_CTE = f"""
labelled AS (
    SELECT run_id, {", ".join(f"{or_unknown(name)} AS {name}" for name in GOLD_GROUP_COLUMNS)}, brewery_count
    FROM gold_archive)"""

_SELECTION_CTES = f"""
latest AS ({LATEST_GOLD_RUN}),
offered AS (SELECT DISTINCT {strip_whitespace("country")} AS selection FROM latest WHERE country <> ''),
selections AS (SELECT selection FROM offered UNION SELECT 'Todos'),
shown AS (SELECT * FROM selections LEFT JOIN latest ON selection = 'Todos' OR selection = country)"""

_KPI_AGGREGATES = """
    coalesce(sum(brewery_count), 0)::BIGINT AS total_breweries,
    count(DISTINCT row(brewery_type)) FILTER (brewery_count IS NOT NULL) AS total_types,
    count(DISTINCT row(country, state, city)) FILTER (brewery_count IS NOT NULL) AS total_locations"""


def _build_chart_sql(label_column: str) -> str:
    return f"""
WITH {_SELECTION_CTES},
bars AS (
    SELECT selection, {or_unknown(label_column)} AS {label_column}, sum(brewery_count)::BIGINT AS brewery_count
    FROM shown WHERE run_id IS NOT NULL GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY selection ORDER BY brewery_count DESC, {label_column})::INT AS rank_no FROM bars"""


COUNTRY_OPTIONS = f"""
WITH {_SELECTION_CTES}
SELECT selection AS country, row_number() OVER (ORDER BY selection)::INT AS option_no FROM offered"""

COUNTRY_KPIS = f"""
WITH {_SELECTION_CTES}
SELECT *, format('{{:,}}', total_breweries) AS breweries_text, format('{{:,}}', total_locations) AS locations_text
FROM (SELECT selection, {_KPI_AGGREGATES} FROM shown GROUP BY selection)"""

COUNTS_BY_TYPE = _build_chart_sql("brewery_type")

TOP_STATES = f"{_build_chart_sql('state')} QUALIFY rank_no <= 15"

GOLD_DETAIL = f"""
WITH {_SELECTION_CTES}
SELECT selection,
       row_number() OVER (PARTITION BY selection ORDER BY brewery_count DESC,
           coalesce(country, ''), coalesce(state, ''), coalesce(city, ''), coalesce(brewery_type, ''),
           country NULLS FIRST, state NULLS FIRST, city NULLS FIRST, brewery_type NULLS FIRST) AS row_no,
       country, state, city, brewery_type, brewery_count
FROM shown WHERE run_id IS NOT NULL"""

DASHBOARD_VIEW = f"""
SELECT panel, item_no, label, amount FROM (
    SELECT selection, 'kpi' AS panel, unnest([1, 2, 3])::BIGINT AS item_no,
           unnest(['breweries', 'types', 'locations']) AS label,
           unnest([total_breweries, total_types, total_locations]) AS amount
    FROM ({COUNTRY_KPIS}) WHERE total_types > 0
    UNION ALL SELECT selection, 'type', rank_no, brewery_type, brewery_count FROM ({COUNTS_BY_TYPE})
    UNION ALL SELECT selection, 'state', rank_no, state, brewery_count FROM ({TOP_STATES})
    UNION ALL
    SELECT selection, 'detail', row_no, concat(country, '|', state, '|', city, '|', brewery_type), brewery_count
    FROM ({GOLD_DETAIL}))
WHERE selection = 'Todos'"""

DASHBOARD_REQUEST_REPLAY = f"""
WITH runs AS (SELECT DISTINCT run_id FROM gold_archive),
views AS (
    SELECT DISTINCT request_id, coalesce(country, 'Todos') AS selection,
           (SELECT max(run_id) FROM runs WHERE run_id <= {format_run_id("requested_at")}) AS run_id
    FROM dashboard_requests),
figures AS (
    SELECT asked.run_id, selection, {_KPI_AGGREGATES}
    FROM (SELECT DISTINCT run_id, selection FROM views) asked
    LEFT JOIN gold_archive gold ON gold.run_id = asked.run_id AND (selection = 'Todos' OR selection = country)
    GROUP BY asked.run_id, selection)
SELECT request_id, run_id, total_breweries, total_types, total_locations
FROM views LEFT JOIN figures USING (run_id, selection)"""

DASHBOARD_DEAD_ENDS = f"""
SELECT coalesce(country, 'Todos') AS selection, count(*) AS views, count(*) FILTER (total_types = 0) AS empty_views,
       max(run_id) FILTER (total_types = 0) AS last_empty_run_id
FROM ({DASHBOARD_REQUEST_REPLAY}) JOIN (SELECT DISTINCT request_id, country FROM dashboard_requests) USING (request_id)
GROUP BY ALL HAVING empty_views > 0"""

DASHBOARD_AFTER_EACH_RUN = f"""
WITH {SILVER_CTES},
passing AS (
    SELECT run_id AS shown_run_id, {_KPI_AGGREGATES} FROM (SELECT *, 1 AS brewery_count FROM silver)
    GROUP BY run_id HAVING NOT bool_or({blank("id")}))
SELECT * FROM (SELECT DISTINCT run_id FROM silver) LEFT JOIN passing ON shown_run_id <= run_id
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY shown_run_id DESC) = 1"""

LOCATION_ROLLUP = f"""
WITH {LABELLED_CTE},
nodes AS (
    SELECT run_id, (3 - bit_count(grouping(country, state, city)))::INT AS depth, country, state, city,
           sum(brewery_count)::BIGINT AS brewery_count
    FROM labelled GROUP BY run_id, ROLLUP (country, state, city))
SELECT *, if(depth > 0, {safe_divide("brewery_count", "sum(brewery_count) OVER siblings")}, NULL) AS share_of_parent
FROM nodes WINDOW siblings AS (PARTITION BY run_id, depth, if(depth > 1, country, ''), if(depth > 2, state, ''))"""

TOP_CITIES_PER_STATE = f"""
WITH {LABELLED_CTE},
cities AS (
    SELECT country, state, city, sum(brewery_count)::BIGINT AS brewery_count FROM labelled
    WHERE run_id = (SELECT max(run_id) FROM gold_archive) GROUP BY ALL)
SELECT country, state, row_number() OVER (in_state ORDER BY brewery_count DESC, city)::INT AS rank_no, city,
       brewery_count, {safe_divide("brewery_count", "sum(brewery_count) OVER in_state")} AS share_of_state
FROM cities WINDOW in_state AS (PARTITION BY country, state) QUALIFY rank_no <= 3"""

STATE_TYPE_MIX = f"""
WITH {LABELLED_CTE},
mix AS (SELECT run_id, country, state, brewery_type, sum(brewery_count)::BIGINT AS n FROM labelled GROUP BY ALL),
shares AS (
    SELECT run_id, country, state, brewery_type, n AS brewery_count,
           {safe_divide("n", "sum(n) OVER (PARTITION BY run_id, country, state)")} AS state_share,
           {safe_divide("sum(n) OVER (PARTITION BY run_id, brewery_type)", "sum(n) OVER (PARTITION BY run_id)")}
               AS overall_share
    FROM mix)
SELECT *, {safe_divide("state_share", "overall_share")} AS lift FROM shares"""

STATE_GROWTH = f"""
WITH {LABELLED_CTE},
steps AS (SELECT run_id AS later, lag(run_id) OVER (ORDER BY run_id) AS earlier FROM labelled GROUP BY run_id),
compared AS (
    SELECT later AS run_id, country, state,
           sum(if(run_id = later, brewery_count, 0))::BIGINT AS brewery_count,
           sum(if(run_id = earlier, labelled.brewery_count, 0))::BIGINT AS previous_count
    FROM steps JOIN labelled ON run_id IN (earlier, later) WHERE earlier IS NOT NULL GROUP BY later, country, state)
SELECT *, brewery_count - previous_count AS difference, {safe_divide("difference", "previous_count")} AS growth
FROM compared"""
