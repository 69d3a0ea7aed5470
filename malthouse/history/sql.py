"""DuckDB reference SQL defining the expected results of the history queries."""

from malthouse.functions.sql import blank, or_unknown
from malthouse.layers.sql import CLEANED_COLUMNS, SILVER_CTES
from malthouse.schema import LOCATION_COLUMNS

PLACE_CTES = f"""
places AS (
    SELECT {CLEANED_COLUMNS}, min(run_id) OVER (PARTITION BY id) AS first_run_id
    FROM bronze_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, ingest_seq) = 1)"""

_SNAPSHOT_CTES = f"""{SILVER_CTES},
runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_no, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM bronze_records GROUP BY run_id),
seen AS (SELECT silver.*, run_no FROM silver JOIN runs USING (run_id) WHERE id IS NOT NULL)"""

_COMPARED_FIELDS = "name brewery_type city state state_province country latitude longitude website_url is_closed".split()
_CHANGED_FIELD_EXPRS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in _COMPARED_FIELDS
)

RUN_DIFF = f"""
WITH {_SNAPSHOT_CTES},
compared AS (
    SELECT coalesce(b.run_no, a.run_no + 1) AS run_no, coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           if(a.id = b.id, concat_ws(',', {_CHANGED_FIELD_EXPRS}), NULL) AS changed_fields
    FROM seen a FULL JOIN seen b ON a.id = b.id AND a.run_no + 1 = b.run_no)
SELECT run_id, id, previous_run_id, change_type, changed_fields
FROM compared JOIN runs USING (run_no) WHERE run_no > 1 AND changed_fields IS DISTINCT FROM ''"""

PLACE_HISTORY = f"""
WITH {_SNAPSHOT_CTES},
stretches AS (
    SELECT id, name, brewery_type, city, state, country, is_closed, stretch,
           min(run_id) AS valid_from, max(run_no) + 1 AS run_no
    FROM (SELECT *, run_no - row_number() OVER (
              PARTITION BY id, name, brewery_type, city, state, country, is_closed ORDER BY run_no) AS stretch
          FROM seen)
    GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY valid_from)::INT AS version_no, valid_from, run_id AS valid_to,
       name, brewery_type, city, state, country, is_closed
FROM stretches LEFT JOIN runs USING (run_no)"""

SILVER_UPSERT = f"""
WITH {PLACE_CTES}
SELECT id, name, brewery_type, city, state, country, website_url, is_closed, first_run_id, run_id AS last_run_id,
       run_id = (SELECT max(run_id) FROM bronze_records) AS listed
FROM places"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH {_SNAPSHOT_CTES},
presence AS (
    SELECT run_no + step AS run_no, id, country, state, city, brewery_type,
           bool_or(step = 0) AS is_in, bool_or(step = 1) AS was_in
    FROM (SELECT *, unnest([0, 1]) AS step FROM seen) GROUP BY ALL)
SELECT run_id, country, state, city, brewery_type, count(*) FILTER (NOT was_in) AS entered,
       count(*) FILTER (NOT is_in) AS departed, count(*) FILTER (is_in) AS brewery_count
FROM presence JOIN runs USING (run_no) GROUP BY ALL HAVING entered + departed > 0"""

OPENINGS_AND_CLOSURES = f"""
WITH {_SNAPSHOT_CTES},
flags AS (
    SELECT now.run_id, now.id, now.country, now.is_closed, count(past.id) = 0 AS is_new,
           arg_max(past.is_closed, past.run_id) AS was_closed
    FROM seen now LEFT JOIN seen past ON past.id = now.id AND past.run_id < now.run_id GROUP BY ALL)
SELECT run_id, country, count(*) AS places, count(*) FILTER (is_new) AS newly_listed,
       count(*) FILTER (is_closed > was_closed) AS newly_closed, count(*) FILTER (is_closed < was_closed) AS reopened
FROM flags GROUP BY ALL"""

TYPE_TRANSITIONS = f"""
WITH {_SNAPSHOT_CTES},
moves AS (
    SELECT id, lag(kind) OVER (PARTITION BY id ORDER BY run_id) AS from_type, kind AS to_type
    FROM (SELECT *, {or_unknown("brewery_type")} AS kind FROM seen))
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS places,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM moves WHERE from_type IS NOT NULL GROUP BY from_type, to_type"""

LISTING_GAPS = f"""
WITH {_SNAPSHOT_CTES}
SELECT a.id, a.run_id AS last_seen_run_id, min(b.run_id) AS back_run_id,
       min(b.run_no - a.run_no - 1)::INT AS missed_runs
FROM seen a JOIN seen b ON a.id = b.id AND a.run_no < b.run_no GROUP BY ALL HAVING missed_runs > 0"""

LAST_KNOWN_FILL = f"""
WITH {_SNAPSHOT_CTES},
cells AS (
    SELECT run_id, id, unnest(['name', 'brewery_type', 'city', 'state', 'country']) AS field_name,
           unnest([name, brewery_type, city, state, country]) AS text
    FROM seen)
SELECT gap.run_id, gap.id, gap.field_name, arg_max(known.text, known.run_id) AS filled_value,
       max(known.run_id) AS source_run_id
FROM cells gap LEFT JOIN (SELECT * FROM cells WHERE NOT {blank("text")}) known
    ON known.id = gap.id AND known.field_name = gap.field_name AND known.run_id < gap.run_id
WHERE {blank("gap.text")} GROUP BY ALL"""


def _count_known_location_fields(table: str) -> str:
    return " + ".join(
        f"(NOT {blank(f'{table}.{name}')})::INT" for name in LOCATION_COLUMNS
    )


_LOCATION_MATCH_CONDITION = " AND ".join(
    f"({blank(f'own.{name}')} OR own.{name} = earlier.{name})"
    for name in LOCATION_COLUMNS
)

REPAIRED_GOLD = f"""
WITH {SILVER_CTES},
located AS (
    SELECT own.run_id, own.id, own.brewery_type,
           {", ".join(f"if(earlier.id IS NULL, own.{name}, earlier.{name}) AS {name}" for name in LOCATION_COLUMNS)}
    FROM silver own LEFT JOIN silver earlier ON earlier.id = own.id AND earlier.run_id < own.run_id
        AND {_LOCATION_MATCH_CONDITION} AND {_count_known_location_fields("earlier")} > {_count_known_location_fields("own")}
    QUALIFY row_number() OVER (
        PARTITION BY own.run_id, own.id ORDER BY {_count_known_location_fields("earlier")} DESC, earlier.run_id DESC) = 1)
SELECT run_id, country, state, city, coalesce(filled_value, brewery_type) AS brewery_type, count(*) AS brewery_count
FROM located LEFT JOIN (SELECT * FROM ({LAST_KNOWN_FILL}) WHERE field_name = 'brewery_type') USING (run_id, id)
GROUP BY ALL"""
