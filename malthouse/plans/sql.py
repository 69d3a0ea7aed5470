"""DuckDB reference queries for the end-to-end jobs whose results contain no times or paths."""

from malthouse.functions.sql import blank
from malthouse.layers.sql import (
    BRONZE_QUARANTINE,
    CLEANED_COLUMNS,
    LINE_CTES,
    PAYLOAD_CTES,
    RECORD_COLUMNS,
    SILVER_CTES,
)


def _published_gold_sql(relation: str, order_by: str) -> str:
    return f"""
SELECT run_id, country, state, city, brewery_type, count(*) AS brewery_count
FROM (SELECT {CLEANED_COLUMNS} FROM {relation}
      QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY {order_by}) = 1
          AND NOT bool_or({blank("id")}) OVER (PARTITION BY run_id))
GROUP BY ALL"""


def _published_gold_from_json_sql(relation: str, order_by: str) -> str:
    return _published_gold_sql(
        f"(SELECT run_id, {order_by}, {RECORD_COLUMNS} FROM {relation})", order_by
    )


MEDALLION_RUN = (
    f"WITH {PAYLOAD_CTES} {_published_gold_from_json_sql('landed', 'record_no')}"
)

BRONZE_REPLAY = f"WITH {LINE_CTES} {_published_gold_from_json_sql('line_records', 'line_seq, item_no')}"

SCREENED_REPLAY = f"""
WITH {LINE_CTES},
accepted AS (SELECT * FROM line_records ANTI JOIN ({BRONZE_QUARANTINE}) USING (line_seq))
{_published_gold_from_json_sql("accepted", "line_seq, item_no")}"""

_RUN_CTES = f"""{SILVER_CTES},
runs AS (
    SELECT run_id, NOT bool_or({blank("id")}) AS published, count(*) AS places,
           count(DISTINCT row(country, state, city, brewery_type)) AS gold_groups
    FROM silver GROUP BY run_id),
ranked AS (SELECT *, count(*) FILTER (published) OVER (ORDER BY run_id DESC) AS place_from_newest FROM runs)"""

MEDALLION_RESTART = f"""
WITH {_RUN_CTES}
SELECT run_id, published AND place_from_newest > 1 AS published_at_stop, published,
       if(published, places, NULL) AS silver_rows, if(published, gold_groups, NULL) AS gold_rows,
       if(published, places, NULL) AS gold_total
FROM ranked"""

LATE_RUN_CATCH_UP = f"""
WITH on_time AS (
    SELECT * FROM bronze_records own WHERE NOT EXISTS (
        FROM (SELECT run_id, min(landed_at) AS began FROM bronze_records GROUP BY run_id) later
        WHERE later.run_id > own.run_id AND later.began <= own.landed_at)),
earlier AS ({_published_gold_sql("on_time", "ingest_seq")}),
later AS (SELECT * FROM ({_published_gold_sql("bronze_records", "ingest_seq")}) SEMI JOIN earlier USING (run_id))
SELECT run_id, country, state, city, brewery_type,
       sum(if(is_after, 0, brewery_count))::BIGINT AS count_before,
       sum(if(is_after, brewery_count, 0))::BIGINT AS count_after,
       run_id IN (SELECT run_id FROM bronze_records ANTI JOIN on_time USING (ingest_seq)) AS rebuilt
FROM (SELECT *, false AS is_after FROM earlier UNION ALL SELECT *, true FROM later)
GROUP BY run_id, country, state, city, brewery_type"""

LAKE_RETENTION = f"""
WITH {_RUN_CTES}
SELECT run_id, CASE WHEN NOT published THEN 'failed' WHEN place_from_newest > 3 THEN 'archived' ELSE 'live' END AS tier,
       bronze_rows, if(tier = 'live', places, 0) AS silver_rows, if(published, gold_groups, 0) AS gold_rows,
       if(published, places, 0) AS gold_total
FROM ranked JOIN (SELECT run_id, count(*) AS bronze_rows FROM bronze_records GROUP BY run_id) USING (run_id)"""
