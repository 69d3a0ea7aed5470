"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from malthouse.functions.sql import blank, safe_divide
from malthouse.history.sql import PLACE_CTES
from malthouse.layers.sql import LINE_CTES, SILVER_CTES
from malthouse.monitoring.sql import EVENT_CTE

STREAM_BRONZE_TO_SILVER = f"""
WITH {SILVER_CTES}
SELECT run_id, id, ingest_seq, name, brewery_type, city, state, country, is_closed, country_partition, state_partition
FROM silver"""

STREAM_CURRENT_GOLD = f"""
WITH {PLACE_CTES} SELECT country, state, city, brewery_type, count(*) AS brewery_count FROM places GROUP BY ALL"""

STREAM_QUALITY_MONITOR = f"""
WITH {LINE_CTES}
SELECT run_id, count(*) AS line_count, count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (records IS NULL AND NOT is_blank) AS malformed_lines,
       coalesce(sum(len(records)), 0)::BIGINT AS record_count,
       coalesce(sum(len(list_filter(records, lambda r: {blank("r ->> 'id'")}))), 0)::BIGINT AS missing_id_count,
       record_count = 0 OR malformed_lines > 0 OR missing_id_count > 0 AS will_fail
FROM parsed_lines GROUP BY run_id"""

STREAM_FAILURE_WINDOWS = f"""
WITH {EVENT_CTE}
SELECT to_timestamp((floor(epoch_us(logged_at) / 3.6e9) - hours_back) * 3600) AS window_start,
       count(*) FILTER (event = 'pipeline_started') AS started,
       count(*) FILTER (event = 'pipeline_finished') AS finished,
       count(*) FILTER (event = 'pipeline_failed') AS failed, {safe_divide("failed", "finished + failed")} AS failure_rate
FROM (SELECT *, unnest(range(6)) AS hours_back FROM logged)
GROUP BY window_start HAVING started + finished + failed > 0"""

STREAM_STALLED_RUNS = f"""
WITH {EVENT_CTE}
SELECT event_id, site_id, run_id, logged_at AS started_at FROM logged opening
WHERE event = 'pipeline_started' AND NOT EXISTS (
    SELECT 1 FROM logged closing
    WHERE closing.event IN ('pipeline_finished', 'pipeline_failed')
      AND closing.site_id = opening.site_id AND closing.run_id = opening.run_id
      AND epoch_us(closing.logged_at) - epoch_us(opening.logged_at) BETWEEN 0 AND 600000000)"""
