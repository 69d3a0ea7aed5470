"""DuckDB reference queries that define the expected output of the monitoring reports."""

from malthouse.functions.sql import parse_object_array, format_run_id
from malthouse.schema import STAGE_TIMINGS

REPORT_CTES = """
reports AS (SELECT DISTINCT ON (report_id) * FROM run_reports),
newest AS (
    SELECT *, count(*) OVER run AS report_count FROM reports WINDOW run AS (PARTITION BY site_id, run_id)
    QUALIFY row_number() OVER (run ORDER BY finished_at DESC, report_id DESC) = 1)"""
EVENT_CTE = "logged AS (SELECT DISTINCT ON (event_id) * FROM log_events)"

_TIMINGS = f"[{', '.join(f'stage_timings_seconds.{stage}' for stage in STAGE_TIMINGS)}]"

RUN_HISTORY = f"""
WITH {REPORT_CTES}
SELECT site_id, run_id, report_count AS reports, report_id, status, finished_at, duration_seconds, raw_record_count,
       quality.silver.row_count AS silver_rows, quality.gold.row_count AS gold_rows,
       coalesce(len(quality.warnings), 0)::INT AS warnings_count, error.type AS error_type
FROM newest"""

LATEST_SUCCESSFUL_RUN = f"""
WITH {REPORT_CTES},
runs AS (SELECT *, max(run_id) FILTER (status = 'SUCCESS') OVER (PARTITION BY site_id) AS good_run_id FROM newest)
SELECT site_id, max(run_id) AS latest_run_id, good_run_id,
       count(*) FILTER (good_run_id IS NULL OR run_id > good_run_id) AS behind_runs,
       ((SELECT epoch_us(max(finished_at)) FROM run_reports)
           - epoch_us(max(finished_at) FILTER (run_id = good_run_id))) / 3.6e9 AS age_hours
FROM runs GROUP BY site_id, good_run_id"""

RUN_ID_ORIGIN = f"""
WITH {REPORT_CTES}
SELECT report_id, site_id, run_id, {format_run_id("started_at")} AS fresh_run_id, run_id[:8] AS ingestion_date,
       run_id <> fresh_run_id AS reused_id, run_id[:8] <> fresh_run_id[:8] AS other_day
FROM reports"""

STAGE_TIMING_SUMMARY = f"""
WITH {REPORT_CTES},
stages AS (SELECT site_id, unnest({list(STAGE_TIMINGS)}) AS stage, unnest({_TIMINGS}) AS took FROM reports)
SELECT site_id, stage, count(*) AS timings, avg(took) AS mean_seconds,
       list_sort(list(took))[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list_sort(list(took))[(count(*) * 95 + 99) // 100] AS p95_seconds, max(took) AS max_seconds
FROM stages WHERE isfinite(took) GROUP BY site_id, stage"""

WARNING_TRENDS = f"""
WITH {REPORT_CTES},
raised AS (
    SELECT *, regexp_extract(warning, '^[0-9]{{1,15}} ') AS prefix
    FROM (SELECT site_id, started_at, unnest(quality.warnings) AS warning FROM newest) WHERE warning IS NOT NULL)
SELECT make_timestamp(epoch_us(started_at))::DATE AS run_day, warning[length(prefix) + 1:] AS warning_text,
       count(*) AS warnings, count(DISTINCT site_id) AS sites, sum(('0' || prefix)::BIGINT)::BIGINT AS record_count
FROM raised GROUP BY ALL"""

VOLUME_DROP_ALERTS = f"""
WITH {REPORT_CTES}
SELECT report_id, site_id, run_id, raw_record_count, quantile_disc(raw_record_count, 0.5) OVER seven AS usual_count
FROM reports WHERE status = 'SUCCESS' AND raw_record_count IS NOT NULL
WINDOW seven AS (PARTITION BY site_id ORDER BY finished_at, report_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER seven = 7 AND raw_record_count::HUGEINT * 5 < usual_count::HUGEINT * 4"""

OVERDUE_SITES = """
WITH runs AS (SELECT site_id, min(started_at) AS began FROM run_reports GROUP BY site_id, run_id),
gaps AS (SELECT *, epoch_us(began) - lag(epoch_us(began)) OVER (PARTITION BY site_id ORDER BY began) AS gap FROM runs)
SELECT site_id, count(*) AS runs, max(began) AS last_started_at, avg(gap) / 3.6e9 AS usual_gap_hours,
       ((SELECT epoch_us(max(started_at)) FROM run_reports) - epoch_us(max(began))) / 3.6e9 AS silent_hours,
       coalesce((SELECT epoch_us(max(started_at)) FROM run_reports) - epoch_us(max(began)) > 2 * avg(gap), false)
           AS overdue
FROM gaps GROUP BY site_id"""

FAILURE_CAUSES = f"""
WITH {REPORT_CTES},
failed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM reports cure WHERE cure.status = 'SUCCESS' AND cure.site_id = failure.site_id
            AND cure.run_id = failure.run_id AND cure.finished_at > failure.finished_at) AS was_cured
    FROM reports failure WHERE status = 'FAILED')
SELECT list_count({_TIMINGS})::INT AS stages_done, coalesce(error.type, '') AS error_type,
       regexp_replace(split_part(coalesce(error.message, ''), chr(10), 1), '[0-9]+', '#', 'g') AS message_pattern,
       count(*) AS failures, count(DISTINCT site_id) AS sites, count(*) FILTER (was_cured) AS cured,
       max(finished_at) AS last_failed_at
FROM failed GROUP BY ALL"""

FAILURE_INCIDENTS = f"""
WITH {REPORT_CTES},
ahead AS (
    SELECT *, first_value(if(status = 'SUCCESS', report_id, NULL) IGNORE NULLS) OVER later AS recovery_id,
           first_value(if(status = 'SUCCESS', finished_at, NULL) IGNORE NULLS) OVER later AS recovered_at
    FROM reports
    WINDOW later AS (PARTITION BY site_id ORDER BY finished_at, report_id
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT site_id, first(report_id ORDER BY finished_at, report_id) AS first_report_id, min(finished_at) AS opened_at,
       count(*) AS failures, count(DISTINCT run_id) AS runs, recovered_at,
       (epoch_us(recovered_at) - epoch_us(min(finished_at))) / 1e6 AS recovery_seconds
FROM ahead WHERE status = 'FAILED' GROUP BY site_id, recovery_id, recovered_at"""

ATTEMPTS_FROM_LOGS = f"""
WITH {EVENT_CTE},
numbered AS (
    SELECT *, count(*) FILTER (event = 'pipeline_started')
                  OVER (PARTITION BY site_id, run_id ORDER BY logged_at, event_id)::INT AS try_no,
           CASE WHEN json_valid(details) THEN CASE WHEN json_type(details, '$.record_count') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(details ->> '$.record_count' AS BIGINT) END END AS counted
    FROM logged)
SELECT site_id, run_id, try_no, min(logged_at) AS started_at, count(*) AS event_count,
       last(event ORDER BY logged_at, event_id) AS last_event,
       CASE last_event WHEN 'pipeline_finished' THEN 'SUCCESS' WHEN 'pipeline_failed' THEN 'FAILED'
            ELSE 'UNFINISHED' END AS outcome,
       first(counted ORDER BY logged_at, event_id) FILTER (event = 'api_fetch_completed') AS record_count
FROM numbered WHERE try_no > 0 GROUP BY site_id, run_id, try_no"""

REPORT_LOG_RECONCILIATION = f"""
WITH {REPORT_CTES}, {EVENT_CTE}
SELECT site_id, run_id,
       count(*) FILTER (status = 'SUCCESS') AS success_reports, count(*) FILTER (status = 'FAILED') AS failed_reports,
       count(*) FILTER (event = 'pipeline_started') AS started_events,
       count(*) FILTER (event = 'pipeline_finished') AS finished_events,
       count(*) FILTER (event = 'pipeline_failed') AS failed_events
FROM (SELECT site_id, run_id, status FROM reports UNION ALL BY NAME SELECT site_id, run_id, event FROM logged)
GROUP BY site_id, run_id
HAVING NOT (success_reports = finished_events AND failed_reports = failed_events
            AND started_events = finished_events + failed_events)"""

API_HEALTH = f"""
SELECT run_id, feed_id, count(*) AS requests, count(*) FILTER (attempt > 1) AS retries,
       count(*) - count(http_status) AS timeouts, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS http_errors,
       count(*) FILTER (http_status < 400 AND {parse_object_array("body")} IS NULL) AS bad_bodies,
       list_sort(list(elapsed_ms) FILTER (http_status IS NOT NULL))[(count(http_status) * 95 + 99) // 100] AS p95_ms
FROM api_responses GROUP BY run_id, feed_id"""
