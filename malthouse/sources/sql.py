"""DuckDB reference SQL defining the expected results of the pagination queries."""

from malthouse.functions.sql import parse_object_array

FETCH_CTES = f"""
tries AS (
    SELECT run_id, feed_id, page, attempt,
           CASE WHEN attempt BETWEEN 1 AND 3 AND http_status < 400 THEN {parse_object_array("body")} END AS records
    FROM api_responses),
answers AS (
    SELECT * FROM tries
    QUALIFY row_number() OVER (PARTITION BY run_id, feed_id, page ORDER BY records IS NULL, attempt) = 1),
walked AS (
    SELECT *, page = 1 + count(*) FILTER (page >= 1 AND len(records) > 0) OVER (
        PARTITION BY run_id, feed_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM answers),
complete_runs AS (
    SELECT run_id FROM walked GROUP BY run_id
    HAVING count(DISTINCT feed_id) = count(*) FILTER (reached AND len(records) = 0)),
fetched AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY feed_id, page, item_no) AS record_no
    FROM (SELECT run_id, feed_id, page, generate_subscripts(records, 1) AS item_no, unnest(records) AS record
          FROM walked SEMI JOIN complete_runs USING (run_id) WHERE reached))"""

PAGED_FETCH = f"""
WITH {FETCH_CTES}
SELECT run_id, record_no, feed_id, page, item_no::INT AS item_no, record ->> 'id' AS id, record ->> 'name' AS name
FROM fetched"""

PAGE_RETRY_OUTCOMES = f"""
WITH {FETCH_CTES}
SELECT run_id, feed_id, page,
       CASE WHEN records IS NULL THEN 'failed' WHEN len(records) = 0 THEN 'empty' ELSE 'records' END AS outcome,
       if(records IS NULL, 3, attempt) AS tries,
       [0, 2, 6][if(records IS NULL, 3, attempt)] AS wait_seconds,
       len(records)::INT AS record_count,
       reached
FROM walked"""
