"""DuckDB reference SQL defining the expected results of the layer and quality gate queries."""

from malthouse.functions.sql import (
    blank,
    clean,
    parse_object_array,
    slug,
    strip_whitespace,
)
from malthouse.schema import TEXT_FIELDS
from malthouse.sources.sql import FETCH_CTES

CLEANED_COLUMNS = f"""* REPLACE (
    {clean("brewery_type")} AS brewery_type, {clean("city")} AS city,
    {clean("coalesce(state, state_province)")} AS state, {clean("country")} AS country)"""
RECORD_COLUMNS = ", ".join(
    [
        *(f"record ->> '{name}' AS {name}" for name in TEXT_FIELDS),
        "CASE WHEN json_type(record, 'is_closed') = 'BOOLEAN' THEN (record ->> 'is_closed') = 'true' END AS is_closed",
    ]
)
NO_LOCATION = f"{blank('city')} AND {blank('state')} AND {blank('country')}"

SILVER_CTES = f"""
kept AS (
    SELECT * FROM bronze_records QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY ingest_seq) = 1),
silver AS (
    SELECT *, {slug("city")} AS city_partition, {slug("state")} AS state_partition,
           {slug("country")} AS country_partition
    FROM (SELECT {CLEANED_COLUMNS} FROM kept))"""

LINE_CTES = f"""
parsed_lines AS (
    SELECT *, {blank("line")} AS is_blank,
           CASE WHEN json_valid(line)
                THEN if(json_type(line) = 'OBJECT', [line::JSON], {parse_object_array("line")}) END AS records
    FROM bronze_lines),
line_records AS (
    SELECT run_id, line_seq, generate_subscripts(listed, 1) AS item_no, unnest(listed) AS record
    FROM (SELECT *, coalesce(records, ['{{}}'::JSON]) AS listed FROM parsed_lines WHERE NOT is_blank))"""

PAYLOAD_CTES = f"""{FETCH_CTES},
payloads AS (
    SELECT run_id, count(record) AS record_count,
           count(record) FILTER (NOT json_exists(record, 'id') OR {strip_whitespace("record ->> 'id'")} = '')
               AS missing_id_count
    FROM complete_runs LEFT JOIN fetched USING (run_id) GROUP BY run_id),
landed AS (SELECT * FROM fetched WHERE run_id IN (SELECT run_id FROM payloads WHERE missing_id_count = 0))"""

PAYLOAD_GATE = f"""
WITH {PAYLOAD_CTES}
SELECT *, record_count > 0 AND missing_id_count = 0 AS passed,
       CASE WHEN record_count = 0 THEN 'API returned zero records.'
            WHEN missing_id_count > 0 THEN 'API returned ' || missing_id_count || ' records without id.' END AS message
FROM payloads"""

BRONZE_READ = f"WITH {LINE_CTES} SELECT run_id[:8] AS ingestion_date, run_id, {RECORD_COLUMNS} FROM line_records"

BRONZE_QUARANTINE = f"""
WITH {LINE_CTES}
SELECT line_seq, run_id, if(records IS NULL, 'malformed', 'missing_id') AS reason, line
FROM parsed_lines
WHERE line_seq IN (SELECT line_seq FROM line_records WHERE coalesce({strip_whitespace("record ->> 'id'")}, '') = '')"""

SILVER_BUILD = f"""
WITH {SILVER_CTES}
SELECT run_id, id, name, brewery_type, city, state, state_province, country, latitude, longitude, website_url,
       is_closed, city_partition, state_partition, country_partition
FROM silver"""

SILVER_LOCATION_LOOKUP = f"""
WITH {SILVER_CTES},
fullest AS (SELECT country_partition, state_partition FROM silver GROUP BY ALL ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT run_id, id, name, city, brewery_type, country_partition, state_partition
FROM silver JOIN fullest USING (country_partition, state_partition)"""

SILVER_METRICS = f"""
WITH {SILVER_CTES},
sources AS (SELECT run_id, count(*) AS source_record_count FROM bronze_records GROUP BY run_id)
SELECT run_id, source_record_count, count(*) AS row_count, source_record_count - count(*) AS duplicate_ids_removed,
       count(*) FILTER ({blank("id")}) AS null_id_count,
       count(*) FILTER ({blank("name")}) AS null_name_count,
       count(*) FILTER ({blank("country")}) AS null_country_count,
       count(*) FILTER ({blank("brewery_type")}) AS null_brewery_type_count,
       count(*) FILTER ({NO_LOCATION}) AS records_without_location_count
FROM silver JOIN sources USING (run_id) GROUP BY run_id, source_record_count"""

SILVER_GATE = f"""
WITH findings AS (
    SELECT run_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS rule_no, unnest([
        if(row_count = 0, 'Silver layer is empty after transformation.', NULL),
        if(null_id_count > 0, 'Silver layer contains null or blank ids.', NULL),
        if(row_count > source_record_count, 'Silver layer has more rows than the ingested raw payload.', NULL),
        nullif(records_without_location_count, 0) || ' records are missing city, state and country.',
        nullif(null_country_count, 0) || ' records are missing country.',
        nullif(null_name_count, 0) || ' records are missing brewery name.',
        nullif(null_brewery_type_count, 0) || ' records are missing brewery type.']) AS message
    FROM ({SILVER_METRICS}))
SELECT run_id, rule_no, if(rule_no <= 3, 'error', 'warning') AS severity, message IS NOT NULL AS violated, message,
       bool_and(rule_no > 3 OR message IS NULL) OVER (PARTITION BY run_id) AS run_passed
FROM findings"""

GOLD_BUILD = f"""
WITH {SILVER_CTES}
SELECT run_id, country, state, city, brewery_type, count(*) AS brewery_count FROM silver GROUP BY ALL"""

GOLD_GATE = f"""
WITH {SILVER_CTES}
SELECT run_id, count(*) AS silver_rows, count(DISTINCT row(country, state, city, brewery_type)) AS gold_rows,
       count(*) AS gold_total, count(DISTINCT concat_ws('||', country, state, city)) AS location_count,
       true AS passed, NULL::VARCHAR AS error_message, NULL::VARCHAR AS warning
FROM silver GROUP BY run_id"""

GOLD_METRICS = """
SELECT run_id, count(*) AS row_count, sum(brewery_count)::BIGINT AS aggregated_brewery_count,
       count(DISTINCT brewery_type) AS brewery_type_count,
       count(DISTINCT concat_ws('||', country, state, city)) AS location_count,
       count(DISTINCT row(country, state, city)) AS location_triple_count
FROM gold_archive GROUP BY run_id"""

LATEST_GOLD_RUN = (
    "SELECT * FROM gold_archive WHERE run_id = (SELECT max(run_id) FROM gold_archive)"
)
