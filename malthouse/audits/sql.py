"""DuckDB reference queries that define the expected audit results."""

from malthouse.functions.sql import blank, clean, or_unknown, slug, strip_whitespace
from malthouse.layers.sql import CLEANED_COLUMNS, LINE_CTES, NO_LOCATION, SILVER_CTES
from malthouse.schema import LISTING_FIELDS, TEXT_FIELDS
from malthouse.sources.sql import FETCH_CTES

BRONZE_SCHEMA_DRIFT = f"""
WITH {LINE_CTES},
members AS (
    SELECT run_id, field_name, json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT run_id, record, unnest(list_distinct(json_keys(record))) AS field_name FROM line_records)),
seen AS (
    SELECT run_id, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS record_count
    FROM members GROUP BY ALL)
SELECT *, field_name IN {LISTING_FIELDS} AS in_schema,
       in_schema AND json_type IN ('null', if(field_name = 'is_closed', 'boolean', 'string')) AS fits,
       row_number() OVER (PARTITION BY field_name, json_type ORDER BY run_id) = 1 AS is_new
FROM seen"""

FIELD_PROFILE = f"""
WITH cells AS (
    SELECT run_id, unnest({list(TEXT_FIELDS)}) AS field_name, unnest([{", ".join(TEXT_FIELDS)}]) AS text
    FROM bronze_records),
tops AS (
    SELECT run_id, field_name, text AS top_value, count(*) AS top_count FROM cells WHERE text IS NOT NULL
    GROUP BY run_id, field_name, text
    QUALIFY row_number() OVER (PARTITION BY run_id, field_name ORDER BY count(*) DESC, text) = 1)
SELECT run_id, field_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length, top_value, coalesce(top_count, 0) AS top_count
FROM cells LEFT JOIN tops USING (run_id, field_name) GROUP BY run_id, field_name, top_value, top_count"""

DUPLICATE_ID_AUDIT = f"""
SELECT run_id, id, count(*) AS copies, min(ingest_seq) AS kept_seq, count(DISTINCT variant) AS variants,
       count(DISTINCT row(country, state, city, brewery_type)) AS gold_groups
FROM (SELECT {CLEANED_COLUMNS}, row({", ".join(LISTING_FIELDS)}) AS variant FROM bronze_records)
GROUP BY run_id, id HAVING count(*) > 1"""

REPEAT_ORIGIN_AUDIT = f"""
WITH {FETCH_CTES},
copies AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id, id, feed_id, page ORDER BY record_no) AS on_page,
           row_number() OVER (PARTITION BY run_id, id, feed_id ORDER BY record_no) AS in_feed,
           row_number() OVER (PARTITION BY run_id, id ORDER BY record_no) AS in_run
    FROM (SELECT *, record ->> 'id' AS id FROM fetched))
SELECT run_id, count(*) AS records, count(*) FILTER (in_run = 1) AS distinct_ids,
       count(*) FILTER (on_page > 1) AS repeats_within_page,
       count(*) FILTER (on_page = 1 AND in_feed > 1) AS repeats_across_pages,
       count(*) FILTER (in_feed = 1 AND in_run > 1) AS repeats_across_feeds
FROM copies GROUP BY run_id"""

LATE_RECORD_AUDIT = """
WITH cutoffs AS (
    SELECT run_id, (SELECT min(landed_at) FROM bronze_records later WHERE later.run_id > runs.run_id) AS cutoff
    FROM (SELECT DISTINCT run_id FROM bronze_records) runs),
arrivals AS (
    SELECT *, min(landed_at) OVER (PARTITION BY run_id, id) AS first_landed_at
    FROM bronze_records JOIN cutoffs USING (run_id))
SELECT run_id, cutoff, count(*) AS row_count, count(*) FILTER (landed_at >= cutoff) AS late_rows,
       count(DISTINCT id) FILTER (first_landed_at >= cutoff) AS late_only_ids, max(landed_at) AS last_landed_at
FROM arrivals GROUP BY run_id, cutoff"""

RECORDS_WITHOUT_LOCATION = f"""
WITH {SILVER_CTES} SELECT run_id, id, name, postal_code, latitude, longitude FROM silver WHERE {NO_LOCATION}"""

STATE_FALLBACK_AUDIT = f"""
WITH {SILVER_CTES}
SELECT run_id,
       CASE WHEN {blank("state_province")} THEN if({blank("state")}, 'neither', 'state_only')
            WHEN state IS NULL THEN 'fallback'
            WHEN {blank("state")} THEN 'fallback_blocked'
            ELSE if({clean("state")} = {clean("state_province")}, 'agree', 'conflict') END AS outcome,
       count(*) AS record_count
FROM kept GROUP BY ALL"""

LOCATION_SLUGS = f"""
WITH raw AS (
    SELECT unnest(['country', 'state', 'city']) AS field_name,
           unnest([country, coalesce(state, state_province), city]) AS raw_value
    FROM bronze_records),
named AS (
    SELECT field_name, raw_value, count(*) AS row_count, {slug(clean("raw_value"))} AS slug,
           replace(lower({or_unknown(strip_whitespace("raw_value"))}), ' ', '_') AS strict_slug
    FROM raw GROUP BY field_name, raw_value)
SELECT *, count(*) OVER (PARTITION BY field_name, slug) AS spellings FROM named"""

PARTITION_LAYOUT_REPORT = f"""
WITH {SILVER_CTES},
sizes AS (
    SELECT run_id, 'country' AS layout, count(*) AS n FROM silver GROUP BY run_id, country_partition
    UNION ALL SELECT run_id, 'state', count(*) FROM silver GROUP BY run_id, country_partition, state_partition
    UNION ALL SELECT run_id, 'city', count(*) FROM silver
    GROUP BY run_id, country_partition, state_partition, city_partition)
SELECT run_id, layout, count(*) AS folders, max(n) AS largest_rows,
       list_sort(list(n))[(count(*) + 1) // 2] AS median_rows, count(*) FILTER (n = 1) AS single_row_folders
FROM sizes GROUP BY run_id, layout"""
