"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

LINE_DEDUP = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        '{ascii_uppercase}', '{ascii_lowercase}') AS line_key
    FROM lines),
holders AS (SELECT line_key, count(DISTINCT doc_id) AS documents, max(doc_id) AS keeper FROM keyed GROUP BY line_key),
judged AS (
    SELECT *, length(line_key) >= 20 AND documents >= 3 AND doc_id < keeper AS dropped
    FROM keyed JOIN holders USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
