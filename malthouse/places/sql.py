"""DuckDB reference SQL for the place queries. It uses all-pairs comparisons, so it only suits small datasets."""

from malthouse.functions.sql import blank, clean
from malthouse.history.sql import PLACE_CTES

_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_COORDINATE_CTES = f"""{PLACE_CTES},
judged AS (
    SELECT *, TRY_CAST(latitude AS DECIMAL(34, 28)) AS y, TRY_CAST(longitude AS DECIMAL(34, 28)) AS x,
           CASE WHEN {blank("latitude")} OR {blank("longitude")} THEN 'missing'
                WHEN NOT regexp_full_match(latitude, {_DECIMAL_PATTERN}) OR NOT regexp_full_match(longitude, {_DECIMAL_PATTERN})
                    THEN 'not_numeric'
                WHEN y = 0 AND x = 0 THEN 'zero'
                WHEN abs(y) <= 90 AND abs(x) <= 180 THEN 'ok'
                WHEN abs(x) <= 90 AND abs(y) <= 180 THEN 'swapped' ELSE 'out_of_range' END AS verdict
    FROM places),
located AS (SELECT * FROM judged WHERE verdict = 'ok')"""

COORDINATE_AUDIT = f"""
WITH {_COORDINATE_CTES}
SELECT id, verdict, (CASE verdict WHEN 'ok' THEN latitude WHEN 'swapped' THEN longitude END)::DOUBLE AS lat,
       (CASE verdict WHEN 'ok' THEN longitude WHEN 'swapped' THEN latitude END)::DOUBLE AS lon
FROM judged"""

NEAREST_BREWERY = f"""
WITH {_COORDINATE_CTES},
points AS (
    SELECT id, latitude::DOUBLE AS lat,
           CASE WHEN abs(y) = 90 THEN 0 WHEN x = -180 THEN 180 ELSE longitude::DOUBLE END AS lon
    FROM located),
near AS (
    SELECT a.id, b.id AS nearest_id,
           2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
    FROM points a JOIN points b ON a.id <> b.id AND b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1 WHERE distance_km <= 10)
SELECT id, nearest_id, distance_km FROM points LEFT JOIN near USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, nearest_id) = 1"""

BREWERY_DISTRICTS = f"""
WITH RECURSIVE {_COORDINATE_CTES},
dense AS (
    SELECT floor(y * 10)::INT AS lat_cell, floor(x * 10)::INT AS lon_cell, count(*) AS places
    FROM located GROUP BY ALL HAVING count(*) >= 3),
reach(lat_cell, lon_cell, to_lat, to_lon) AS (
    SELECT lat_cell, lon_cell, lat_cell, lon_cell FROM dense
    UNION
    SELECT reach.lat_cell, reach.lon_cell, dense.lat_cell, dense.lon_cell
    FROM reach JOIN dense ON abs(dense.lat_cell - to_lat) <= 1 AND abs(dense.lon_cell - to_lon) <= 1),
named AS (SELECT * FROM reach QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY to_lat, to_lon) = 1)
SELECT lat_cell, lon_cell, dense.places, to_lat AS district_lat_cell, to_lon AS district_lon_cell,
       sum(dense.places) OVER (PARTITION BY to_lat, to_lon)::BIGINT AS district_places
FROM dense JOIN named USING (lat_cell, lon_cell)"""

LOCATION_FROM_COORDINATES = f"""
WITH {_COORDINATE_CTES},
cells AS (
    SELECT id, floor(y) AS y, floor(x) AS x, unnest(['country', 'state']) AS field_name,
           unnest([nullif(country, ''), nullif(state, '')]) AS text
    FROM located),
winners AS (
    SELECT y, x, field_name, text AS proposed_value, count(*) AS votes, sum(count(*)) OVER poll AS voters
    FROM cells WHERE text IS NOT NULL GROUP BY y, x, field_name, text
    WINDOW poll AS (PARTITION BY y, x, field_name) QUALIFY row_number() OVER (poll ORDER BY count(*) DESC, text) = 1)
SELECT id, field_name, proposed_value, coalesce(votes, 0) AS votes, coalesce(voters, 0)::BIGINT AS voters
FROM cells LEFT JOIN winners USING (y, x, field_name) WHERE text IS NULL"""

_PHONE_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"

DUPLICATE_PLACE_CLUSTERS = f"""
WITH RECURSIVE {PLACE_CTES},
contacts AS (
    SELECT id, 'phone ' || digits AS contact FROM (SELECT id, {_PHONE_DIGITS} AS digits FROM places)
    WHERE length(digits) >= 7 AND digits <> repeat(digits[1], length(digits))
    UNION ALL SELECT id, 'web ' || {clean("website_url")} FROM places WHERE NOT {blank("website_url")}),
reach(id, other) AS (
    SELECT id, id FROM places
    UNION
    SELECT reach.id, b.id FROM reach JOIN contacts a ON a.id = other JOIN contacts b ON a.contact = b.contact)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id"""

GOLD_BY_BUSINESS = f"""
WITH {PLACE_CTES}
SELECT country, state, city, brewery_type, count(*) AS listings, count(DISTINCT cluster_id) AS businesses,
       count(*) FILTER (id = cluster_id) AS based_here
FROM places JOIN ({DUPLICATE_PLACE_CLUSTERS}) USING (id) GROUP BY ALL"""
