"""DuckDB reference SQL for the trend forecast."""

from malthouse.dashboard.sql import LABELLED_CTE

STATE_COUNT_FORECAST = f"""
WITH {LABELLED_CTE},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY run_id) AS x FROM labelled),
slots AS (
    SELECT country, state, unnest(generate_series(1, (SELECT max(x) FROM numbered))) AS x
    FROM (SELECT DISTINCT country, state FROM labelled)),
points AS (
    SELECT country, state, x, coalesce(sum(brewery_count), 0)::BIGINT AS y
    FROM slots LEFT JOIN numbered USING (country, state, x) GROUP BY ALL),
lines AS (
    SELECT country, state, arg_max(y, x) AS last_count, avg(y) AS mean_count,
           if(count(*) = 1, avg(y), regr_intercept(y, x) + regr_slope(y, x) * (count(*) + 1)) AS ahead
    FROM points GROUP BY country, state)
SELECT * EXCLUDE (ahead), if(ahead < 0.000001, 0, ahead) AS forecast_count FROM lines"""
