-- Rows, exact repeats and keys with conflicting rows per weather table and block.
WITH od AS (SELECT data_block_id, datetime AS t, latitude, longitude, n
            FROM (SELECT *, count(*) AS n FROM weather_observed GROUP BY ALL)),
fd AS (SELECT data_block_id, forecast_datetime AS t, latitude, longitude, n
       FROM (SELECT *, count(*) AS n FROM weather_forecast GROUP BY ALL)),
k AS (SELECT 'weather_observed' AS table_name, data_block_id, t, latitude, longitude, sum(n) AS r, count(*) AS d
      FROM od GROUP BY ALL
      UNION ALL
      SELECT 'weather_forecast', data_block_id, t, latitude, longitude, sum(n), count(*) FROM fd GROUP BY ALL)
SELECT table_name, data_block_id, sum(r) AS rows, sum(r) - sum(d) AS exact_repeats,
       count(*) FILTER (WHERE d > 1) AS conflicting_keys
FROM k GROUP BY ALL
