-- Which blocks have a full forecast window, a full observed context and a fully observed day.
WITH b AS (SELECT data_block_id, CAST(CAST(min(datetime) AS DATE) AS TIMESTAMP) AS day_start FROM meter_readings GROUP BY ALL),
fh AS (SELECT b.data_block_id, count(DISTINCT f.forecast_datetime) AS n FROM b JOIN weather_forecast f USING (data_block_id)
       WHERE f.forecast_datetime BETWEEN b.day_start - INTERVAL 21 HOUR AND b.day_start + INTERVAL 25 HOUR GROUP BY ALL),
ch AS (SELECT b.data_block_id, count(DISTINCT o.datetime) AS n FROM b JOIN weather_observed o USING (data_block_id)
       WHERE o.datetime BETWEEN b.day_start - INTERVAL 19 HOUR AND b.day_start - INTERVAL 14 HOUR GROUP BY ALL),
lh AS (SELECT CAST(datetime AS DATE) AS day, count(DISTINCT hour(datetime)) AS n FROM weather_observed GROUP BY ALL),
r AS (SELECT b.data_block_id, b.day_start, CAST(coalesce(fh.n, 0) AS INTEGER) AS forecast_hours,
             CAST(coalesce(ch.n, 0) AS INTEGER) AS context_hours, CAST(coalesce(lh.n, 0) AS INTEGER) AS label_hours
      FROM b LEFT JOIN fh USING (data_block_id) LEFT JOIN ch USING (data_block_id)
      LEFT JOIN lh ON lh.day = CAST(b.day_start AS DATE))
SELECT *, forecast_hours = 47 AND context_hours = 6 AND label_hours = 24 AS usable FROM r
