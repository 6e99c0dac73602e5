-- Change of forecast temperature between consecutive issues for the same cell and hour.
WITH fo AS (SELECT *, row_number() OVER () AS pos, CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat,
                   CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon FROM weather_forecast),
fc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_block_id, forecast_datetime, lat, lon ORDER BY pos) AS rn FROM fo) WHERE rn = 1),
p AS (SELECT a.data_block_id, abs(b.temperature - a.temperature) AS c FROM fc a JOIN fc b
      ON b.data_block_id = a.data_block_id + 1 AND a.forecast_datetime = b.forecast_datetime AND a.lat = b.lat AND a.lon = b.lon
      WHERE a.temperature IS NOT NULL AND b.temperature IS NOT NULL)
SELECT data_block_id, count(*) AS revisions, avg(c) AS mean_abs_change, max(c) AS max_abs_change FROM p GROUP BY ALL
