-- Whole hours from each block's first forecast time.
WITH d AS (SELECT DISTINCT data_block_id, forecast_datetime AS datetime FROM weather_forecast)
SELECT data_block_id, datetime,
       CAST(date_diff('hour', min(datetime) OVER (PARTITION BY data_block_id), datetime) AS INTEGER) AS hour_offset
FROM d
