-- Each block's first reading and the midnight of its day.
SELECT data_block_id, min(datetime) AS first_reading, CAST(CAST(min(datetime) AS DATE) AS TIMESTAMP) AS day_start
FROM meter_readings GROUP BY data_block_id
