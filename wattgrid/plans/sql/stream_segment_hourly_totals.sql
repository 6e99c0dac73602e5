-- Segment-hour totals over distinct readings.
WITH r AS (SELECT DISTINCT * FROM meter_readings)
SELECT data_block_id, county, is_business, product_type, is_consumption, datetime, sum(target) AS target, count(*) AS readings
FROM r GROUP BY ALL
