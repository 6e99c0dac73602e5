-- Hourly target per segment and block, smallest row id and distinct units.
WITH r AS (SELECT DISTINCT * FROM meter_readings)
SELECT data_block_id, county, is_business, product_type, is_consumption, datetime,
       sum(target) AS target, min(row_id) AS row_id, count(DISTINCT prediction_unit_id) AS units
FROM r GROUP BY ALL
