-- Every segment of a block on the 24 hours of the block's day.
WITH r AS (SELECT DISTINCT * FROM meter_readings),
sh AS (SELECT data_block_id, county, is_business, product_type, is_consumption, datetime, sum(target) AS target FROM r GROUP BY ALL),
b AS (SELECT data_block_id, CAST(CAST(min(datetime) AS DATE) AS TIMESTAMP) AS d FROM meter_readings GROUP BY ALL),
s AS (SELECT DISTINCT data_block_id, county, is_business, product_type, is_consumption FROM sh),
spine AS (SELECT s.*, b.d + to_hours(h) AS datetime FROM s JOIN b USING (data_block_id), range(0, 24) t(h))
SELECT spine.data_block_id, spine.county, spine.is_business, spine.product_type, spine.is_consumption, spine.datetime, sh.target
FROM spine LEFT JOIN sh USING (data_block_id, county, is_business, product_type, is_consumption, datetime)
