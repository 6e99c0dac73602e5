-- Each segment-hour with the same segment and hour of day two blocks earlier.
WITH r AS (SELECT DISTINCT * FROM meter_readings),
sh AS (SELECT data_block_id, county, is_business, product_type, is_consumption, datetime, sum(target) AS target FROM r GROUP BY ALL),
src AS (SELECT data_block_id + 2 AS data_block_id, county, is_business, product_type, is_consumption, hour(datetime) AS hour,
               sum(target) AS rev_target FROM sh GROUP BY ALL)
SELECT sh.data_block_id, sh.county, sh.is_business, sh.product_type, sh.is_consumption, sh.datetime, src.rev_target
FROM sh LEFT JOIN src ON sh.data_block_id = src.data_block_id AND sh.county = src.county AND sh.is_business = src.is_business
  AND sh.product_type = src.product_type AND sh.is_consumption = src.is_consumption AND hour(sh.datetime) = src.hour
