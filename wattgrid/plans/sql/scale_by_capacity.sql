-- Production targets per unit of installed capacity (168 when unknown); consumption unchanged.
WITH r AS (SELECT DISTINCT * FROM meter_readings),
sh AS (SELECT data_block_id, county, is_business, product_type, is_consumption, datetime, sum(target) AS target FROM r GROUP BY ALL),
c AS (SELECT DISTINCT data_block_id, county, is_business, product_type, installed_capacity FROM client_capacity),
j AS (SELECT sh.*, coalesce(c.installed_capacity, 168) AS installed_capacity
      FROM sh LEFT JOIN c USING (data_block_id, county, is_business, product_type))
SELECT *, CASE WHEN coalesce(is_consumption, 0) = 0 THEN (CASE WHEN installed_capacity = 0 THEN NULL ELSE target / installed_capacity END)
               ELSE target END AS scaled_target
FROM j
