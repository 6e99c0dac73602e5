-- Production per client and block over its installed capacity times 24 hours.
WITH r AS (SELECT DISTINCT * FROM meter_readings),
p AS (SELECT data_block_id, county, is_business, product_type, coalesce(sum(target), 0) AS production_kwh
      FROM r WHERE is_consumption = 0 GROUP BY ALL),
c AS (SELECT DISTINCT data_block_id, county, is_business, product_type, installed_capacity FROM client_capacity)
SELECT p.*, c.installed_capacity,
       CASE WHEN c.installed_capacity IS NULL OR c.installed_capacity = 0 THEN NULL
            ELSE p.production_kwh / (c.installed_capacity * 24) END AS capacity_factor
FROM p LEFT JOIN c USING (data_block_id, county, is_business, product_type)
