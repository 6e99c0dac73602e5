-- Connections and the two-block lagged target per unit of installed capacity.
WITH r AS (SELECT DISTINCT * FROM meter_readings),
sh AS (SELECT data_block_id, county, is_business, product_type, is_consumption, datetime, sum(target) AS target FROM r GROUP BY ALL),
src AS (SELECT data_block_id + 2 AS data_block_id, county, is_business, product_type, is_consumption, hour(datetime) AS hour,
               sum(target) AS rev_target FROM sh GROUP BY ALL),
c AS (SELECT DISTINCT data_block_id, county, is_business, product_type, eic_count, installed_capacity FROM client_capacity),
j AS (SELECT sh.*, src.rev_target, coalesce(c.eic_count, 6) AS eic, coalesce(c.installed_capacity, 168) AS cap
      FROM sh LEFT JOIN src ON sh.data_block_id = src.data_block_id AND sh.county = src.county
        AND sh.is_business = src.is_business AND sh.product_type = src.product_type
        AND sh.is_consumption = src.is_consumption AND hour(sh.datetime) = src.hour
      LEFT JOIN c ON sh.data_block_id = c.data_block_id AND sh.county = c.county AND sh.is_business = c.is_business
        AND sh.product_type = c.product_type)
SELECT data_block_id, county, is_business, product_type, is_consumption, datetime,
       CASE WHEN cap = 0 THEN NULL ELSE eic / cap END AS eic_per_cap,
       CASE WHEN cap = 0 THEN NULL ELSE rev_target / cap END AS rev_tar_per_cap
FROM j
