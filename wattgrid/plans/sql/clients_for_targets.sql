-- Capacity of each client the readings of a block need, with defaults 6 and 168.
WITH k AS (SELECT DISTINCT data_block_id, county, is_business, product_type FROM meter_readings),
c AS (SELECT DISTINCT data_block_id, county, is_business, product_type, eic_count, installed_capacity FROM client_capacity)
SELECT k.*, coalesce(c.eic_count, 6) AS eic_count, coalesce(c.installed_capacity, 168) AS installed_capacity
FROM k LEFT JOIN c USING (data_block_id, county, is_business, product_type)
