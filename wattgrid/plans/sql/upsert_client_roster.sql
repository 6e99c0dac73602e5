-- Latest capacity report per client, nulls included.
WITH c AS (SELECT DISTINCT county, is_business, product_type, eic_count, installed_capacity, date, data_block_id FROM client_capacity),
r AS (SELECT *, row_number() OVER (PARTITION BY county, is_business, product_type ORDER BY data_block_id DESC) AS rn FROM c)
SELECT county, is_business, product_type, eic_count, installed_capacity, date, data_block_id AS last_block FROM r WHERE rn = 1
