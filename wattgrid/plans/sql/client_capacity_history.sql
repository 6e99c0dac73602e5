-- Validity ranges in blocks of each client's unchanged capacity values.
WITH c AS (SELECT DISTINCT county, is_business, product_type, data_block_id, eic_count, installed_capacity FROM client_capacity),
l AS (SELECT *, lag(eic_count) OVER w AS pe, lag(installed_capacity) OVER w AS pc, row_number() OVER w AS rn
      FROM c WINDOW w AS (PARTITION BY county, is_business, product_type ORDER BY data_block_id)),
s AS (SELECT * FROM l WHERE rn = 1 OR eic_count IS DISTINCT FROM pe OR installed_capacity IS DISTINCT FROM pc)
SELECT county, is_business, product_type, data_block_id AS valid_from_block,
       lead(data_block_id) OVER (PARTITION BY county, is_business, product_type ORDER BY data_block_id) - 1 AS valid_to_block,
       eic_count, installed_capacity
FROM s
