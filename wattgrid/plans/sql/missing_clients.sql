-- Known clients absent from a block's report, with the last block they reported in.
WITH c AS (SELECT DISTINCT data_block_id, county, is_business, product_type FROM client_capacity),
b AS (SELECT DISTINCT data_block_id AS b FROM client_capacity),
k AS (SELECT DISTINCT county, is_business, product_type FROM c),
cand AS (SELECT b.b, k.*, (SELECT max(data_block_id) FROM c WHERE c.county = k.county AND c.is_business = k.is_business
                              AND c.product_type = k.product_type AND c.data_block_id < b.b) AS last_block,
                EXISTS (SELECT 1 FROM c WHERE c.county = k.county AND c.is_business = k.is_business
                        AND c.product_type = k.product_type AND c.data_block_id = b.b) AS present
         FROM b, k)
SELECT b AS data_block_id, county, is_business, product_type, last_block FROM cand
WHERE last_block IS NOT NULL AND NOT present
