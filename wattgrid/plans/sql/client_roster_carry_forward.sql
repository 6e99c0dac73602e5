-- Per block, every client seen so far with its latest report at or before the block.
WITH c AS (SELECT DISTINCT data_block_id, county, is_business, product_type, eic_count, installed_capacity FROM client_capacity),
b AS (SELECT DISTINCT data_block_id AS b FROM client_capacity),
k AS (SELECT DISTINCT county, is_business, product_type FROM c),
cand AS (SELECT b.b, k.*, (SELECT max(data_block_id) FROM c WHERE c.county = k.county AND c.is_business = k.is_business
                              AND c.product_type = k.product_type AND c.data_block_id <= b.b) AS source_block
         FROM b, k)
SELECT cand.b AS data_block_id, cand.county, cand.is_business, cand.product_type, c.eic_count, c.installed_capacity,
       cand.source_block, cand.source_block < cand.b AS carried
FROM cand JOIN c ON c.data_block_id = cand.source_block AND c.county = cand.county AND c.is_business = cand.is_business
  AND c.product_type = cand.product_type
