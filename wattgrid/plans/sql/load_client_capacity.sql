-- Client capacity, one row per client and block.
SELECT DISTINCT county, is_business, product_type, data_block_id, eic_count, installed_capacity, date FROM client_capacity
