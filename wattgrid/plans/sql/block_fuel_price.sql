-- Gas price pair of each block from its first row in source order.
WITH f AS (SELECT *, row_number() OVER () AS pos FROM fuel_prices)
SELECT data_block_id, arg_min(lowest_price_per_mwh, pos) AS lowest_price_per_mwh,
       arg_min(highest_price_per_mwh, pos) AS highest_price_per_mwh
FROM f GROUP BY data_block_id
