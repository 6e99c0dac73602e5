-- Distinct priced hours per block, hours missing of 24, first and last price time.
SELECT data_block_id, CAST(count(DISTINCT hour(forecast_date)) AS INTEGER) AS present_hours,
       CAST(24 - count(DISTINCT hour(forecast_date)) AS INTEGER) AS missing_hours,
       min(forecast_date) AS first_price, max(forecast_date) AS last_price
FROM power_prices GROUP BY data_block_id
