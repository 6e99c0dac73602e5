-- Hourly prices with the hour of day, issue time dropped.
SELECT DISTINCT forecast_date, data_block_id, CAST(hour(forecast_date) AS INTEGER) AS hour, euros_per_mwh FROM power_prices
