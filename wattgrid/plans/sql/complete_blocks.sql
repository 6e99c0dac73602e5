-- Which blocks have every input a feature row needs.
WITH b AS (SELECT DISTINCT data_block_id FROM meter_readings),
f AS (SELECT b.data_block_id,
        b.data_block_id - 2 IN (SELECT data_block_id FROM meter_readings) AS has_lag_source,
        b.data_block_id IN (SELECT data_block_id FROM client_capacity) AS has_clients,
        b.data_block_id IN (SELECT data_block_id FROM power_prices) AS has_power,
        b.data_block_id IN (SELECT data_block_id FROM fuel_prices) AS has_fuel,
        b.data_block_id IN (SELECT data_block_id FROM weather_observed) AS has_observed,
        b.data_block_id IN (SELECT data_block_id FROM weather_forecast) AS has_forecast
      FROM b)
SELECT *, has_lag_source AND has_clients AND has_power AND has_observed AND has_forecast AS complete FROM f
