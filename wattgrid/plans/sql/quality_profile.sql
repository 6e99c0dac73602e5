-- Shape, column kinds and missing or infinite cells of each input table.
SELECT 'meter_readings' AS table_name, count(*) AS rows, 9 AS columns, 8 AS numeric_columns, 1 AS other_columns,
       count(*) FILTER (WHERE row_id IS NULL) + count(*) FILTER (WHERE county IS NULL) + count(*) FILTER (WHERE is_business IS NULL) + count(*) FILTER (WHERE product_type IS NULL) + count(*) FILTER (WHERE target IS NULL) + count(*) FILTER (WHERE is_consumption IS NULL) + count(*) FILTER (WHERE datetime IS NULL) + count(*) FILTER (WHERE data_block_id IS NULL) + count(*) FILTER (WHERE prediction_unit_id IS NULL) + count(*) FILTER (WHERE isnan(target)) AS missing_values,
       count(*) FILTER (WHERE isinf(target)) AS infinite_values
FROM meter_readings
UNION ALL
SELECT 'client_capacity' AS table_name, count(*) AS rows, 7 AS columns, 6 AS numeric_columns, 1 AS other_columns,
       count(*) FILTER (WHERE product_type IS NULL) + count(*) FILTER (WHERE county IS NULL) + count(*) FILTER (WHERE eic_count IS NULL) + count(*) FILTER (WHERE installed_capacity IS NULL) + count(*) FILTER (WHERE is_business IS NULL) + count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE data_block_id IS NULL) + count(*) FILTER (WHERE isnan(eic_count)) + count(*) FILTER (WHERE isnan(installed_capacity)) AS missing_values,
       count(*) FILTER (WHERE isinf(eic_count)) + count(*) FILTER (WHERE isinf(installed_capacity)) AS infinite_values
FROM client_capacity
UNION ALL
SELECT 'power_prices' AS table_name, count(*) AS rows, 4 AS columns, 2 AS numeric_columns, 2 AS other_columns,
       count(*) FILTER (WHERE forecast_date IS NULL) + count(*) FILTER (WHERE euros_per_mwh IS NULL) + count(*) FILTER (WHERE origin_date IS NULL) + count(*) FILTER (WHERE data_block_id IS NULL) + count(*) FILTER (WHERE isnan(euros_per_mwh)) AS missing_values,
       count(*) FILTER (WHERE isinf(euros_per_mwh)) AS infinite_values
FROM power_prices
UNION ALL
SELECT 'fuel_prices' AS table_name, count(*) AS rows, 5 AS columns, 3 AS numeric_columns, 2 AS other_columns,
       count(*) FILTER (WHERE forecast_date IS NULL) + count(*) FILTER (WHERE lowest_price_per_mwh IS NULL) + count(*) FILTER (WHERE highest_price_per_mwh IS NULL) + count(*) FILTER (WHERE origin_date IS NULL) + count(*) FILTER (WHERE data_block_id IS NULL) + count(*) FILTER (WHERE isnan(lowest_price_per_mwh)) + count(*) FILTER (WHERE isnan(highest_price_per_mwh)) AS missing_values,
       count(*) FILTER (WHERE isinf(lowest_price_per_mwh)) + count(*) FILTER (WHERE isinf(highest_price_per_mwh)) AS infinite_values
FROM fuel_prices
UNION ALL
SELECT 'weather_observed' AS table_name, count(*) AS rows, 18 AS columns, 17 AS numeric_columns, 1 AS other_columns,
       count(*) FILTER (WHERE datetime IS NULL) + count(*) FILTER (WHERE temperature IS NULL) + count(*) FILTER (WHERE dewpoint IS NULL) + count(*) FILTER (WHERE rain IS NULL) + count(*) FILTER (WHERE snowfall IS NULL) + count(*) FILTER (WHERE surface_pressure IS NULL) + count(*) FILTER (WHERE cloudcover_total IS NULL) + count(*) FILTER (WHERE cloudcover_low IS NULL) + count(*) FILTER (WHERE cloudcover_mid IS NULL) + count(*) FILTER (WHERE cloudcover_high IS NULL) + count(*) FILTER (WHERE windspeed_10m IS NULL) + count(*) FILTER (WHERE winddirection_10m IS NULL) + count(*) FILTER (WHERE shortwave_radiation IS NULL) + count(*) FILTER (WHERE direct_solar_radiation IS NULL) + count(*) FILTER (WHERE diffuse_radiation IS NULL) + count(*) FILTER (WHERE latitude IS NULL) + count(*) FILTER (WHERE longitude IS NULL) + count(*) FILTER (WHERE data_block_id IS NULL) + count(*) FILTER (WHERE isnan(temperature)) + count(*) FILTER (WHERE isnan(dewpoint)) + count(*) FILTER (WHERE isnan(rain)) + count(*) FILTER (WHERE isnan(snowfall)) + count(*) FILTER (WHERE isnan(surface_pressure)) + count(*) FILTER (WHERE isnan(cloudcover_total)) + count(*) FILTER (WHERE isnan(cloudcover_low)) + count(*) FILTER (WHERE isnan(cloudcover_mid)) + count(*) FILTER (WHERE isnan(cloudcover_high)) + count(*) FILTER (WHERE isnan(windspeed_10m)) + count(*) FILTER (WHERE isnan(winddirection_10m)) + count(*) FILTER (WHERE isnan(shortwave_radiation)) + count(*) FILTER (WHERE isnan(direct_solar_radiation)) + count(*) FILTER (WHERE isnan(diffuse_radiation)) + count(*) FILTER (WHERE isnan(latitude)) + count(*) FILTER (WHERE isnan(longitude)) AS missing_values,
       count(*) FILTER (WHERE isinf(temperature)) + count(*) FILTER (WHERE isinf(dewpoint)) + count(*) FILTER (WHERE isinf(rain)) + count(*) FILTER (WHERE isinf(snowfall)) + count(*) FILTER (WHERE isinf(surface_pressure)) + count(*) FILTER (WHERE isinf(cloudcover_total)) + count(*) FILTER (WHERE isinf(cloudcover_low)) + count(*) FILTER (WHERE isinf(cloudcover_mid)) + count(*) FILTER (WHERE isinf(cloudcover_high)) + count(*) FILTER (WHERE isinf(windspeed_10m)) + count(*) FILTER (WHERE isinf(winddirection_10m)) + count(*) FILTER (WHERE isinf(shortwave_radiation)) + count(*) FILTER (WHERE isinf(direct_solar_radiation)) + count(*) FILTER (WHERE isinf(diffuse_radiation)) + count(*) FILTER (WHERE isinf(latitude)) + count(*) FILTER (WHERE isinf(longitude)) AS infinite_values
FROM weather_observed
UNION ALL
SELECT 'weather_forecast' AS table_name, count(*) AS rows, 18 AS columns, 16 AS numeric_columns, 2 AS other_columns,
       count(*) FILTER (WHERE latitude IS NULL) + count(*) FILTER (WHERE longitude IS NULL) + count(*) FILTER (WHERE origin_datetime IS NULL) + count(*) FILTER (WHERE hours_ahead IS NULL) + count(*) FILTER (WHERE forecast_datetime IS NULL) + count(*) FILTER (WHERE temperature IS NULL) + count(*) FILTER (WHERE dewpoint IS NULL) + count(*) FILTER (WHERE cloudcover_high IS NULL) + count(*) FILTER (WHERE cloudcover_low IS NULL) + count(*) FILTER (WHERE cloudcover_mid IS NULL) + count(*) FILTER (WHERE cloudcover_total IS NULL) + count(*) FILTER (WHERE u_wind_component_10m IS NULL) + count(*) FILTER (WHERE v_wind_component_10m IS NULL) + count(*) FILTER (WHERE direct_solar_radiation IS NULL) + count(*) FILTER (WHERE surface_solar_radiation_downwards IS NULL) + count(*) FILTER (WHERE snowfall IS NULL) + count(*) FILTER (WHERE total_precipitation IS NULL) + count(*) FILTER (WHERE data_block_id IS NULL) + count(*) FILTER (WHERE isnan(latitude)) + count(*) FILTER (WHERE isnan(longitude)) + count(*) FILTER (WHERE isnan(temperature)) + count(*) FILTER (WHERE isnan(dewpoint)) + count(*) FILTER (WHERE isnan(cloudcover_high)) + count(*) FILTER (WHERE isnan(cloudcover_low)) + count(*) FILTER (WHERE isnan(cloudcover_mid)) + count(*) FILTER (WHERE isnan(cloudcover_total)) + count(*) FILTER (WHERE isnan(u_wind_component_10m)) + count(*) FILTER (WHERE isnan(v_wind_component_10m)) + count(*) FILTER (WHERE isnan(direct_solar_radiation)) + count(*) FILTER (WHERE isnan(surface_solar_radiation_downwards)) + count(*) FILTER (WHERE isnan(snowfall)) + count(*) FILTER (WHERE isnan(total_precipitation)) AS missing_values,
       count(*) FILTER (WHERE isinf(latitude)) + count(*) FILTER (WHERE isinf(longitude)) + count(*) FILTER (WHERE isinf(temperature)) + count(*) FILTER (WHERE isinf(dewpoint)) + count(*) FILTER (WHERE isinf(cloudcover_high)) + count(*) FILTER (WHERE isinf(cloudcover_low)) + count(*) FILTER (WHERE isinf(cloudcover_mid)) + count(*) FILTER (WHERE isinf(cloudcover_total)) + count(*) FILTER (WHERE isinf(u_wind_component_10m)) + count(*) FILTER (WHERE isinf(v_wind_component_10m)) + count(*) FILTER (WHERE isinf(direct_solar_radiation)) + count(*) FILTER (WHERE isinf(surface_solar_radiation_downwards)) + count(*) FILTER (WHERE isinf(snowfall)) + count(*) FILTER (WHERE isinf(total_precipitation)) AS infinite_values
FROM weather_forecast
UNION ALL
SELECT 'station_county_map' AS table_name, count(*) AS rows, 4 AS columns, 3 AS numeric_columns, 1 AS other_columns,
       count(*) FILTER (WHERE county_name IS NULL) + count(*) FILTER (WHERE longitude IS NULL) + count(*) FILTER (WHERE latitude IS NULL) + count(*) FILTER (WHERE county IS NULL) + count(*) FILTER (WHERE isnan(longitude)) + count(*) FILTER (WHERE isnan(latitude)) AS missing_values,
       count(*) FILTER (WHERE isinf(longitude)) + count(*) FILTER (WHERE isinf(latitude)) AS infinite_values
FROM station_county_map
