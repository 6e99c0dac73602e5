-- Forecast weather on integer cells, first row per block, time and cell in source order, wind and rain.
WITH o AS (SELECT *, row_number() OVER () AS pos, CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat,
                  CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon FROM weather_forecast),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_block_id, forecast_datetime, lat, lon ORDER BY pos) AS rn FROM o) WHERE rn = 1)
SELECT data_block_id, forecast_datetime AS datetime, lat AS latitude, lon AS longitude, hours_ahead,
       temperature, dewpoint, cloudcover_high, cloudcover_low, cloudcover_mid, cloudcover_total,
       u_wind_component_10m, v_wind_component_10m, direct_solar_radiation, surface_solar_radiation_downwards,
       snowfall, total_precipitation,
       CASE WHEN total_precipitation - snowfall < 0 THEN 0 ELSE total_precipitation - snowfall END AS rain,
       sqrt(u_wind_component_10m ^ 2 + v_wind_component_10m ^ 2) AS windspeed_10m,
       u_wind_component_10m / (sqrt(u_wind_component_10m ^ 2 + v_wind_component_10m ^ 2) + 1e-7) AS cos_winddirection_10m,
       v_wind_component_10m / (sqrt(u_wind_component_10m ^ 2 + v_wind_component_10m ^ 2) + 1e-7) AS sin_winddirection_10m
FROM f
