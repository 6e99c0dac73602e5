-- Observed weather on integer cells, first row per key in source order, derived wind and precipitation.
WITH o AS (SELECT *, row_number() OVER () AS pos, CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat,
                  CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon FROM weather_observed),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_block_id, datetime, lat, lon ORDER BY pos) AS rn FROM o) WHERE rn = 1)
SELECT data_block_id, datetime, lat AS latitude, lon AS longitude, temperature, dewpoint,
       rain / 1000 AS rain, snowfall / 1000 AS snowfall, rain / 1000 + snowfall / 1000 AS total_precipitation,
       surface_pressure, cloudcover_total, cloudcover_low, cloudcover_mid, cloudcover_high, windspeed_10m,
       windspeed_10m * cos(radians(winddirection_10m)) AS u_wind_component_10m,
       windspeed_10m * sin(radians(winddirection_10m)) AS v_wind_component_10m,
       cos(radians(winddirection_10m)) AS cos_winddirection_10m, sin(radians(winddirection_10m)) AS sin_winddirection_10m,
       shortwave_radiation, direct_solar_radiation, diffuse_radiation
FROM f
