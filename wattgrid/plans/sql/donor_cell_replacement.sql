-- Cleaned observed weather with faulty cells taking their donor cell's non-null values.
WITH o AS (SELECT *, row_number() OVER () AS pos, CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat,
                  CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon FROM weather_observed),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_block_id, datetime, lat, lon ORDER BY pos) AS rn FROM o) WHERE rn = 1),
clean AS (SELECT data_block_id, datetime, lat AS latitude, lon AS longitude, temperature, dewpoint,
       rain / 1000 AS rain, snowfall / 1000 AS snowfall, rain / 1000 + snowfall / 1000 AS total_precipitation,
       surface_pressure, cloudcover_total, cloudcover_low, cloudcover_mid, cloudcover_high, windspeed_10m,
       windspeed_10m * cos(radians(winddirection_10m)) AS u_wind_component_10m,
       windspeed_10m * sin(radians(winddirection_10m)) AS v_wind_component_10m,
       cos(radians(winddirection_10m)) AS cos_winddirection_10m, sin(radians(winddirection_10m)) AS sin_winddirection_10m,
       shortwave_radiation, direct_solar_radiation, diffuse_radiation FROM f),
map AS (SELECT DISTINCT CAST(round_even(latitude * 10, 0) AS INTEGER) AS latitude, CAST(round_even(longitude * 10, 0) AS INTEGER) AS longitude, county
        FROM station_county_map WHERE county IS NOT NULL),
pairs AS (SELECT * FROM (VALUES (576, 232, 579, 232), (576, 242, 579, 242)) p(flat, flon, dlat, dlon)),
j AS (SELECT c.*, d.temperature AS d_temperature , d.dewpoint AS d_dewpoint, d.rain AS d_rain, d.snowfall AS d_snowfall, d.total_precipitation AS d_total_precipitation, d.surface_pressure AS d_surface_pressure, d.cloudcover_total AS d_cloudcover_total, d.cloudcover_low AS d_cloudcover_low, d.cloudcover_mid AS d_cloudcover_mid, d.cloudcover_high AS d_cloudcover_high, d.windspeed_10m AS d_windspeed_10m, d.u_wind_component_10m AS d_u_wind_component_10m, d.v_wind_component_10m AS d_v_wind_component_10m, d.cos_winddirection_10m AS d_cos_winddirection_10m, d.sin_winddirection_10m AS d_sin_winddirection_10m, d.shortwave_radiation AS d_shortwave_radiation, d.direct_solar_radiation AS d_direct_solar_radiation, d.diffuse_radiation AS d_diffuse_radiation
        FROM clean c LEFT JOIN pairs p ON c.latitude = p.flat AND c.longitude = p.flon
        LEFT JOIN clean d ON d.latitude = p.dlat AND d.longitude = p.dlon AND d.data_block_id = c.data_block_id AND d.datetime = c.datetime)
SELECT data_block_id, datetime, latitude, longitude , coalesce(d_temperature, temperature) AS temperature, coalesce(d_dewpoint, dewpoint) AS dewpoint, coalesce(d_rain, rain) AS rain, coalesce(d_snowfall, snowfall) AS snowfall, coalesce(d_total_precipitation, total_precipitation) AS total_precipitation, coalesce(d_surface_pressure, surface_pressure) AS surface_pressure, coalesce(d_cloudcover_total, cloudcover_total) AS cloudcover_total, coalesce(d_cloudcover_low, cloudcover_low) AS cloudcover_low, coalesce(d_cloudcover_mid, cloudcover_mid) AS cloudcover_mid, coalesce(d_cloudcover_high, cloudcover_high) AS cloudcover_high, coalesce(d_windspeed_10m, windspeed_10m) AS windspeed_10m, coalesce(d_u_wind_component_10m, u_wind_component_10m) AS u_wind_component_10m, coalesce(d_v_wind_component_10m, v_wind_component_10m) AS v_wind_component_10m, coalesce(d_cos_winddirection_10m, cos_winddirection_10m) AS cos_winddirection_10m, coalesce(d_sin_winddirection_10m, sin_winddirection_10m) AS sin_winddirection_10m, coalesce(d_shortwave_radiation, shortwave_radiation) AS shortwave_radiation, coalesce(d_direct_solar_radiation, direct_solar_radiation) AS direct_solar_radiation, coalesce(d_diffuse_radiation, diffuse_radiation) AS diffuse_radiation FROM j
