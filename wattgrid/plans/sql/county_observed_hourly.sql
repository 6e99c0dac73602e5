-- Cell-mean observed weather per block, metered county and hour of day; county 12 borrows county 6.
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
means AS (SELECT data_block_id, county, hour(datetime) AS hour, avg(temperature) AS temperature, avg(dewpoint) AS dewpoint, avg(rain) AS rain, avg(snowfall) AS snowfall, avg(total_precipitation) AS total_precipitation, avg(surface_pressure) AS surface_pressure, avg(cloudcover_total) AS cloudcover_total, avg(cloudcover_low) AS cloudcover_low, avg(cloudcover_mid) AS cloudcover_mid, avg(cloudcover_high) AS cloudcover_high, avg(windspeed_10m) AS windspeed_10m, avg(u_wind_component_10m) AS u_wind_component_10m, avg(v_wind_component_10m) AS v_wind_component_10m, avg(cos_winddirection_10m) AS cos_winddirection_10m, avg(sin_winddirection_10m) AS sin_winddirection_10m, avg(shortwave_radiation) AS shortwave_radiation, avg(direct_solar_radiation) AS direct_solar_radiation, avg(diffuse_radiation) AS diffuse_radiation FROM clean JOIN map USING (latitude, longitude) GROUP BY ALL),
spine AS (SELECT DISTINCT data_block_id, county, CAST(h AS INTEGER) AS hour FROM meter_readings, range(0, 24) t(h)),
a AS (SELECT * FROM spine LEFT JOIN means USING (data_block_id, county, hour)),
hourly AS (SELECT a.data_block_id, a.county, a.hour, CASE WHEN a.county = 12 THEN coalesce(a.temperature, d.temperature) ELSE a.temperature END AS temperature, CASE WHEN a.county = 12 THEN coalesce(a.dewpoint, d.dewpoint) ELSE a.dewpoint END AS dewpoint, CASE WHEN a.county = 12 THEN coalesce(a.rain, d.rain) ELSE a.rain END AS rain, CASE WHEN a.county = 12 THEN coalesce(a.snowfall, d.snowfall) ELSE a.snowfall END AS snowfall, CASE WHEN a.county = 12 THEN coalesce(a.total_precipitation, d.total_precipitation) ELSE a.total_precipitation END AS total_precipitation, CASE WHEN a.county = 12 THEN coalesce(a.surface_pressure, d.surface_pressure) ELSE a.surface_pressure END AS surface_pressure, CASE WHEN a.county = 12 THEN coalesce(a.cloudcover_total, d.cloudcover_total) ELSE a.cloudcover_total END AS cloudcover_total, CASE WHEN a.county = 12 THEN coalesce(a.cloudcover_low, d.cloudcover_low) ELSE a.cloudcover_low END AS cloudcover_low, CASE WHEN a.county = 12 THEN coalesce(a.cloudcover_mid, d.cloudcover_mid) ELSE a.cloudcover_mid END AS cloudcover_mid, CASE WHEN a.county = 12 THEN coalesce(a.cloudcover_high, d.cloudcover_high) ELSE a.cloudcover_high END AS cloudcover_high, CASE WHEN a.county = 12 THEN coalesce(a.windspeed_10m, d.windspeed_10m) ELSE a.windspeed_10m END AS windspeed_10m, CASE WHEN a.county = 12 THEN coalesce(a.u_wind_component_10m, d.u_wind_component_10m) ELSE a.u_wind_component_10m END AS u_wind_component_10m, CASE WHEN a.county = 12 THEN coalesce(a.v_wind_component_10m, d.v_wind_component_10m) ELSE a.v_wind_component_10m END AS v_wind_component_10m, CASE WHEN a.county = 12 THEN coalesce(a.cos_winddirection_10m, d.cos_winddirection_10m) ELSE a.cos_winddirection_10m END AS cos_winddirection_10m, CASE WHEN a.county = 12 THEN coalesce(a.sin_winddirection_10m, d.sin_winddirection_10m) ELSE a.sin_winddirection_10m END AS sin_winddirection_10m, CASE WHEN a.county = 12 THEN coalesce(a.shortwave_radiation, d.shortwave_radiation) ELSE a.shortwave_radiation END AS shortwave_radiation, CASE WHEN a.county = 12 THEN coalesce(a.direct_solar_radiation, d.direct_solar_radiation) ELSE a.direct_solar_radiation END AS direct_solar_radiation, CASE WHEN a.county = 12 THEN coalesce(a.diffuse_radiation, d.diffuse_radiation) ELSE a.diffuse_radiation END AS diffuse_radiation
           FROM a LEFT JOIN a d ON d.county = 6 AND d.data_block_id = a.data_block_id AND d.hour = a.hour)
SELECT * FROM hourly
