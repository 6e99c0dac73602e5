-- Cell-mean filled forecast per block, metered county and hour; county 12 borrows county 6.
WITH o AS (SELECT *, row_number() OVER () AS pos, CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat,
                  CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon FROM weather_forecast),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_block_id, forecast_datetime, lat, lon ORDER BY pos) AS rn FROM o) WHERE rn = 1),
clean AS (SELECT data_block_id, forecast_datetime AS datetime, lat AS latitude, lon AS longitude,
       temperature, dewpoint, cloudcover_high, cloudcover_low, cloudcover_mid, cloudcover_total,
       u_wind_component_10m, v_wind_component_10m, direct_solar_radiation, surface_solar_radiation_downwards,
       snowfall, total_precipitation,
       CASE WHEN total_precipitation - snowfall < 0 THEN 0 ELSE total_precipitation - snowfall END AS rain,
       sqrt(u_wind_component_10m ^ 2 + v_wind_component_10m ^ 2) AS windspeed_10m,
       u_wind_component_10m / (sqrt(u_wind_component_10m ^ 2 + v_wind_component_10m ^ 2) + 1e-7) AS cos_winddirection_10m,
       v_wind_component_10m / (sqrt(u_wind_component_10m ^ 2 + v_wind_component_10m ^ 2) + 1e-7) AS sin_winddirection_10m
       FROM f),
b AS (SELECT data_block_id, CAST(CAST(min(datetime) AS DATE) AS TIMESTAMP) AS d FROM meter_readings GROUP BY ALL),
m0 AS (SELECT DISTINCT CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat, CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon, county
       FROM station_county_map),
g AS (SELECT la.lat AS latitude, lo.lon AS longitude FROM (SELECT DISTINCT lat FROM m0) la, (SELECT DISTINCT lon FROM m0) lo),
spine AS (SELECT data_block_id, d + to_hours(h) AS datetime, latitude, longitude FROM b, g, range(-21, 26) t(h)),
al AS (SELECT * FROM spine LEFT JOIN clean USING (data_block_id, datetime, latitude, longitude)),
filled AS (SELECT data_block_id, latitude, longitude, datetime, 
  CASE WHEN temperature IS NOT NULL THEN temperature
       WHEN last_value(temperature IGNORE NULLS) OVER wp IS NOT NULL AND first_value(temperature IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(temperature IGNORE NULLS) OVER wp + first_value(temperature IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(temperature IGNORE NULLS) OVER wp, first_value(temperature IGNORE NULLS) OVER wn) END AS temperature,
  CASE WHEN dewpoint IS NOT NULL THEN dewpoint
       WHEN last_value(dewpoint IGNORE NULLS) OVER wp IS NOT NULL AND first_value(dewpoint IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(dewpoint IGNORE NULLS) OVER wp + first_value(dewpoint IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(dewpoint IGNORE NULLS) OVER wp, first_value(dewpoint IGNORE NULLS) OVER wn) END AS dewpoint,
  CASE WHEN cloudcover_high IS NOT NULL THEN cloudcover_high
       WHEN last_value(cloudcover_high IGNORE NULLS) OVER wp IS NOT NULL AND first_value(cloudcover_high IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(cloudcover_high IGNORE NULLS) OVER wp + first_value(cloudcover_high IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(cloudcover_high IGNORE NULLS) OVER wp, first_value(cloudcover_high IGNORE NULLS) OVER wn) END AS cloudcover_high,
  CASE WHEN cloudcover_low IS NOT NULL THEN cloudcover_low
       WHEN last_value(cloudcover_low IGNORE NULLS) OVER wp IS NOT NULL AND first_value(cloudcover_low IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(cloudcover_low IGNORE NULLS) OVER wp + first_value(cloudcover_low IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(cloudcover_low IGNORE NULLS) OVER wp, first_value(cloudcover_low IGNORE NULLS) OVER wn) END AS cloudcover_low,
  CASE WHEN cloudcover_mid IS NOT NULL THEN cloudcover_mid
       WHEN last_value(cloudcover_mid IGNORE NULLS) OVER wp IS NOT NULL AND first_value(cloudcover_mid IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(cloudcover_mid IGNORE NULLS) OVER wp + first_value(cloudcover_mid IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(cloudcover_mid IGNORE NULLS) OVER wp, first_value(cloudcover_mid IGNORE NULLS) OVER wn) END AS cloudcover_mid,
  CASE WHEN cloudcover_total IS NOT NULL THEN cloudcover_total
       WHEN last_value(cloudcover_total IGNORE NULLS) OVER wp IS NOT NULL AND first_value(cloudcover_total IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(cloudcover_total IGNORE NULLS) OVER wp + first_value(cloudcover_total IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(cloudcover_total IGNORE NULLS) OVER wp, first_value(cloudcover_total IGNORE NULLS) OVER wn) END AS cloudcover_total,
  CASE WHEN u_wind_component_10m IS NOT NULL THEN u_wind_component_10m
       WHEN last_value(u_wind_component_10m IGNORE NULLS) OVER wp IS NOT NULL AND first_value(u_wind_component_10m IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(u_wind_component_10m IGNORE NULLS) OVER wp + first_value(u_wind_component_10m IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(u_wind_component_10m IGNORE NULLS) OVER wp, first_value(u_wind_component_10m IGNORE NULLS) OVER wn) END AS u_wind_component_10m,
  CASE WHEN v_wind_component_10m IS NOT NULL THEN v_wind_component_10m
       WHEN last_value(v_wind_component_10m IGNORE NULLS) OVER wp IS NOT NULL AND first_value(v_wind_component_10m IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(v_wind_component_10m IGNORE NULLS) OVER wp + first_value(v_wind_component_10m IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(v_wind_component_10m IGNORE NULLS) OVER wp, first_value(v_wind_component_10m IGNORE NULLS) OVER wn) END AS v_wind_component_10m,
  CASE WHEN direct_solar_radiation IS NOT NULL THEN direct_solar_radiation
       WHEN last_value(direct_solar_radiation IGNORE NULLS) OVER wp IS NOT NULL AND first_value(direct_solar_radiation IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(direct_solar_radiation IGNORE NULLS) OVER wp + first_value(direct_solar_radiation IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(direct_solar_radiation IGNORE NULLS) OVER wp, first_value(direct_solar_radiation IGNORE NULLS) OVER wn) END AS direct_solar_radiation,
  CASE WHEN surface_solar_radiation_downwards IS NOT NULL THEN surface_solar_radiation_downwards
       WHEN last_value(surface_solar_radiation_downwards IGNORE NULLS) OVER wp IS NOT NULL AND first_value(surface_solar_radiation_downwards IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(surface_solar_radiation_downwards IGNORE NULLS) OVER wp + first_value(surface_solar_radiation_downwards IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(surface_solar_radiation_downwards IGNORE NULLS) OVER wp, first_value(surface_solar_radiation_downwards IGNORE NULLS) OVER wn) END AS surface_solar_radiation_downwards,
  CASE WHEN snowfall IS NOT NULL THEN snowfall
       WHEN last_value(snowfall IGNORE NULLS) OVER wp IS NOT NULL AND first_value(snowfall IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(snowfall IGNORE NULLS) OVER wp + first_value(snowfall IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(snowfall IGNORE NULLS) OVER wp, first_value(snowfall IGNORE NULLS) OVER wn) END AS snowfall,
  CASE WHEN total_precipitation IS NOT NULL THEN total_precipitation
       WHEN last_value(total_precipitation IGNORE NULLS) OVER wp IS NOT NULL AND first_value(total_precipitation IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(total_precipitation IGNORE NULLS) OVER wp + first_value(total_precipitation IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(total_precipitation IGNORE NULLS) OVER wp, first_value(total_precipitation IGNORE NULLS) OVER wn) END AS total_precipitation,
  CASE WHEN rain IS NOT NULL THEN rain
       WHEN last_value(rain IGNORE NULLS) OVER wp IS NOT NULL AND first_value(rain IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(rain IGNORE NULLS) OVER wp + first_value(rain IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(rain IGNORE NULLS) OVER wp, first_value(rain IGNORE NULLS) OVER wn) END AS rain,
  CASE WHEN windspeed_10m IS NOT NULL THEN windspeed_10m
       WHEN last_value(windspeed_10m IGNORE NULLS) OVER wp IS NOT NULL AND first_value(windspeed_10m IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(windspeed_10m IGNORE NULLS) OVER wp + first_value(windspeed_10m IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(windspeed_10m IGNORE NULLS) OVER wp, first_value(windspeed_10m IGNORE NULLS) OVER wn) END AS windspeed_10m,
  CASE WHEN cos_winddirection_10m IS NOT NULL THEN cos_winddirection_10m
       WHEN last_value(cos_winddirection_10m IGNORE NULLS) OVER wp IS NOT NULL AND first_value(cos_winddirection_10m IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(cos_winddirection_10m IGNORE NULLS) OVER wp + first_value(cos_winddirection_10m IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(cos_winddirection_10m IGNORE NULLS) OVER wp, first_value(cos_winddirection_10m IGNORE NULLS) OVER wn) END AS cos_winddirection_10m,
  CASE WHEN sin_winddirection_10m IS NOT NULL THEN sin_winddirection_10m
       WHEN last_value(sin_winddirection_10m IGNORE NULLS) OVER wp IS NOT NULL AND first_value(sin_winddirection_10m IGNORE NULLS) OVER wn IS NOT NULL
         THEN (last_value(sin_winddirection_10m IGNORE NULLS) OVER wp + first_value(sin_winddirection_10m IGNORE NULLS) OVER wn) / 2
       ELSE coalesce(last_value(sin_winddirection_10m IGNORE NULLS) OVER wp, first_value(sin_winddirection_10m IGNORE NULLS) OVER wn) END AS sin_winddirection_10m
  FROM al WINDOW wp AS (PARTITION BY data_block_id, latitude, longitude ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 wn AS (PARTITION BY data_block_id, latitude, longitude ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
map AS (SELECT lat AS latitude, lon AS longitude, county FROM m0 WHERE county IS NOT NULL),
means AS (SELECT data_block_id, county, datetime, avg(temperature) AS temperature, avg(dewpoint) AS dewpoint, avg(cloudcover_high) AS cloudcover_high, avg(cloudcover_low) AS cloudcover_low, avg(cloudcover_mid) AS cloudcover_mid, avg(cloudcover_total) AS cloudcover_total, avg(u_wind_component_10m) AS u_wind_component_10m, avg(v_wind_component_10m) AS v_wind_component_10m, avg(direct_solar_radiation) AS direct_solar_radiation, avg(surface_solar_radiation_downwards) AS surface_solar_radiation_downwards, avg(snowfall) AS snowfall, avg(total_precipitation) AS total_precipitation, avg(rain) AS rain, avg(windspeed_10m) AS windspeed_10m, avg(cos_winddirection_10m) AS cos_winddirection_10m, avg(sin_winddirection_10m) AS sin_winddirection_10m FROM filled JOIN map USING (latitude, longitude) GROUP BY ALL),
cs AS (SELECT DISTINCT r.data_block_id, r.county, b.d + to_hours(h) AS datetime FROM meter_readings r JOIN b USING (data_block_id), range(-21, 26) t(h)),
a AS (SELECT * FROM cs LEFT JOIN means USING (data_block_id, county, datetime)),
hourly AS (SELECT a.data_block_id, a.county, a.datetime, CASE WHEN a.county = 12 THEN coalesce(a.temperature, d.temperature) ELSE a.temperature END AS temperature, CASE WHEN a.county = 12 THEN coalesce(a.dewpoint, d.dewpoint) ELSE a.dewpoint END AS dewpoint, CASE WHEN a.county = 12 THEN coalesce(a.cloudcover_high, d.cloudcover_high) ELSE a.cloudcover_high END AS cloudcover_high, CASE WHEN a.county = 12 THEN coalesce(a.cloudcover_low, d.cloudcover_low) ELSE a.cloudcover_low END AS cloudcover_low, CASE WHEN a.county = 12 THEN coalesce(a.cloudcover_mid, d.cloudcover_mid) ELSE a.cloudcover_mid END AS cloudcover_mid, CASE WHEN a.county = 12 THEN coalesce(a.cloudcover_total, d.cloudcover_total) ELSE a.cloudcover_total END AS cloudcover_total, CASE WHEN a.county = 12 THEN coalesce(a.u_wind_component_10m, d.u_wind_component_10m) ELSE a.u_wind_component_10m END AS u_wind_component_10m, CASE WHEN a.county = 12 THEN coalesce(a.v_wind_component_10m, d.v_wind_component_10m) ELSE a.v_wind_component_10m END AS v_wind_component_10m, CASE WHEN a.county = 12 THEN coalesce(a.direct_solar_radiation, d.direct_solar_radiation) ELSE a.direct_solar_radiation END AS direct_solar_radiation, CASE WHEN a.county = 12 THEN coalesce(a.surface_solar_radiation_downwards, d.surface_solar_radiation_downwards) ELSE a.surface_solar_radiation_downwards END AS surface_solar_radiation_downwards, CASE WHEN a.county = 12 THEN coalesce(a.snowfall, d.snowfall) ELSE a.snowfall END AS snowfall, CASE WHEN a.county = 12 THEN coalesce(a.total_precipitation, d.total_precipitation) ELSE a.total_precipitation END AS total_precipitation, CASE WHEN a.county = 12 THEN coalesce(a.rain, d.rain) ELSE a.rain END AS rain, CASE WHEN a.county = 12 THEN coalesce(a.windspeed_10m, d.windspeed_10m) ELSE a.windspeed_10m END AS windspeed_10m, CASE WHEN a.county = 12 THEN coalesce(a.cos_winddirection_10m, d.cos_winddirection_10m) ELSE a.cos_winddirection_10m END AS cos_winddirection_10m, CASE WHEN a.county = 12 THEN coalesce(a.sin_winddirection_10m, d.sin_winddirection_10m) ELSE a.sin_winddirection_10m END AS sin_winddirection_10m
           FROM a LEFT JOIN a d ON d.county = 6 AND d.data_block_id = a.data_block_id AND d.datetime = a.datetime)
SELECT * FROM hourly
