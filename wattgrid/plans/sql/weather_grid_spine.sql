-- Per block, every grid cell times the observed and forecast hour windows.
WITH b AS (SELECT data_block_id, CAST(CAST(min(datetime) AS DATE) AS TIMESTAMP) AS d FROM meter_readings GROUP BY ALL),
m AS (SELECT DISTINCT CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat, CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon
      FROM station_county_map),
g AS (SELECT la.lat, lo.lon FROM (SELECT DISTINCT lat FROM m) la, (SELECT DISTINCT lon FROM m) lo)
SELECT data_block_id, 'observed' AS kind, d + to_hours(h) AS datetime, lat AS latitude, lon AS longitude
FROM b, g, range(-37, -13) t(h)
UNION ALL
SELECT data_block_id, 'forecast', d + to_hours(h), lat, lon FROM b, g, range(-21, 26) t(h)
