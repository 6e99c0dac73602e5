-- Metered counties, their map cells and the donor county where they have none.
WITH c AS (SELECT DISTINCT county FROM meter_readings),
m AS (SELECT county, count(*) AS cells FROM station_county_map WHERE county IS NOT NULL GROUP BY county)
SELECT c.county, coalesce(m.cells, 0) AS cells, coalesce(m.cells, 0) > 0 AS has_weather,
       CASE WHEN c.county = 12 AND coalesce(m.cells, 0) = 0 THEN 6 END AS donor
FROM c LEFT JOIN m USING (county)
