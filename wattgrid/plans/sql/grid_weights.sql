-- Weight of every grid cell: its county's cell count over the grid's mean count.
WITH m AS (SELECT DISTINCT CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat, CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon, county
           FROM station_county_map),
n AS (SELECT county, count(*) AS k FROM m WHERE county IS NOT NULL GROUP BY county),
g AS (SELECT la.lat, lo.lon FROM (SELECT DISTINCT lat FROM m) la, (SELECT DISTINCT lon FROM m) lo),
c AS (SELECT g.lat, g.lon, CAST(coalesce(n.k, 0) AS DOUBLE) AS k FROM g LEFT JOIN m USING (lat, lon) LEFT JOIN n USING (county))
SELECT lat AS latitude, lon AS longitude, CASE WHEN avg(k) OVER () = 0 THEN NULL ELSE k / avg(k) OVER () END AS weight FROM c
