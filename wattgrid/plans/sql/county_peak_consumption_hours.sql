-- Each county's three hours of highest consumption, ties to the earlier hour.
WITH r AS (SELECT DISTINCT * FROM meter_readings),
h AS (SELECT county, datetime, sum(target) AS total_kwh FROM r WHERE is_consumption = 1 GROUP BY ALL HAVING count(target) > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY county ORDER BY total_kwh DESC, datetime) AS rank FROM h)
SELECT county, CAST(rank AS INTEGER) AS rank, datetime, total_kwh FROM k WHERE rank <= 3
