-- Metered span, present and missing hours and the longest gap of each segment.
WITH p AS (SELECT DISTINCT county, is_business, product_type, is_consumption, datetime FROM meter_readings),
g AS (SELECT *, date_diff('hour', lag(datetime) OVER (PARTITION BY county, is_business, product_type, is_consumption ORDER BY datetime), datetime) - 1 AS gap FROM p)
SELECT county, is_business, product_type, is_consumption,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       count(*) AS present_hours,
       date_diff('hour', min(datetime), max(datetime)) + 1 - count(*) AS missing_hours,
       greatest(coalesce(max(gap), 0), 0) AS longest_gap_hours
FROM g GROUP BY ALL
