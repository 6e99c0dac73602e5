-- Calendar parts, cyclic encodings, lunar day and holiday flag of each distinct reading.
WITH r AS (SELECT DISTINCT row_id, datetime FROM meter_readings),
p AS (SELECT row_id, datetime, month(datetime) AS month, isodow(datetime) - 1 AS weekday, day(datetime) AS day,
             hour(datetime) AS hour,
             (CAST(floor(epoch_us(datetime) / 1000000.0) AS DOUBLE) - epoch(TIMESTAMP '2023-02-13 18:00:00')) / 86400.0 AS ld,
             day(last_day(datetime)) AS mdays
      FROM r),
q AS (SELECT *, CASE WHEN ld % 29.53059 < 0 THEN ld % 29.53059 + 29.53059 ELSE ld % 29.53059 END AS lunarday FROM p)
SELECT row_id, month, weekday, day, hour, lunarday,
       cos(2 * pi() * (month - 1) / 12) AS cos_month, sin(2 * pi() * (month - 1) / 12) AS sin_month,
       cos(2 * pi() * weekday / 7) AS cos_weekday, sin(2 * pi() * weekday / 7) AS sin_weekday,
       cos(2 * pi() * (day - 1) / mdays) AS cos_day, sin(2 * pi() * (day - 1) / mdays) AS sin_day,
       cos(2 * pi() * lunarday / 29.53059) AS cos_lunarday, sin(2 * pi() * lunarday / 29.53059) AS sin_lunarday,
       cos(2 * pi() * hour / 24) AS cos_hour, sin(2 * pi() * hour / 24) AS sin_hour,
       weekday >= 5 OR CAST(datetime AS DATE) IN (
         DATE '2024-01-01', DATE '2024-02-24', DATE '2024-03-29', DATE '2024-03-31', DATE '2024-05-01', DATE '2024-05-19',
         DATE '2024-06-23', DATE '2024-06-24', DATE '2024-08-20', DATE '2024-12-24', DATE '2024-12-25', DATE '2024-12-26'
       ) AS is_holiday
FROM q
