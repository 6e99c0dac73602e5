-- Daily produced and consumed kWh per county, copies of a reading counted once.
WITH r AS (SELECT DISTINCT * FROM meter_readings)
SELECT county, CAST(datetime AS DATE) AS day,
       coalesce(sum(target) FILTER (WHERE is_consumption = 0), 0) AS production_kwh,
       coalesce(sum(target) FILTER (WHERE is_consumption = 1), 0) AS consumption_kwh,
       coalesce(sum(target) FILTER (WHERE is_consumption = 0), 0)
         - coalesce(sum(target) FILTER (WHERE is_consumption = 1), 0) AS net_kwh
FROM r GROUP BY county, CAST(datetime AS DATE)
