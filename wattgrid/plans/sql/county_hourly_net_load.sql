WITH r AS (SELECT DISTINCT ON (row_id) * FROM meter_readings),
h AS (
  SELECT data_block_id, county, datetime,
         coalesce(sum(target) FILTER (WHERE is_consumption = 1), 0) AS consumption_kwh,
         coalesce(sum(target) FILTER (WHERE is_consumption = 0), 0) AS production_kwh
  FROM r GROUP BY ALL)
SELECT *, consumption_kwh - production_kwh AS net_load_kwh FROM h
