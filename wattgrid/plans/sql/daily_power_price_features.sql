-- 24 hourly prices per block, gaps filled from the nearest priced hours, with day statistics.
WITH p AS (SELECT data_block_id, hour(forecast_date) AS hour, euros_per_mwh FROM power_prices),
s AS (SELECT b.data_block_id, h.hour FROM (SELECT DISTINCT data_block_id FROM p) b, range(0, 24) h(hour)),
a AS (SELECT s.data_block_id, CAST(s.hour AS INTEGER) AS hour, p.euros_per_mwh AS x FROM s LEFT JOIN p USING (data_block_id, hour)),
n AS (SELECT *,
        last_value(x IGNORE NULLS) OVER (PARTITION BY data_block_id ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prev,
        first_value(x IGNORE NULLS) OVER (PARTITION BY data_block_id ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nxt
      FROM a),
f AS (SELECT data_block_id, hour,
        CASE WHEN x IS NOT NULL THEN x WHEN prev IS NOT NULL AND nxt IS NOT NULL THEN (prev + nxt) / 2 ELSE coalesce(prev, nxt) END AS euros_per_mwh,
        x IS NULL AS filled
      FROM n)
SELECT *, avg(euros_per_mwh) OVER w AS euros_per_mwh_mean, stddev_samp(euros_per_mwh) OVER w AS euros_per_mwh_std,
       max(euros_per_mwh) OVER w AS euros_per_mwh_max
FROM f WINDOW w AS (PARTITION BY data_block_id)
