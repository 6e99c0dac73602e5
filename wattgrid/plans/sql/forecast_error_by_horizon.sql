-- Temperature error of forecasts against the first observation of the same cell and hour, per lead time.
WITH fo AS (SELECT *, row_number() OVER () AS pos, CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat,
                   CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon FROM weather_forecast),
fc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_block_id, forecast_datetime, lat, lon ORDER BY pos) AS rn FROM fo) WHERE rn = 1),
oo AS (SELECT *, row_number() OVER () AS pos, CAST(round_even(latitude * 10, 0) AS INTEGER) AS lat,
                   CAST(round_even(longitude * 10, 0) AS INTEGER) AS lon FROM weather_observed),
ob AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY datetime, lat, lon ORDER BY pos) AS rn FROM oo) WHERE rn = 1),
p AS (SELECT fc.hours_ahead, fc.temperature - ob.temperature AS e FROM fc JOIN ob
      ON fc.forecast_datetime = ob.datetime AND fc.lat = ob.lat AND fc.lon = ob.lon
      WHERE fc.temperature IS NOT NULL AND ob.temperature IS NOT NULL)
SELECT hours_ahead, count(*) AS pairs, avg(abs(e)) AS mae_temperature, avg(e) AS bias_temperature FROM p GROUP BY ALL
