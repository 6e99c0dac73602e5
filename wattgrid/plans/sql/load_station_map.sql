-- Cell map on integer tenths of a degree.
SELECT DISTINCT CAST(round_even(latitude * 10, 0) AS INTEGER) AS latitude,
       CAST(round_even(longitude * 10, 0) AS INTEGER) AS longitude, county
FROM station_county_map
