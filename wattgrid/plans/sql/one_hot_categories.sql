-- One indicator column per fixed weekday, month, hour and product type value.
WITH r AS (SELECT DISTINCT row_id, datetime, product_type FROM meter_readings)
SELECT row_id,
       CAST(coalesce(isodow(datetime) - 1 = 0, false) AS FLOAT) AS weekday_0,
       CAST(coalesce(isodow(datetime) - 1 = 1, false) AS FLOAT) AS weekday_1,
       CAST(coalesce(isodow(datetime) - 1 = 2, false) AS FLOAT) AS weekday_2,
       CAST(coalesce(isodow(datetime) - 1 = 3, false) AS FLOAT) AS weekday_3,
       CAST(coalesce(isodow(datetime) - 1 = 4, false) AS FLOAT) AS weekday_4,
       CAST(coalesce(isodow(datetime) - 1 = 5, false) AS FLOAT) AS weekday_5,
       CAST(coalesce(isodow(datetime) - 1 = 6, false) AS FLOAT) AS weekday_6,
       CAST(coalesce(month(datetime) = 1, false) AS FLOAT) AS month_1,
       CAST(coalesce(month(datetime) = 2, false) AS FLOAT) AS month_2,
       CAST(coalesce(month(datetime) = 3, false) AS FLOAT) AS month_3,
       CAST(coalesce(month(datetime) = 4, false) AS FLOAT) AS month_4,
       CAST(coalesce(month(datetime) = 5, false) AS FLOAT) AS month_5,
       CAST(coalesce(month(datetime) = 6, false) AS FLOAT) AS month_6,
       CAST(coalesce(month(datetime) = 7, false) AS FLOAT) AS month_7,
       CAST(coalesce(month(datetime) = 8, false) AS FLOAT) AS month_8,
       CAST(coalesce(month(datetime) = 9, false) AS FLOAT) AS month_9,
       CAST(coalesce(month(datetime) = 10, false) AS FLOAT) AS month_10,
       CAST(coalesce(month(datetime) = 11, false) AS FLOAT) AS month_11,
       CAST(coalesce(month(datetime) = 12, false) AS FLOAT) AS month_12,
       CAST(coalesce(hour(datetime) = 0, false) AS FLOAT) AS hour_0,
       CAST(coalesce(hour(datetime) = 1, false) AS FLOAT) AS hour_1,
       CAST(coalesce(hour(datetime) = 2, false) AS FLOAT) AS hour_2,
       CAST(coalesce(hour(datetime) = 3, false) AS FLOAT) AS hour_3,
       CAST(coalesce(hour(datetime) = 4, false) AS FLOAT) AS hour_4,
       CAST(coalesce(hour(datetime) = 5, false) AS FLOAT) AS hour_5,
       CAST(coalesce(hour(datetime) = 6, false) AS FLOAT) AS hour_6,
       CAST(coalesce(hour(datetime) = 7, false) AS FLOAT) AS hour_7,
       CAST(coalesce(hour(datetime) = 8, false) AS FLOAT) AS hour_8,
       CAST(coalesce(hour(datetime) = 9, false) AS FLOAT) AS hour_9,
       CAST(coalesce(hour(datetime) = 10, false) AS FLOAT) AS hour_10,
       CAST(coalesce(hour(datetime) = 11, false) AS FLOAT) AS hour_11,
       CAST(coalesce(hour(datetime) = 12, false) AS FLOAT) AS hour_12,
       CAST(coalesce(hour(datetime) = 13, false) AS FLOAT) AS hour_13,
       CAST(coalesce(hour(datetime) = 14, false) AS FLOAT) AS hour_14,
       CAST(coalesce(hour(datetime) = 15, false) AS FLOAT) AS hour_15,
       CAST(coalesce(hour(datetime) = 16, false) AS FLOAT) AS hour_16,
       CAST(coalesce(hour(datetime) = 17, false) AS FLOAT) AS hour_17,
       CAST(coalesce(hour(datetime) = 18, false) AS FLOAT) AS hour_18,
       CAST(coalesce(hour(datetime) = 19, false) AS FLOAT) AS hour_19,
       CAST(coalesce(hour(datetime) = 20, false) AS FLOAT) AS hour_20,
       CAST(coalesce(hour(datetime) = 21, false) AS FLOAT) AS hour_21,
       CAST(coalesce(hour(datetime) = 22, false) AS FLOAT) AS hour_22,
       CAST(coalesce(hour(datetime) = 23, false) AS FLOAT) AS hour_23,
       CAST(coalesce(product_type = 0, false) AS FLOAT) AS product_type_0,
       CAST(coalesce(product_type = 1, false) AS FLOAT) AS product_type_1,
       CAST(coalesce(product_type = 2, false) AS FLOAT) AS product_type_2,
       CAST(coalesce(product_type = 3, false) AS FLOAT) AS product_type_3
FROM r
