-- Meter readings with re-sent copies counted once.
SELECT DISTINCT row_id, county, is_business, product_type, target, is_consumption, datetime, data_block_id, prediction_unit_id
FROM meter_readings
