-- Distinct (block, segment, hour of day) keys with a reading.
SELECT DISTINCT data_block_id, county, is_business, product_type, is_consumption, hour(datetime) AS hour FROM meter_readings
