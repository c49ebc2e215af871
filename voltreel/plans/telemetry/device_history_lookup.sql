SELECT * FROM device_readings
WHERE device_id = 'rack-0000000' AND sample_time >= 1696161600 AND sample_time < 1702641600
