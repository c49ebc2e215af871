SELECT device_id, data_type, sample_time, data_value, data_crc
FROM device_readings
QUALIFY sample_time = max(sample_time) OVER (PARTITION BY device_id, data_type)
