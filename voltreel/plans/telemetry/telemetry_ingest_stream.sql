SELECT device_id, sample_time, data_type, data_value, data_crc
FROM ({{decoded_entries}})
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY device_id, sample_time, data_type)
