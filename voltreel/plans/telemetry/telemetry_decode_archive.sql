SELECT entry_id, received_at, device_id, sample_time, data_type, data_value, data_crc
FROM ({{decoded_entries}})
