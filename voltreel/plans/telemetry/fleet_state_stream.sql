SELECT device_id, data_type, sample_time, data_value, data_crc
FROM ({{decoded_entries}})
WHERE epoch_us(received_at) >= (sample_time - 60) * 1000000
QUALIFY row_number() OVER (
    PARTITION BY device_id, data_type ORDER BY sample_time DESC, entry_id DESC
) = 1
