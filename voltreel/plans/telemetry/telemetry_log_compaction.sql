SELECT entry_id, received_at, payload, count(*) OVER reading - 1 AS superseded_count
FROM ({{decoded_entries}})
WINDOW reading AS (PARTITION BY device_id, sample_time, data_type)
QUALIFY entry_id = max(entry_id) OVER reading
