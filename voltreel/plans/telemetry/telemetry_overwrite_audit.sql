SELECT device_id, sample_time, data_type,
    count(*) AS write_count, count(DISTINCT bits) AS value_count,
    arg_min(data_value, entry_id) AS earliest_value, arg_max(data_value, entry_id) AS latest_value
FROM ({{decoded_entries}})
GROUP BY ALL
HAVING value_count > 1
