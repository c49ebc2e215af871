SELECT device_id, sample_time,
    arg_max(data_value, entry_id) FILTER (data_type = 1) AS voltage_a,
    arg_max(data_value, entry_id) FILTER (data_type = 2) AS voltage_b,
    arg_max(data_value, entry_id) FILTER (data_type = 3) AS current_b,
    arg_max(data_value, entry_id) FILTER (data_type = 4) AS temperature,
    arg_max(data_value, entry_id) FILTER (data_type = 5) AS soc
FROM ({{decoded_entries}})
WHERE data_type BETWEEN 1 AND 5
GROUP BY ALL
