SELECT sample_time - (sample_time % 3600 + 3600) % 3600 AS hour_start, data_type,
    count(*) AS entry_count, min(data_value) AS min_value, max(data_value) AS max_value,
    avg(data_value) AS avg_value
FROM ({{decoded_entries}})
WHERE isfinite(data_value)
GROUP BY ALL
