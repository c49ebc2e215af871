SELECT device_id, data_type, sample_time - (sample_time % 3600 + 3600) % 3600 AS hour_start,
    count(*) AS reading_count, count(finite) AS finite_count,
    min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS avg_value
FROM (SELECT *, if(isfinite(data_value), data_value, NULL) AS finite FROM device_readings)
GROUP BY ALL
