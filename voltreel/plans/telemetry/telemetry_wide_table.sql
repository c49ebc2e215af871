SELECT device_id, sample_time,
    max(data_value) FILTER (data_type = 1) AS voltage_a,
    max(data_value) FILTER (data_type = 2) AS voltage_b,
    max(data_value) FILTER (data_type = 3) AS current_b,
    max(data_value) FILTER (data_type = 4) AS temperature,
    max(data_value) FILTER (data_type = 5) AS soc
FROM device_readings
WHERE data_type BETWEEN 1 AND 5
GROUP BY ALL
