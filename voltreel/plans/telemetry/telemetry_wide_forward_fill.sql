SELECT device_id, sample_time,
    last_value(if(isfinite(voltage_a), voltage_a, NULL) IGNORE NULLS) OVER so_far AS voltage_a,
    last_value(if(isfinite(voltage_b), voltage_b, NULL) IGNORE NULLS) OVER so_far AS voltage_b,
    last_value(if(isfinite(current_b), current_b, NULL) IGNORE NULLS) OVER so_far AS current_b,
    last_value(if(isfinite(temperature), temperature, NULL) IGNORE NULLS) OVER so_far AS temperature,
    last_value(if(isfinite(soc), soc, NULL) IGNORE NULLS) OVER so_far AS soc
FROM ({{telemetry_wide_table}})
WINDOW so_far AS (PARTITION BY device_id ORDER BY sample_time ROWS UNBOUNDED PRECEDING)
