SELECT device_id, lag(sample_time) OVER (PARTITION BY device_id ORDER BY sample_time) AS gap_start,
    sample_time AS gap_end, gap_end - gap_start AS gap_seconds
FROM (SELECT DISTINCT device_id, sample_time FROM device_readings)
QUALIFY gap_seconds > 300
