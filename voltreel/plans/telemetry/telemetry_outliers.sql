WITH finite AS (
    SELECT * FROM device_readings WHERE isfinite(data_value)
), levels AS (
    SELECT device_id, data_type, avg(data_value) AS mean, stddev_pop(data_value) AS spread
    FROM finite
    GROUP BY ALL
    HAVING min(data_value) < max(data_value)
)
SELECT device_id, sample_time, data_type, data_value, (data_value - mean) / spread AS z_score
FROM finite JOIN levels USING (device_id, data_type)
WHERE abs(z_score) > 4
