WITH hot AS (
    SELECT device_id, sample_time, max(data_value) AS peak,
        sample_time - lag(sample_time) OVER (PARTITION BY device_id ORDER BY sample_time) AS pause
    FROM ({{decoded_entries}})
    WHERE data_type = 4 AND isfinite(data_value) AND data_value > 45
    GROUP BY device_id, sample_time
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 300) OVER (PARTITION BY device_id ORDER BY sample_time) AS alarm
    FROM hot
)
SELECT device_id, min(sample_time) AS alarm_start, max(sample_time) AS alarm_end,
    max(peak) AS peak_temperature
FROM numbered
GROUP BY device_id, alarm
