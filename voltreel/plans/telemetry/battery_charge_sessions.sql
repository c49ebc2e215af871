WITH samples AS (
    SELECT *,
        CASE WHEN data_value > 0 THEN 'charging' WHEN data_value < 0 THEN 'discharging'
            ELSE 'resting' END AS phase
    FROM device_readings
    WHERE data_type = 3 AND isfinite(data_value)
), marked AS (
    SELECT *,
        phase = lag(phase) OVER history AND sample_time - lag(sample_time) OVER history <= 300
            AS continues
    FROM samples
    WINDOW history AS (PARTITION BY device_id ORDER BY sample_time)
), sessions AS (
    SELECT *,
        max(if(continues, NULL, sample_time)) OVER (PARTITION BY device_id ORDER BY sample_time)
            AS session_start
    FROM marked
)
SELECT device_id, session_start, max(sample_time) AS session_end, phase,
    count(*) AS sample_count, avg(data_value) AS mean_current
FROM sessions
GROUP BY ALL
