WITH samples AS (
    SELECT device_id, sample_time - (sample_time % 86400 + 86400) % 86400 AS day_start,
        lead(sample_time) OVER (PARTITION BY device_id ORDER BY sample_time) - sample_time AS pause,
        voltage_b::DOUBLE * current_b * if(pause <= 300, pause, 0) / 3600 AS energy
    FROM ({{telemetry_wide_table}})
    WHERE isfinite(voltage_b) AND isfinite(current_b)
)
SELECT device_id, day_start, count(*) AS sample_count,
    sum(if(energy > 0, energy, 0)) AS charged_wh, sum(if(energy < 0, -energy, 0)) AS discharged_wh
FROM samples
GROUP BY ALL
