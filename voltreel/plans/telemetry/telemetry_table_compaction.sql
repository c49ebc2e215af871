WITH timed AS (
    SELECT sample_time, 'before' AS kind FROM device_readings
    UNION ALL SELECT sample_time, 'change' FROM ({{decoded_entries}})
    UNION ALL SELECT sample_time, 'after' FROM ({{telemetry_merge_backfill}})
)
SELECT sample_time - (sample_time % 86400 + 86400) % 86400 AS day_start,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'change') AS change_count,
    count(*) FILTER (kind = 'after') AS rows_after,
    change_count > 0 AS rewritten
FROM timed
GROUP BY day_start
