WITH intervals AS (
    SELECT device_id, lead(sample_time::HUGEINT) OVER in_time - sample_time AS pause,
        current_b::DOUBLE * pause / 3600 AS charge,
        (lead(soc::DOUBLE) OVER in_time - soc) * sign(charge) AS swing
    FROM ({{telemetry_wide_table}})
    WHERE isfinite(current_b) AND soc BETWEEN 0 AND 100
    WINDOW in_time AS (PARTITION BY device_id ORDER BY sample_time)
)
SELECT device_id, count(*) AS interval_count, sum(abs(charge)) AS throughput_ah,
    sum(swing) AS soc_swing,
    CASE WHEN soc_swing >= 10 THEN 100 * throughput_ah / soc_swing END AS capacity_ah
FROM intervals
WHERE pause <= 300
GROUP BY device_id
