WITH counts AS (
    SELECT date_trunc('minute', received_at) - to_minutes(age) AS window_start, video_id, title,
        count(*) AS click_count
    FROM (SELECT *, unnest(range(5)) AS age FROM click_feed) JOIN videos ON line = video_id
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER best_first)::INTEGER AS place, video_id, title, click_count
FROM counts
WINDOW best_first AS (PARTITION BY window_start ORDER BY click_count DESC, video_id)
QUALIFY place <= 5
