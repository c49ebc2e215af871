WITH clicks AS (SELECT line AS video_id, count(*) AS click_count FROM click_feed GROUP BY ALL)
SELECT genre, (row_number() OVER best_first)::INTEGER AS place, video_id, title, click_count
FROM ({{video_genres}}) JOIN clicks USING (video_id)
WINDOW best_first AS (PARTITION BY genre ORDER BY click_count DESC, video_id)
QUALIFY place <= 5
