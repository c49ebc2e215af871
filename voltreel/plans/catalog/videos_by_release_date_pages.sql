SELECT release_date, page, count(*) AS video_count, list(video_id ORDER BY video_id) AS video_ids
FROM (
    SELECT *, (row_number() OVER (PARTITION BY release_date ORDER BY video_id) + 49) // 50 AS page
    FROM videos
)
GROUP BY ALL
