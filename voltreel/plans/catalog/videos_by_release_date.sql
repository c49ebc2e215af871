SELECT release_date, count(*) AS video_count, list(video_id ORDER BY video_id) AS video_ids
FROM videos
GROUP BY ALL
