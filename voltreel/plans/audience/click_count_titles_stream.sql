SELECT time_bucket(INTERVAL 4 SECOND, received_at) AS window_start, video_id, title, release_year,
    count(*) AS click_count
FROM click_feed JOIN videos ON line = video_id
WHERE feed = 1
GROUP BY ALL
