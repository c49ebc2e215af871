WITH rated AS (SELECT * FROM ratings_by_video WHERE rating BETWEEN 1 AND 5)
SELECT video_id, title,
    (SELECT count(*) FROM click_feed WHERE line = videos.video_id) AS click_count,
    (SELECT count(*) FROM rated WHERE video_id = videos.video_id) AS rating_count,
    (SELECT avg(rating) FROM rated WHERE video_id = videos.video_id) AS mean_rating,
    (SELECT count(DISTINCT actor) FROM videos_by_actor WHERE video_id = videos.video_id) AS actor_count
FROM videos
