WITH means AS (
    SELECT video_id, count(*) AS ratings, round(10 * sum(rating) / count(*))::INTEGER AS tenths
    FROM ratings_by_video
    WHERE rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT video_id, coalesce(ratings, 0) AS rating_count,
    coalesce((tenths // 10) || '.' || (tenths % 10), avg_rating) AS avg_rating
FROM videos LEFT JOIN means USING (video_id)
