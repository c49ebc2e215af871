WITH tags AS (SELECT *, count(*) OVER (PARTITION BY genre) AS total FROM ({{video_genres}}))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS video_count,
    100 * count(*) / max(a.total) AS percent_of_a
FROM tags AS a JOIN tags AS b ON a.video_id = b.video_id AND a.genre <> b.genre
GROUP BY ALL
