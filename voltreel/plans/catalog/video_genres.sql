-- One row per video and distinct non-null genre.
SELECT DISTINCT video_id, title, release_year, genre
FROM (SELECT *, unnest(genres) AS genre FROM videos)
WHERE genre IS NOT NULL
