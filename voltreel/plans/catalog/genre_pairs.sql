WITH found AS (SELECT DISTINCT genre FROM ({{video_genres}}) WHERE release_year = 2010)
SELECT a.genre AS genre_a, b.genre AS genre_b
FROM found AS a JOIN found AS b ON a.genre <> b.genre
