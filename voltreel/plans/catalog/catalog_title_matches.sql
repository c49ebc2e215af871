SELECT movie_id, movies.title, movies.release_year, count(video_id) AS video_count,
    if(video_count = 1, min(video_id), NULL) AS video_id
FROM movies LEFT JOIN (SELECT * FROM videos WHERE title <> '') USING (title, release_year)
GROUP BY movie_id, movies.title, movies.release_year
