SELECT user_id, playlist_name, count(*) AS entry_count,
    count(*) - count(movies.movie_id) AS missing_count,
    avg(rating) FILTER (isfinite(rating)) AS avg_rating,
    list_sort(list_distinct(flatten(list(coalesce(genres, []))))) AS genres
FROM playlists_by_user AS entries LEFT JOIN movies ON entries.movie_id = movies.movie_id
GROUP BY user_id, playlist_name
