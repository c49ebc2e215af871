SELECT user_id, playlist_name, entries.movie_id,
    if(movies.movie_id IS NULL, 'removed', 'updated') AS outcome,
    entries.title AS old_title, movies.title AS new_title,
    entries.release_year AS old_year, movies.release_year AS new_year
FROM playlists_by_user AS entries LEFT JOIN movies ON entries.movie_id = movies.movie_id
WHERE outcome = 'removed' OR old_title IS DISTINCT FROM new_title OR old_year IS DISTINCT FROM new_year
