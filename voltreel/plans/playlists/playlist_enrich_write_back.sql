SELECT entries.*, genres, rating
FROM playlists_by_user AS entries LEFT JOIN movies USING (movie_id)
