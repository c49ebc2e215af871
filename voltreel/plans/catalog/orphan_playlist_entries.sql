SELECT * FROM playlists_by_user ANTI JOIN movies USING (movie_id)
