WITH entries AS (
    SELECT * FROM playlists_by_user SEMI JOIN movies USING (movie_id)
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_playlists
    FROM entries AS a JOIN entries AS b USING (user_id, playlist_name)
    WHERE a.movie_id <> b.movie_id
    GROUP BY ALL
)
SELECT movie_id, (row_number() OVER best_first)::INTEGER AS place, other_movie_id, shared_playlists
FROM pairs
WINDOW best_first AS (PARTITION BY movie_id ORDER BY shared_playlists DESC, other_movie_id)
QUALIFY place <= 5
