WITH keys (table_name, key_column) AS (
    VALUES ('device_readings', 'device_id'), ('click_feed', 'line'),
        ('ratings_by_video', 'video_id'), ('playlists_by_user', 'movie_id'),
        ('videos_by_actor', 'actor'), ('videos', 'release_date')
), sizes (table_name, n) AS (
    SELECT 'device_readings', count(*) FROM device_readings GROUP BY device_id
    UNION ALL SELECT 'click_feed', count(*) FROM click_feed GROUP BY line
    UNION ALL SELECT 'ratings_by_video', count(*) FROM ratings_by_video GROUP BY video_id
    UNION ALL SELECT 'playlists_by_user', count(*) FROM playlists_by_user GROUP BY movie_id
    UNION ALL SELECT 'videos_by_actor', count(*) FROM videos_by_actor GROUP BY actor
    UNION ALL SELECT 'videos', count(*) FROM videos GROUP BY release_date
)
SELECT table_name, key_column, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count,
    coalesce(max(n), 0) AS largest_key_rows, 100 * max(n) / sum(n) AS largest_key_percent
FROM keys LEFT JOIN sizes USING (table_name)
GROUP BY ALL
