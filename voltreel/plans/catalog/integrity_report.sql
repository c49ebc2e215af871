WITH children AS (
    SELECT 'ratings_by_video' AS link, video_id AS id FROM ratings_by_video
    UNION ALL SELECT 'videos_by_actor', video_id FROM videos_by_actor
    UNION ALL SELECT 'playlists_by_user', movie_id FROM playlists_by_user
), parents AS (
    SELECT unnest(['ratings_by_video', 'videos_by_actor']) AS link, video_id AS id FROM videos
    UNION ALL SELECT 'playlists_by_user', movie_id FROM movies
), orphans AS (
    SELECT * FROM children ANTI JOIN parents USING (link, id)
), unused AS (
    SELECT * FROM parents ANTI JOIN children USING (link, id)
)
SELECT child_table,
    (SELECT count(*) FROM children WHERE link = child_table) AS row_count,
    (SELECT count(*) FROM orphans WHERE link = child_table) AS orphan_rows,
    (SELECT count(DISTINCT id) FROM orphans WHERE link = child_table) AS missing_ids,
    (SELECT count(*) FROM unused WHERE link = child_table) AS unreferenced_parents
FROM (VALUES ('ratings_by_video'), ('videos_by_actor'), ('playlists_by_user')) AS names (child_table)
