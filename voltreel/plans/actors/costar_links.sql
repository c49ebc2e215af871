-- One row per ordered pair of different actors who share a video.
SELECT DISTINCT a.actor, b.actor AS costar
FROM videos_by_actor AS a JOIN videos_by_actor AS b USING (video_id)
WHERE a.actor <> b.actor
