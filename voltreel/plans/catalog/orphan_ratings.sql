SELECT * FROM ratings_by_video ANTI JOIN videos USING (video_id)
