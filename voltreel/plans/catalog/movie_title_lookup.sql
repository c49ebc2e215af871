SELECT coalesce(title, '0.0') AS title FROM videos WHERE video_type = 'Movie'
