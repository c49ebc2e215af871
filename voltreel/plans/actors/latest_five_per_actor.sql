SELECT actor,
    (row_number() OVER (PARTITION BY actor ORDER BY added_date DESC, video_id DESC))::INTEGER AS place,
    video_id, title, added_date
FROM videos_by_actor
QUALIFY place <= 5
