"""DDL schemas of the input tables. UUIDs are strings and timestamps are timezone-naive UTC."""

DETAILS_TYPE = "struct<country: string, language: string, runtime: int>"

SCHEMAS = {
    "device_readings": (
        "device_id string, sample_time bigint, data_type int, data_value float, data_crc int"
    ),
    "device_log": "entry_id bigint, received_at timestamp_ntz, payload string",
    "click_feed": "received_at timestamp_ntz, feed int, line string",
    "text_feed": "received_at timestamp_ntz, line string",
    "videos": (
        "video_id string, title string, release_year int, release_date string, "
        "video_type string, genres array<string>, avg_rating string, mpaa_rating string"
    ),
    "ratings_by_video": "video_id string, user_id string, rating int, rated_at timestamp_ntz",
    "movies": "movie_id string, title string, release_year int, genres array<string>, rating float",
    "playlists_by_user": (
        "user_id string, playlist_name string, release_year int, title string, movie_id string"
    ),
    "videos_by_actor": (
        "actor string, added_date string, video_id string, title string, description string, "
        "release_year int, rating float"
    ),
    "favorite_movies": (
        "title string, added_date string, release_date string, mpaa_rating string, "
        f"genres array<string>, description string, details {DETAILS_TYPE}"
    ),
    "favorite_updates": (
        "update_id bigint, title string, added_date string, written array<string>, "
        f"genres array<string>, details {DETAILS_TYPE}"
    ),
    "file_lines": "line_id bigint, file_name string, line string",
}
