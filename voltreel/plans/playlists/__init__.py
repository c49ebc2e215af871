"""Jobs that process user playlists."""
