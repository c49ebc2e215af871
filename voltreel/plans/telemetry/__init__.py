"""Jobs that process battery telemetry: the raw device log and the stored readings."""
