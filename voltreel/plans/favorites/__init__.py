"""Jobs that write to the favorites table."""
