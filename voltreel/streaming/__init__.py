"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame (see ``voltreel.sources.feeds``), a target
folder and a trigger interval in seconds, and returns the running query. The matching ``read_*``
function returns the current results and may be called at any time, from any application.
Restarting a job on the same target resumes it without data loss or duplicates.
"""
