"""Batch and streaming Spark jobs for battery telemetry, click feeds and a video catalogue."""

__version__ = "0.1.0"
