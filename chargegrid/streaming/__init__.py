"""Structured Streaming jobs keeping point statuses current as log files land."""
