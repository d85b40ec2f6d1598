"""Structured Streaming jobs that keep counts, alerts and facts current as feeds arrive."""
