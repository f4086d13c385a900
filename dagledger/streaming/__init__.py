"""Structured Streaming jobs: continuous forms of the daily and hourly work."""
