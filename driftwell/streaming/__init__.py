"""Structured Streaming jobs for sensor files and the live feed."""
