"""Structured Streaming jobs for arriving rows."""
