"""Streaming jobs over log lines and view records (Structured Streaming)."""
