"""Structured Streaming jobs that update tables from a landing directory, exactly once across restarts."""
