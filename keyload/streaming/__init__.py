"""Structured Streaming jobs. Each applies every line exactly once, even across stops and restarts."""
