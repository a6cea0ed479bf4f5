"""Structured Streaming jobs that process input exactly once, regardless of arrival order, batching or restarts."""
