"""Structured Streaming sinks with exactly-once semantics across restarts."""
