"""Structured Streaming runners, replay-safe sinks and keyed running state."""
