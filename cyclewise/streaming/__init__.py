"""Structured Streaming jobs and their exactly-once micro-batch outputs."""
