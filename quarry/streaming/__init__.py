"""Structured Streaming jobs over line and log event streams, with replay-safe sinks."""
