"""Incremental versions of the keyed loads, as Structured Streaming jobs."""
