"""Structured Streaming forms of the monitor, deduplication and quarantine."""
