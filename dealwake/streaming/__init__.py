"""Structured Streaming consumers of the change topics and the outbox."""
