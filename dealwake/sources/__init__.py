"""Readers and writers for external systems."""
