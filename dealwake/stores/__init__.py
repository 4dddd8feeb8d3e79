"""Parquet tables persisted between job runs: replicas, buffer, archive and quarantine."""
