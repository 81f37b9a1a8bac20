"""Structured Streaming jobs: catch-up replication, fan-in, silver merges and history from feeds."""
