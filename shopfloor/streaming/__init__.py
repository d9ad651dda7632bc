"""Structured Streaming jobs: running totals, late-data daily revenue, store snapshots, fact loads."""
