"""Structured Streaming jobs: change-feed quarantine and the exactly-once key store."""
