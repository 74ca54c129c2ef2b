"""Streaming and incremental jobs: replay-safe ledgers fed by file streams."""
