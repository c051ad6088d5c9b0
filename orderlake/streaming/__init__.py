"""Structured Streaming jobs: incremental order cleaning and order status upserts."""
