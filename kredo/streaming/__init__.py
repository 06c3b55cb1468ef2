"""Structured Streaming jobs: incremental activity, daily series, drop ingest, latest ratings."""
