"""Structured Streaming jobs: file arrivals, incremental ingest, notice state, windows."""
