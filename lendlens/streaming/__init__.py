"""Structured Streaming jobs: incremental ingest, stream-fed tables and windows."""
