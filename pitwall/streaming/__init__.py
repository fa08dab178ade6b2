"""Structured Streaming jobs: season points, results ingest, upload files, access log."""
