"""Batch jobs that populate the lake: ingest, build and replay."""
