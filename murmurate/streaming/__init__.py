"""Structured Streaming jobs: trends, running totals, ingest, publish, scoring."""
