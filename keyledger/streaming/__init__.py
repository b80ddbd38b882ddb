"""Structured Streaming jobs: maintained tables, live enrichment, alerts and windows."""
