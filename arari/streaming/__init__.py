"""Structured Streaming jobs: item ingest, org-day profit and alert levels kept current."""
