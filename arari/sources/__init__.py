"""Declared schemas, ledger readers, published snapshots and raw-file ingest."""
