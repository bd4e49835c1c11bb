"""Structured Streaming jobs: ingestion, stateful counts, ledger state, reconciliation, reloads."""
