"""Operators: normalization, windows, reconciliation, sinks, ledger, control table, backfills, profiles."""
