"""Resumable, verified backfills of time-series tables on Apache Spark.

Modules:

* ``chunkwise.plans``: job configuration checks and window plans;
* ``chunkwise.functions``: column expressions for timestamp text, decimals,
  month chunks, window keys and extraction fingerprints;
* ``chunkwise.sources``: JDBC templates, text export files, job sources;
* ``chunkwise.operators``: normalization, window tagging, reconciliation,
  sinks, the ledger and control table, the backfill engine and profiles;
* ``chunkwise.streaming``: Structured Streaming ingestion, state and reloads;
* ``chunkwise.reports``: read-only reports over a folder of loader tables.
"""

__version__ = "0.1.0"
