"""Folding old ledger events into one snapshot per window.

A snapshot keeps what the window's state depends on: per kind of event
(claim, outcome, DONE, FAILED) the values of the latest one and its ``seq``.
An event is a snapshot of itself, and snapshots of one window merge by
``seq``.  The same merge therefore folds events, folds them into earlier
snapshots, and gives the current state from snapshots and newer events.

Old events are those with a ``seq`` below that of every event dated at or
after a given time; compacting again with the same time changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.operators.windows import micros_literal
from chunkwise.tables import DONE, FAILED, LEDGER_SCHEMA, RUNNING, WINDOW_KEY

# Values kept per window, by the seq that tells which event's value counts.
LATEST = {
    "seq": ["status"],
    "run_seq": ["fingerprint", "started_at"],
    "outcome_seq": ["outcome_at"],
    "done_seq": ["src_row_count", "dst_row_count"],
    "failed_seq": ["last_error"],
}


def event_snapshots(events: DataFrame) -> DataFrame:
    """Each ledger event as the snapshot of a window with this event alone."""
    status = F.col("status")

    def seq_if(condition: Column) -> Column:
        return F.when(condition, F.col("seq"))

    return events.select(
        *WINDOW_KEY, "seq", "status", seq_if(status == RUNNING).alias("run_seq"), "fingerprint",
        F.col("event_at").alias("started_at"), seq_if(status.isin(DONE, FAILED)).alias("outcome_seq"),
        F.col("event_at").alias("outcome_at"), seq_if(status == DONE).alias("done_seq"),
        "src_row_count", "dst_row_count", seq_if(status == FAILED).alias("failed_seq"),
        F.col("error").alias("last_error"), F.when(status == FAILED, 1).otherwise(0).cast("long").alias("failures"),
        F.lit(1).cast("long").alias("folded_events"))


def merge_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per window; partial results combine before the shuffle."""
    latest = [F.max_by(value, by).alias(value) for by, values in LATEST.items() for value in values]
    return snapshots.groupBy(*WINDOW_KEY).agg(
        *[F.max(by).alias(by) for by in LATEST], *latest,
        F.sum("failures").alias("failures"), F.sum("folded_events").alias("folded_events"))


def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """Merged snapshots in the shape of the current state, with their seq and event counts."""
    finished = F.when(F.col("outcome_seq") > F.col("run_seq"), F.col("outcome_at"))
    return snapshots.select(
        "seq", *WINDOW_KEY, "status", "fingerprint", "started_at", finished.alias("finished_at"),
        "src_row_count", "dst_row_count", "last_error", "failures", "folded_events")


class CompactedLedger:
    """Snapshots of old events and all newer events, in a folder written once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def snapshots(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/snapshots")

    def events(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.path}/events")

    def current_state(self) -> DataFrame:
        """The state of every window, equal to that of the full ledger."""
        merged = merge_snapshots(self.snapshots().unionByName(event_snapshots(self.events())))
        return snapshot_states(merged).drop("seq", "failures", "folded_events")

    def max_seq(self) -> int:
        """The largest seq ever used (0 for an empty ledger); later events continue from it."""
        seqs = self.snapshots().select("seq").unionByName(self.events().select("seq"))
        return seqs.agg(F.max("seq")).first()[0] or 0


def compact(events: DataFrame, keep_from_us: int, path: str,
            snapshots: DataFrame | None = None) -> CompactedLedger:
    """Write the ledger to a new folder with the events before ``keep_from_us`` folded.

    ``snapshots`` are those of an earlier compaction, whose newer events are
    then given as ``events``.
    """
    first_kept = events.where(F.col("event_at") >= micros_literal(keep_from_us)).agg(F.min("seq")).first()[0]
    is_old = F.lit(True) if first_kept is None else F.col("seq") < first_kept
    old = event_snapshots(events.where(is_old))
    merged = merge_snapshots(old if snapshots is None else snapshots.unionByName(old))
    merged.write.parquet(f"{path}/snapshots")
    events.where(~is_old).select(*LEDGER_SCHEMA.names).write.parquet(f"{path}/events")
    return CompactedLedger(events.sparkSession, path)
