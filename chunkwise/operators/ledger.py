"""The append-only load ledger: state folding, history and checks.

Progress is a table of events ``(seq, job_id, dataset, range_start,
range_end, status, fingerprint, src_row_count, dst_row_count, error,
event_at)``.  Events are ordered by ``seq`` and never by the writer clock,
which can tie or run behind.  A window is ``(job_id, dataset, range_start,
range_end)`` with exact bounds; its state is the status of its highest-seq
event.

Folding is a grouped aggregation with ``max_by`` on ``seq`` per window, so it
combines map-side and does not depend on event order.  Per-window sequences
(previous event, last claim) use window functions partitioned by the window
key; the only ledger-wide ordering (clock checks) is split into seq ranges
so that no single task has to hold the whole ledger.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chunkwise.session import exists, pin_utc
from chunkwise.tables import DONE, FAILED, LEDGER_SCHEMA, RUNNING, STATES, WINDOW_KEY


def _last_by(value: Column, cond: Column) -> Column:
    """Value of the highest-seq event meeting ``cond`` (NULL when none)."""
    return F.max_by(F.when(cond, value), F.when(cond, F.col("seq")))


def window_states(ledger: DataFrame) -> DataFrame:
    """State per window: ``status`` of the highest-seq event, plus that ``seq``.

    Also gives the counts and fingerprint of the window's highest-seq DONE
    event (``done_src_row_count``, ``done_dst_row_count``,
    ``done_fingerprint``), used when a run skips a finished window.
    """
    is_done = F.col("status") == DONE
    return ledger.groupBy(*WINDOW_KEY).agg(
        F.max_by("status", "seq").alias("status"),
        F.max("seq").alias("last_seq"),
        _last_by(F.col("src_row_count"), is_done).alias("done_src_row_count"),
        _last_by(F.col("dst_row_count"), is_done).alias("done_dst_row_count"),
        _last_by(F.col("fingerprint"), is_done).alias("done_fingerprint"),
    )


def ledger_fold() -> list[Column]:
    """Aggregates folding a window's events into its current state (see below)."""
    running = F.col("status") == RUNNING
    outcome = F.col("status").isin(DONE, FAILED)
    done = F.col("status") == DONE
    failed = F.col("status") == FAILED
    return [
        F.max_by("status", "seq").alias("status"),
        _last_by(F.col("fingerprint"), running).alias("fingerprint"),
        _last_by(F.col("event_at"), running).alias("started_at"),
        F.max(F.when(running, F.col("seq"))).alias("__run_seq"),
        _last_by(F.col("event_at"), outcome).alias("__out_at"),
        F.max(F.when(outcome, F.col("seq"))).alias("__out_seq"),
        _last_by(F.col("src_row_count"), done).alias("src_row_count"),
        _last_by(F.col("dst_row_count"), done).alias("dst_row_count"),
        _last_by(F.col("error"), failed).alias("last_error"),
    ]


def finish_current_state(folded: DataFrame) -> DataFrame:
    """Final projection of ``ledger_fold`` into the control-table shape."""
    finished = F.when(F.col("__out_seq") > F.col("__run_seq"), F.col("__out_at"))
    return folded.select(*WINDOW_KEY, "status", "fingerprint", "started_at",
                         finished.alias("finished_at"), "src_row_count", "dst_row_count",
                         "last_error")


def ledger_current_state(ledger: DataFrame) -> DataFrame:
    """One current row per window, in the shape of the control table.

    ``fingerprint`` and ``started_at`` come from the highest-seq RUNNING
    event; ``finished_at`` from the highest-seq DONE or FAILED event when it
    follows that claim; counts from the highest-seq DONE event; ``last_error``
    from the highest-seq FAILED event (a later DONE does not clear it).
    """
    return finish_current_state(ledger.groupBy(*WINDOW_KEY).agg(*ledger_fold()))


def window_attempt_history(ledger: DataFrame) -> DataFrame:
    """Claims, failures, outcomes, first claim and final status per window."""
    s = F.col("status")
    return ledger.groupBy(*WINDOW_KEY).agg(
        F.count(F.when(s == RUNNING, 1)).alias("attempts"),
        F.count(F.when(s == FAILED, 1)).alias("failures"),
        F.count(F.when(s == DONE, 1)).alias("done_events"),
        F.min(F.when(s == RUNNING, F.col("event_at"))).alias("first_claim_at"),
        F.max_by("event_at", "seq").alias("last_event_at"),
        F.max_by("status", "seq").alias("final_status"),
    )


def _per_window() -> Window:
    return Window.partitionBy(*WINDOW_KEY).orderBy("seq")


def window_load_durations(ledger: DataFrame) -> DataFrame:
    """Microseconds from the last claim before each DONE event to that event."""
    before = _per_window().rowsBetween(Window.unboundedPreceding, -1)
    claimed_at = F.last(F.when(F.col("status") == RUNNING, F.col("event_at")), ignorenulls=True)
    with_claim = ledger.withColumn("__claim_at", claimed_at.over(before))
    return (with_claim.where((F.col("status") == DONE) & F.col("__claim_at").isNotNull())
            .select("seq", *WINDOW_KEY,
                    (F.unix_micros("event_at") - F.unix_micros("__claim_at")).alias("duration_us")))


# Seq units per range when ordering the whole ledger.
SEQ_RANGE = 1 << 20


def previous_in_ledger(ledger: DataFrame, value: str, seq_range: int = SEQ_RANGE) -> DataFrame:
    """Add ``prev_<value>``: ``value`` of the event with the next lower seq.

    The ledger is split into seq ranges; a lag runs inside each range, and
    the first event of a range takes the last value of the nearest earlier
    non-empty range, found from one small row per range.
    """
    in_part = Window.partitionBy("__part").orderBy("seq")
    df = ledger.withColumn("__part", F.floor(F.col("seq") / seq_range))
    inner = df.withColumns({"__prev": F.lag(value).over(in_part),
                            "__first": F.row_number().over(in_part) == 1})
    tails = df.groupBy("__part").agg(F.max_by(value, "seq").alias("__tail"))
    # One row per non-empty seq range: small, ordered on one task.
    tails = tails.withColumn("__carry", F.lag("__tail").over(Window.orderBy("__part")))
    joined = inner.join(tails.select("__part", "__carry"), "__part", "left")
    prev = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    return joined.withColumn(f"prev_{value}", prev).drop("__part", "__prev", "__first", "__carry")


def ledger_integrity_check(ledger: DataFrame, load_jobs: DataFrame) -> DataFrame:
    """One row per ledger event and broken rule, by ``seq``."""
    w = _per_window()
    events = ledger.withColumn("__prev_status", F.lag("status").over(w))
    s, prev = F.col("status"), F.col("__prev_status")
    unknown = events.where(~F.coalesce(s.isin(*STATES), F.lit(False))).select(
        "seq", F.lit("unknown status").alias("rule"))
    no_claim = events.where(s.isin(DONE, FAILED) & ~F.coalesce(prev == RUNNING, F.lit(False))).select(
        "seq", F.lit("outcome without claim").alias("rule"))
    repeated = events.where((s == DONE) & (prev == DONE)).select(
        "seq", F.lit("repeated outcome").alias("rule"))
    configured = load_jobs.select(
        F.coalesce("job_id", "legacy_job_id").alias("job_id"), "dataset").where(
        F.col("job_id").isNotNull() & F.col("dataset").isNotNull()).distinct()
    unconfigured = ledger.join(configured, ["job_id", "dataset"], "left_anti").select(
        "seq", F.lit("unconfigured job").alias("rule"))
    clocked = previous_in_ledger(ledger.select("seq", "event_at"), "event_at")
    behind = clocked.where(F.col("event_at") < F.col("prev_event_at")).select(
        "seq", F.lit("clock behind").alias("rule"))
    return unknown.unionByName(no_claim).unionByName(repeated).unionByName(
        unconfigured).unionByName(behind)


def failure_report(ledger: DataFrame, control: DataFrame) -> DataFrame:
    """Windows whose current state is FAILED, from both stores."""
    failed = F.col("status") == FAILED
    folded = ledger.groupBy(*WINDOW_KEY).agg(
        F.max_by("status", "seq").alias("state"),
        _last_by(F.col("error"), failed).alias("last_error"),
        F.count(F.when(failed, 1)).cast("int").alias("failures"),
        _last_by(F.col("src_row_count"), failed).alias("src_row_count"),
        _last_by(F.col("dst_row_count"), failed).alias("dst_row_count"),
    )
    from_ledger = folded.where(F.col("state") == FAILED).select(
        F.lit("ledger").alias("store"), *WINDOW_KEY, "last_error", "failures",
        "src_row_count", "dst_row_count")
    from_control = control.where(F.col("status") == FAILED).select(
        F.lit("control").alias("store"), *WINDOW_KEY, "last_error",
        F.lit(1).cast("int").alias("failures"), "src_row_count", "dst_row_count")
    return from_ledger.unionByName(from_control)


class LedgerStore:
    """An append-only ledger table at a path, read with a fixed schema.

    One writer per ``(job_id, dataset)`` is assumed; ``seq`` values of new
    events continue from the largest existing one.  Jobs of one application
    may share a store from several threads: ``allocate`` hands out seq ranges
    under a lock.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = pin_utc(spark)
        self.path = path
        self._max_seq: int | None = None
        self._lock = threading.RLock()

    def allocate(self, n: int) -> int:
        """Reserve ``n`` new seq values; returns the first."""
        with self._lock:
            first = self.max_seq() + 1
            self._max_seq = first + n - 1
            return first

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def max_seq(self) -> int:
        """Largest ``seq``; read once, then followed through this store's appends."""
        if self._max_seq is None:
            value = self.read().agg(F.max("seq")).first()[0]
            self._max_seq = 0 if value is None else int(value)
        return self._max_seq

    def append(self, events: DataFrame, max_seq: int | None = None) -> None:
        """Append events (columns of the ledger schema; ``event_at`` defaults to now).

        ``max_seq``, when the caller knows it, keeps the store's view of the
        largest seq without reading the ledger again.
        """
        if "event_at" not in events.columns:
            events = events.withColumn("event_at", F.current_timestamp())
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in events.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
        rows = events.select(*cols)
        if max_seq is not None:
            rows = rows.coalesce(1)  # the few events of a run, numbered by it: one small file
        # Appends to one folder share the committer's temporary directory, so
        # writers of this store take turns.
        with self._lock:
            rows.write.mode("append").parquet(self.path)
            if max_seq is None or self._max_seq is None:
                self._max_seq = None
            else:
                self._max_seq = max(self._max_seq, max_seq)
