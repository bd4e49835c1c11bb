"""Resumable, verified backfills of a job's windows.

One run of a job:

1. validates the configuration (before any claim) and plans its windows;
2. reads progress from its store and keeps the windows still to load
   (not DONE; not RUNNING either when ``skip_running``);
3. takes them in groups of ``windows_per_batch`` and claims them (RUNNING
   events, or a control-table upsert);
4. reads the group's rows once (contiguous windows become one range
   predicate), normalizes them, tags each with its window and stages the
   result under the run folder, so that counting and writing see the same
   rows and a lost executor recomputes nothing upstream;
5. checks them: a row that strict normalization rejects, or that lies outside
   the windows asked for, fails its window, which then writes nothing;
6. writes the rows of all sound windows in one write, by day partition
   (append or replace the days receiving rows);
7. reads the target back and counts each window;
8. records DONE with both counts, or FAILED with the error (a count mismatch
   keeps both counts; other failures have none).

A run that must end at the first FAILED window (``stop="window"``) claims only
the first window of a group before the read.  The staged rows and the target's
days then show which window will fail, if any, and the run claims and loads
the windows up to that one.  With one window per batch every window is claimed
before its own rows are read.

An error in steps 4 to 7 fails only the window that met it: the group is taken
again by halves until that window is alone, and what is already written is replaced by the same
rows.  Only if an append may have taken place is the whole group FAILED, since
writing again could double rows.  The run raises the first error after
everything is recorded.

A group costs a fixed number of Spark jobs however many windows it holds; only
window metadata (bounds, counts, states) reaches the driver.  Because the
control and ledger updates and the data write are separate commits, loading is
at least once: a crashed run leaves its windows RUNNING and the next run (by
default) loads them again, and ``overwrite_partitions`` makes that reload
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chunkwise.functions.buckets import chunk_start, iso_utc
from chunkwise.functions.fingerprint import source_fingerprint
from chunkwise.operators import control as C
from chunkwise.operators.ledger import LedgerStore, window_states
from chunkwise.operators.normalize import REJECT_REASON, Normalizer
from chunkwise.operators.sinks import APPEND, TargetCatalog, check_write_mode, target_name
from chunkwise.operators.windows import in_ranges, merged_ranges, tag_job_windows, without
from chunkwise.plans.admission import require_admission
from chunkwise.plans.config import job_config, job_plans
from chunkwise.plans.spine import plan_windows
from chunkwise.session import path_bytes, pin_utc, remove_own, scratch_path
from chunkwise.sources.lines import SplitLines
from chunkwise.sources.relation import FILES, Relation, read_job_source
from chunkwise.tables import (CONTROL_COLUMNS, DONE, EXPORT_SCHEMA, FAILED, RUNNING, TRADE_SCHEMA,
                              WINDOW_KEY)

REPORT_COLUMNS = ["job_id", "dataset", "range_start", "range_end", "window_key", "status",
                  "attempted", "src_row_count", "dst_row_count"]

WINDOW_START = "window_start_us"

STOP_AT_WINDOW, STOP_AT_BATCH, NEVER_STOP = "window", "batch", "never"


@dataclass(frozen=True)
class BackfillOptions:
    """How a run chooses, loads and judges windows.

    ``strict`` defaults to strict for database sources and lenient for files;
    ``windows_per_batch`` windows are read and loaded at a time; ``stop`` ends
    the run at the first FAILED window (``window``), after the batch holding
    one (``batch``), or never; ``windows`` restricts the run
    to the given window starts (epoch µs); ``reload_done`` loads those
    windows even when they are DONE (a reload after late rows).
    """

    skip_running: bool = False
    validate_counts: bool = True
    strict: bool | None = None
    windows_per_batch: int = 60
    stop: str = STOP_AT_WINDOW
    transform: Callable[[DataFrame], DataFrame] | None = None
    windows: frozenset[int] | None = None
    reload_done: bool = False


@dataclass
class PlannedWindow:
    """A window of the plan; ``parts`` are the times of it to load (all by default)."""

    index: int
    start_us: int
    end_us: int
    key: str
    fingerprint: str | None
    status: str | None = None
    parts: list[tuple[int, int]] | None = None
    # Filled when the window's rows have been read.
    loaded: int = 0
    src: int = 0
    rejected: int = 0
    reason: str | None = None

    def times(self) -> list[tuple[int, int]]:
        return [(self.start_us, self.end_us)] if self.parts is None else self.parts


class StrayRows(ValueError):
    """The source returned rows outside the windows it was asked for."""


def files_fingerprint() -> F.Column:
    """Fingerprint of a files source: format, path and the window bounds."""
    s = F.col("source")
    payload = F.concat(F.lit("format="), F.coalesce(s["format"], F.lit("")),
                       F.lit(";path="), F.coalesce(s["path"], F.lit("")),
                       F.lit(";start="), iso_utc("range_start"), F.lit(";end="), iso_utc("range_end"))
    return F.sha2(payload, 256)


class LedgerProgress:
    """Progress in an append-only ledger of events."""

    def __init__(self, store: LedgerStore, clock_us: int | None = None):
        self.store = store
        self.start_seq = store.max_seq()
        self.clock_us = clock_us

    def states(self, job: dict) -> dict[int, str | None]:
        ev = self.store.read().where((F.col("job_id") == job["job_id"]) & (F.col("dataset") == job["dataset"]))
        rows = window_states(ev).select(F.unix_micros("range_start").alias("s"),
                                        F.unix_micros("range_end").alias("e"), "status").collect()
        return {(r["s"], r["e"]): r["status"] for r in rows}

    def _events(self, spark: SparkSession, job: dict, rows: list[tuple]) -> None:
        if not rows:
            return
        first = self.store.allocate(len(rows))
        starts, ends, *values = zip(*rows)
        times = [pa.array(t, pa.timestamp("us", "UTC")) for t in (starts, ends)]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
        # An Arrow table becomes a local relation: the few events need no job to get to the writer.
        df = spark.createDataFrame(pa.table(
            [pa.array(range(first, first + len(rows))), *times, *[pa.array(v, k) for v, k in zip(values, kinds)]],
            names=["seq", "range_start", "range_end", "status", "fingerprint", "src_row_count", "dst_row_count", "error"]))
        df = df.withColumns({"job_id": F.lit(job["job_id"]), "dataset": F.lit(job["dataset"])})
        if self.clock_us is not None:
            df = df.withColumn("event_at", F.timestamp_micros(F.lit(self.clock_us)))
        self.store.append(df, max_seq=first + len(rows) - 1)

    def claim(self, spark: SparkSession, job: dict, windows: list[PlannedWindow]) -> None:
        self._events(spark, job, [(w.start_us, w.end_us, RUNNING, w.fingerprint, None, None, None)
                                  for w in windows])

    def record(self, spark: SparkSession, job: dict, outcomes: list[tuple]) -> None:
        self._events(spark, job, outcomes)

    def report(self, spark: SparkSession, job: dict, spine: DataFrame, stopped_us: int | None = None) -> DataFrame:
        """Final state of every planned window; those after ``stopped_us`` carry no counts."""
        ev = self.store.read().where((F.col("job_id") == job["job_id"]) & (F.col("dataset") == job["dataset"]))
        states = window_states(ev)
        outcome = F.col("status").isin(DONE, FAILED)
        run = ev.where(F.col("seq") > self.start_seq).groupBy(*WINDOW_KEY).agg(
            F.lit(True).alias("attempted"),
            F.max_by(F.when(outcome, F.col("src_row_count")), F.when(outcome, F.col("seq"))).alias("run_src"),
            F.max_by(F.when(outcome, F.col("dst_row_count")), F.when(outcome, F.col("seq"))).alias("run_dst"))
        out = spine.join(states, WINDOW_KEY, "left").join(run, WINDOW_KEY, "left")
        attempted = F.coalesce(F.col("attempted"), F.lit(False))
        skipped = F.col("status") == DONE
        if stopped_us is not None:
            skipped &= F.unix_micros("range_start") <= stopped_us
        src = F.when(attempted, F.col("run_src")).when(skipped, F.col("done_src_row_count"))
        dst = F.when(attempted, F.col("run_dst")).when(skipped, F.col("done_dst_row_count"))
        return out.select("job_id", "dataset", "range_start", "range_end", "window_key", "status",
                          attempted.alias("attempted"), src.alias("src_row_count"),
                          dst.alias("dst_row_count"))


class ControlProgress:
    """Progress in a control table (one mutable row per window)."""

    def __init__(self, store: C.ControlStore):
        self.store = store

    def states(self, job: dict) -> dict[int, str | None]:
        t = self.store.read().where((F.col("job_id") == job["job_id"]) & (F.col("dataset") == job["dataset"]))
        rows = t.select(F.unix_micros("range_start").alias("s"), F.unix_micros("range_end").alias("e"),
                        "status").collect()
        return {(r["s"], r["e"]): r["status"] for r in rows}

    def _windows_df(self, spark: SparkSession, job: dict, rows: list[tuple], schema: str) -> DataFrame:
        df = spark.createDataFrame(rows, schema)
        return df.withColumns({"job_id": F.lit(job["job_id"]), "dataset": F.lit(job["dataset"]),
                               "range_start": F.timestamp_micros("s"),
                               "range_end": F.timestamp_micros("e")}).drop("s", "e")

    def claim(self, spark: SparkSession, job: dict, windows: list[PlannedWindow]) -> None:
        planned = self._windows_df(spark, job, [(w.start_us, w.end_us, w.fingerprint) for w in windows],
                                   "s long, e long, fingerprint string")
        self.store.write(C.claim(self.store.read(), planned).select(*CONTROL_COLUMNS))

    def record(self, spark: SparkSession, job: dict, outcomes: list[tuple]) -> None:
        rows = [(s, e, status, src, dst, err) for (s, e, status, _fp, src, dst, err) in outcomes]
        df = self._windows_df(spark, job, rows, "s long, e long, status string, src_row_count long, "
                                                "dst_row_count long, error string")
        self.store.write(C.record_outcomes(self.store.read(), df).select(*CONTROL_COLUMNS))

    def report(self, spark: SparkSession, job: dict, spine: DataFrame, stopped_us: int | None = None) -> DataFrame:
        return self.store.read()


class Backfill:
    """A run of one job against its source, target and progress store.

    ``relations`` maps source relation names to DataFrames that stand for
    them (see ``chunkwise.sources.relation``); ``target`` is a
    ``DayPartitionedTable`` or ``CatalogTable``; ``progress`` a
    ``LedgerProgress`` or ``ControlProgress``.
    """

    def __init__(self, spark: SparkSession, load_jobs: DataFrame, job_id: str, dataset: str,
                 relations: Mapping[str, Relation] | None, target, progress,
                 options: BackfillOptions = BackfillOptions(), run_dir: str | None = None):
        self.spark = pin_utc(spark)
        self.job = job_config(load_jobs, job_id, dataset)
        check_write_mode(self.job["write_mode"])
        self.is_files = self.job["source"]["type"] == FILES
        self.relations = relations
        self.target = target
        self.progress = progress
        self.options = options
        if options.stop not in (STOP_AT_WINDOW, STOP_AT_BATCH, NEVER_STOP):
            raise ValueError(f"unknown stop rule {options.stop!r}")
        self.run_dir = run_dir or scratch_path(spark, f"backfill-{job_id}")
        strict = (not self.is_files) if options.strict is None else options.strict
        self.strict = strict
        self.normalizer = Normalizer(timestamp_col=self.job["timestamp_column"])
        plans = job_plans(load_jobs).where((F.col("job_id") == job_id) & (F.col("dataset") == dataset))
        fp = files_fingerprint() if self.is_files else source_fingerprint()
        self.spine_df = plan_windows(plans).select("job_id", "dataset", "window_index", "range_start",
                                                   "range_end", "window_key", fp.alias("fingerprint"))
        self._groups = 0
        self._extracts: list[str] = []
        self._lines: SplitLines | None = None
        self.stopped_us: int | None = None

    @property
    def target_schema(self):
        return EXPORT_SCHEMA if self.is_files else TRADE_SCHEMA

    def plan(self) -> list[PlannedWindow]:
        """The job's windows (collected once per instance) with their current states."""
        if getattr(self, "_plan_rows", None) is None:
            self._plan_rows = self.spine_df.select(
                "window_index", F.unix_micros("range_start").alias("s"), F.unix_micros("range_end").alias("e"),
                "window_key", "fingerprint").orderBy("window_index").collect()
        rows = self._plan_rows
        states = self.progress.states(self.job)
        return [PlannedWindow(r["window_index"], r["s"], r["e"], r["window_key"], r["fingerprint"],
                              states.get((r["s"], r["e"]))) for r in rows]

    def pending(self, plan: list[PlannedWindow]) -> list[PlannedWindow]:
        skip = set() if self.options.reload_done else {DONE}
        skip |= {RUNNING} if self.options.skip_running else set()
        out = [w for w in plan if w.status not in skip]
        if self.options.windows is not None:
            out = [w for w in out if w.start_us in self.options.windows]
        return out

    # One group of windows ----------------------------------------------------

    def _rows(self, ranges: list[tuple[int, int]]) -> DataFrame:
        """Normalized rows read for the ranges, with their window; rows outside the ranges have none."""
        raw = read_job_source(self.spark, self.job, ranges, self.relations)
        rows = self.normalizer.apply_with_reason(raw)
        if not self.strict:
            rows = rows.withColumn(REJECT_REASON, F.lit(None).cast("string"))
        if self.options.transform is not None:
            rows = self.options.transform(rows)
        ts = F.col(self.job["timestamp_column"])
        start = F.when(in_ranges(ts, ranges), chunk_start(ts, self.job["chunk_days"]))
        return rows.withColumn(WINDOW_START, F.unix_micros(start))

    def _staged(self, ranges: list[tuple[int, int]]) -> DataFrame:
        """The rows of the ranges, kept in a folder of this run."""
        self._groups += 1
        path = f"{self.run_dir}/extract/group={self._groups:05d}"
        rows = self._rows(ranges)
        rows.write.mode("errorifexists").parquet(path)
        self._extracts.append(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _judge(self, windows: list[PlannedWindow], rows: DataFrame) -> None:
        """Take each window's counts and rejects from the staged rows, in one job."""
        seen = {r[WINDOW_START]: r for r in rows.groupBy(WINDOW_START).agg(
            F.count(F.lit(1)).alias("n"), F.count(REJECT_REASON).alias("bad"), F.min(REJECT_REASON).alias("reason"),
            F.collect_set(F.to_date(self.job["timestamp_column"])).alias("days")).collect()}
        stray = seen.pop(None, None)
        self._filled = {(s, day) for s, r in seen.items() for day in r["days"]}
        if stray is not None and len(windows) > 1:
            raise StrayRows(f"{stray['n']} row(s) lie outside the windows read")
        for w in windows:
            w.loaded = w.rejected = 0
            if (r := seen.get(w.start_us)) is not None:
                w.loaded, w.rejected, w.reason = r["n"], r["bad"], r["reason"]
            w.src = w.loaded
            if stray is not None:
                w.rejected, w.reason = stray["n"], "outside the window"

    def _count_covered(self, windows: list[PlannedWindow]) -> None:
        """Add the source rows of times that are not loaded to the windows' source counts."""
        rest = merged_ranges([t for w in windows for t in without([(w.start_us, w.end_us)], w.times())])
        if rest:
            rows = self._rows(rest).groupBy(WINDOW_START).count().collect()
            covered = {r[WINDOW_START]: r["count"] for r in rows}
            for w in windows:
                w.src += covered.get(w.start_us, 0)

    def _read(self, windows: list[PlannedWindow]) -> DataFrame | None:
        """The windows' rows, staged and judged; None if no time of them is to be read."""
        ranges = merged_ranges([t for w in windows for t in w.times()])
        if not ranges:
            return None
        rows = self._staged(ranges)
        self._judge(windows, rows)
        return rows

    def _until_failure(self, windows: list[PlannedWindow]) -> list[PlannedWindow]:
        """The windows up to the first that will fail, by its rows or by what the target keeps beside them."""
        rows = tag_job_windows(self.target.read(merged_ranges([(w.start_us, w.end_us) for w in windows])), self.job)
        day = F.to_date(self.job["timestamp_column"])
        kept: dict[int, int] = {}
        for r in rows.groupBy(F.unix_micros("range_start").alias("s"), day.alias("d")).count().collect():
            if self.job["write_mode"] == APPEND or (r["s"], r["d"]) not in self._filled:
                kept[r["s"]] = kept.get(r["s"], 0) + r["count"]
        for i, w in enumerate(windows):
            if w.rejected or (self.options.validate_counts and kept.get(w.start_us)):
                return windows[:i + 1]
        return windows

    def _transfer(self, windows: list[PlannedWindow], rows: DataFrame | None) -> dict[int, int]:
        """Read (unless ``rows`` are), write and count the claimed windows; target rows per window start."""
        self._writing = False
        rows = self._read(windows) if rows is None else rows
        sound = [w for w in windows if w.rejected == 0]
        partial = any(w.parts is not None for w in windows)
        if rows is not None and (partial or any(w.loaded for w in sound)):
            # One write task per 128 MiB of staged rows, or 32 days, whose files it opens one by one.
            tasks = max(-(-path_bytes(self.spark, self._extracts[-1]) // (128 << 20)), -(-len(self._filled) // 32))
            columns = (rows.where(F.col(WINDOW_START).isin([w.start_us for w in sound]))
                       .select(*[f.name for f in self.target_schema.fields]))
            self._writing = True
            if partial:
                self.target.replace_times(columns, merged_ranges([t for w in sound for t in w.times()]), tasks)
            else:
                self.target.write(columns, self.job["write_mode"], tasks)
        self._count_covered(windows)
        back = tag_job_windows(self.target.read(merged_ranges([(w.start_us, w.end_us) for w in windows])), self.job)
        return {r["s"]: r["count"] for r in
                back.groupBy(F.unix_micros("range_start").alias("s")).count().collect()}

    def _attempt(self, windows: list[PlannedWindow], rows: DataFrame | None = None) -> list[tuple]:
        """Load claimed windows and return their outcomes; an error fails the window that met it."""
        try:
            dst = self._transfer(windows, rows)
        except Exception as error:
            doubled = self._writing and self.job["write_mode"] == APPEND
            if len(windows) > 1 and not doubled:
                half = len(windows) // 2  # by halves the window at fault is soon alone
                return self._attempt(windows[:half]) + self._attempt(windows[half:])
            self.errors.append(error)
            return [(w.start_us, w.end_us, FAILED, w.fingerprint, None, None, f"{type(error).__name__}: {error}")
                    for w in windows]
        return [self._outcome(w, dst.get(w.start_us, 0)) for w in windows]

    def _outcome(self, w: PlannedWindow, dst: int) -> tuple:
        if w.rejected > 0:
            error = f"{w.rejected} row(s) of window={w.key} cannot be loaded: {w.reason}"
            return w.start_us, w.end_us, FAILED, w.fingerprint, None, None, error
        if self.options.validate_counts and dst != w.src:
            error = f"Rowcount mismatch window={w.key} src {w.src} dst {dst}"
            return w.start_us, w.end_us, FAILED, w.fingerprint, w.src, dst, error
        return w.start_us, w.end_us, DONE, w.fingerprint, w.src, dst, None

    def load(self, windows: list[PlannedWindow], claimed: bool = False) -> bool:
        """Claim, load and record a group of windows; whether any of them failed.

        ``claimed`` tells that the first of them is claimed already.
        """
        ahead = self.options.stop == STOP_AT_WINDOW and len(windows) > 1
        if not claimed:
            self.progress.claim(self.spark, self.job, windows[:1] if ahead else windows)
        if not ahead:
            return self._finish(windows, None)
        try:
            rows = self._read(windows)
            windows = self._until_failure(windows)
        except Exception:
            # One of the windows met an error: go on by halves, so that it alone fails.
            half = len(windows) // 2
            return self.load(windows[:half], claimed=True) or self.load(windows[half:])
        if windows[1:]:
            self.progress.claim(self.spark, self.job, windows[1:])
        return self._finish(windows, rows)

    def _finish(self, windows: list[PlannedWindow], rows: DataFrame | None) -> bool:
        """Load and record claimed windows; whether any of them failed."""
        outcomes = self._attempt(windows, rows)
        self.progress.record(self.spark, self.job, outcomes)
        while self._extracts:
            remove_own(self.spark, self._extracts.pop())  # written and recorded: no longer needed
        done = sum(1 for o in outcomes if o[2] == DONE)
        self.done_in_run += done
        self.last_us = windows[-1].start_us
        return done < len(outcomes)

    def quarantine(self) -> DataFrame | None:
        """For files sources: lines of the last run whose trade time does not parse."""
        return self._lines.without_time() if self._lines is not None else None

    def run(self, windows: list[PlannedWindow] | None = None) -> DataFrame:
        """Load ``windows`` (by default the pending ones) and return one report row per planned window.

        An error that a window met is raised once all outcomes are recorded.
        """
        pending = self.pending(self.plan()) if windows is None else windows
        self.done_in_run = 0
        self.errors: list[Exception] = []
        self.stopped_us = None
        relation = (self.relations or {}).get(self.job["relation"])
        if self.is_files and pending and not callable(relation):
            # Each window then reads only its own days of the export lines.
            lines = read_job_source(self.spark, self.job, None, self.relations)
            self._lines = SplitLines(lines, self.job["timestamp_column"], f"{self.run_dir}/lines-{self._groups}",
                                     merged_ranges([t for w in pending for t in w.times()]))
            self.relations = {**(self.relations or {}), self.job["relation"]: self._lines}
        size = self.options.windows_per_batch
        try:
            for i in range(0, len(pending), size):
                if self.load(pending[i:i + size]) and self.options.stop != NEVER_STOP:
                    self.stopped_us = self.last_us
                    break
        finally:
            if self._lines is not None:
                self.relations = {**self.relations, self.job["relation"]: relation}
        if self.errors:
            raise self.errors[0]
        return self.report(self.stopped_us)

    def report(self, stopped_us: int | None = None) -> DataFrame:
        spine = self.spine_df.drop("fingerprint", "window_index")
        return self.progress.report(self.spark, self.job, spine, stopped_us)


def progress_for(job: dict, ledger: LedgerStore | None, control: C.ControlStore | None):
    """The progress store a job's configuration names."""
    kind = job["state_store"]["type"]
    if kind == "ledger":
        if ledger is None:
            raise ValueError("job keeps progress in a ledger, but no ledger store was given")
        return LedgerProgress(ledger)
    if kind == "postgres":
        if control is None:
            raise ValueError("job keeps progress in a control table, but no control store was given")
        return ControlProgress(control)
    raise ValueError(f"unsupported state store type {kind!r}")


def job_target(job: dict, targets: TargetCatalog):
    """The target table a job's configuration names, with the columns its source gives."""
    schema = EXPORT_SCHEMA if job["source"]["type"] == FILES else TRADE_SCHEMA
    return targets.table(target_name(job["target"]), job["timestamp_column"], schema)


def run_job(spark: SparkSession, load_jobs: DataFrame, job_id: str, dataset: str,
            relations: Mapping[str, Relation] | None, targets: TargetCatalog,
            ledger: LedgerStore | None = None, control: C.ControlStore | None = None,
            options: BackfillOptions = BackfillOptions(), decisions: DataFrame | None = None) -> DataFrame:
    """Run one job with the target and store its configuration names.

    With ``decisions`` (see :mod:`chunkwise.plans.admission`) a job that was
    not admitted is refused before it claims or writes anything.
    """
    job = job_config(load_jobs, job_id, dataset)
    if decisions is not None:
        require_admission(decisions, job["config_path"])
    target = job_target(job, targets)
    progress = progress_for(job, ledger, control)
    return Backfill(spark, load_jobs, job_id, dataset, relations, target, progress, options).run()


def run_until_done(spark: SparkSession, load_jobs: DataFrame, job_id: str, dataset: str,
                   relations: Mapping[str, Relation] | None, targets: TargetCatalog,
                   ledger: LedgerStore, windows_per_batch: int = 4) -> DataFrame:
    """Repeat batched runs until one makes no window DONE; report the final state.

    Each run loads pending windows in batches and stops after the first batch
    holding a FAILED window.  ``attempted`` is true for windows any run loaded.
    """
    job = job_config(load_jobs, job_id, dataset)
    target = job_target(job, targets)
    first = LedgerProgress(ledger)
    options = BackfillOptions(windows_per_batch=windows_per_batch, stop=STOP_AT_BATCH)
    runner = Backfill(spark, load_jobs, job_id, dataset, relations, target, first, options)
    while True:
        runner.progress = LedgerProgress(ledger)
        runner.run()
        if runner.done_in_run == 0:
            break
    runner.progress = first
    return runner.report()


def retry_failed(spark: SparkSession, load_jobs: DataFrame, job_id: str, dataset: str,
                 relations: Mapping[str, Relation] | None, targets: TargetCatalog,
                 ledger: LedgerStore, max_attempts: int = 3) -> DataFrame:
    """Retry the windows FAILED at the start until DONE or ``max_attempts`` FAILED events.

    Each round loads every window still eligible in one batch; a failure does
    not stop the others.  Returns, per window FAILED at the start, its final
    status, its FAILED events and the counts of its last attempt.
    """
    job = job_config(load_jobs, job_id, dataset)
    target = job_target(job, targets)
    first = LedgerProgress(ledger)
    probe = Backfill(spark, load_jobs, job_id, dataset, relations, target, first)
    failed_at_start = {(w.start_us, w.end_us) for w in probe.plan() if w.status == FAILED}
    mine = (F.col("job_id") == job_id) & (F.col("dataset") == dataset)

    def eligible() -> frozenset[int]:
        ev = ledger.read().where(mine)
        rows = ev.groupBy(F.unix_micros("range_start").alias("s"), F.unix_micros("range_end").alias("e")).agg(
            F.max_by("status", "seq").alias("status"),
            F.count(F.when(F.col("status") == FAILED, 1)).alias("failures")).collect()
        return frozenset(r["s"] for r in rows if (r["s"], r["e"]) in failed_at_start
                         and r["status"] == FAILED and r["failures"] < max_attempts)

    while True:
        todo = eligible()
        if not todo:
            break
        options = BackfillOptions(stop=NEVER_STOP, windows=todo)
        Backfill(spark, load_jobs, job_id, dataset, relations, target, LedgerProgress(ledger), options).run()
    ev = ledger.read().where(mine)
    outcome = F.col("status").isin(DONE, FAILED)
    folded = ev.groupBy(*WINDOW_KEY).agg(
        F.max_by("status", "seq").alias("status"),
        F.count(F.when(F.col("status") == FAILED, 1)).alias("failed_events"),
        F.max_by(F.when(outcome, F.col("src_row_count")), F.when(outcome, F.col("seq"))).alias("src_row_count"),
        F.max_by(F.when(outcome, F.col("dst_row_count")), F.when(outcome, F.col("seq"))).alias("dst_row_count"))
    bounds = spark.createDataFrame(sorted(failed_at_start), "s long, e long")
    return (folded.join(bounds, (F.unix_micros("range_start") == F.col("s"))
                        & (F.unix_micros("range_end") == F.col("e")), "left_semi")
            .select(*WINDOW_KEY, "status", "failed_events", "src_row_count", "dst_row_count"))


def run_all_ledger_jobs(spark: SparkSession, load_jobs: DataFrame,
                        relations: Mapping[str, Relation] | None, targets: TargetCatalog,
                        ledger: LedgerStore, parallel: int = 4) -> DataFrame:
    """Run every valid ledger-store job once, each on its own plan, source and target.

    A job's first FAILED window ends only that job.  Jobs are told apart by
    resolved id and dataset.  Jobs writing different targets are independent
    and run concurrently (up to ``parallel`` at a time, each submitting its
    own Spark jobs); jobs sharing a target run one after another, so two
    writes never go to one table path at once.
    """
    jobs = (job_plans(load_jobs).where(F.col("store_type") == "ledger")
            .select("config_path", "job_id", "dataset",
                    F.concat_ws(".", F.col("target")["catalog"], F.col("target")["database"],
                                F.col("target")["table"]).alias("target_name"))
            .orderBy("config_path").collect())
    if not jobs:
        raise ValueError("no valid ledger-store job to run")
    groups: dict[str, list] = {}
    for j in jobs:
        groups.setdefault(j["target_name"], []).append(j)

    def run_group(group: list) -> list[DataFrame]:
        out = []
        for j in group:
            report = run_job(spark, load_jobs, j["job_id"], j["dataset"], relations, targets, ledger=ledger)
            out.append(report.withColumn("config_path", F.lit(j["config_path"])))
        return out

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        reports = [r for rs in pool.map(run_group, groups.values()) for r in rs]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("config_path", *REPORT_COLUMNS)


def record_reconciled(store: LedgerStore, reconciled: DataFrame) -> DataFrame:
    """Append one outcome event per reconciled window and return the new events.

    ``reconciled`` holds the window key, ``window_key``, ``fingerprint``,
    both counts and ``matched``.  Matched windows become DONE, others FAILED
    with ``Rowcount mismatch window=K src N dst M``.  New ``seq`` values
    exceed every existing one and increase with ``range_start``; the
    reconciled set is one row per pending window, so ordering it is cheap.
    """
    spark = store.spark
    base = store.max_seq()
    order = Window.orderBy("range_start", "job_id", "dataset", "range_end")
    events = reconciled.select(
        (F.lit(base) + F.row_number().over(order)).cast("long").alias("seq"),
        *WINDOW_KEY,
        F.when(F.col("matched"), F.lit(DONE)).otherwise(F.lit(FAILED)).alias("status"),
        "fingerprint", "src_row_count", "dst_row_count",
        F.when(~F.col("matched"), F.concat(
            F.lit("Rowcount mismatch window="), F.col("window_key"), F.lit(" src "),
            F.col("src_row_count").cast("string"), F.lit(" dst "),
            F.col("dst_row_count").cast("string"))).alias("error"))
    store.append(events)
    return (store.read().where(F.col("seq") > F.lit(base))
            .select("seq", *WINDOW_KEY, "status", "fingerprint", "src_row_count", "dst_row_count", "error"))
