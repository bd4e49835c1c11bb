"""Read-only reports over a folder of loader tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``ticks``, ``tick_exports``, ``target_trades``, ``load_jobs``,
``load_ledger``, ``load_control``), plus its own parameters, and returns a
lazy DataFrame.  Nothing here writes; see ``chunkwise.operators.backfill`` for
runs that load data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chunkwise.functions.buckets import chunk_end, chunk_start, month_start, next_month, window_key
from chunkwise.functions.fingerprint import source_fingerprint
from chunkwise.functions.timetext import parse_timestamp_text
from chunkwise.operators import ledger as L
from chunkwise.operators import normalize as N
from chunkwise.operators import profile as Prof
from chunkwise.operators import progress as P
from chunkwise.operators import reconcile as R
from chunkwise.operators.compaction import compact, snapshot_states
from chunkwise.operators.windows import in_range, merged_ranges, rows_per_day, split_days, tag_job_windows, tag_many_jobs, text_window
from chunkwise.plans.admission import admission
from chunkwise.plans.config import job_config, job_config_validation as _validation, job_plans
from chunkwise.plans.read_ranges import balanced_ranges
from chunkwise.plans.spine import plan_windows, window_spine as _spine
from chunkwise.sources.files import as_text, file_window_scan as _file_scan
from chunkwise.sources.jdbc import DEFAULT_DRIVER, DEFAULT_FETCH_SIZE
from chunkwise.sources.relation import FILES, JDBC, read_job_source
from chunkwise.session import scratch_path
from chunkwise.operators.sinks import target_name
from chunkwise.tables import TRADE_COLUMNS, TRADE_SCHEMA, Tables

# The target table the given ``target_trades`` rows stand for.
MAIN_TARGET = "lake.market.trades"


def _utc_micros(spark: SparkSession, text: str) -> int:
    row = spark.range(1).select(F.unix_micros(parse_timestamp_text(F.lit(text))).alias("m")).first()
    if row["m"] is None:
        raise ValueError(f"not a UTC timestamp: {text!r}")
    return row["m"]


class JobContext:
    """One job's validated configuration, plan and tables."""

    def __init__(self, spark: SparkSession, data_dir: str, job_id: str, dataset: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.job = job_config(self.tables.load_jobs, job_id, dataset)
        plans = job_plans(self.tables.load_jobs)
        self.plan = plans.where((F.col("job_id") == job_id) & (F.col("dataset") == dataset))
        self.spine = _spine(self.plan)
        self.relations = {"ticks": self.tables.ticks, "tick_exports": self.tables.tick_exports}

    def source_rows(self, normalizer: N.Normalizer = N.LENIENT, transform=None,
                    with_reason: bool = False) -> DataFrame:
        """The job's normalized source rows tagged with their window."""
        return R.job_window_rows(self.spark, self.job, self.relations, normalizer, transform,
                                 with_reason=with_reason)

    def target(self) -> DataFrame:
        """The job's own target: ``target_trades`` for the main table, else empty."""
        if target_name(self.job["target"]) == MAIN_TARGET:
            return self.tables.target_trades
        return self.spark.createDataFrame([], TRADE_SCHEMA)

    def target_rows(self, target: DataFrame | None = None) -> DataFrame:
        """The job's target rows tagged with their window."""
        target = self.target() if target is None else target
        return R.target_window_rows(target, self.job)


# Plans and configurations -------------------------------------------------


def job_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each job configuration can run, its resolved id, effective settings and first failing check."""
    return _validation(Tables(spark, data_dir).load_jobs)


def window_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window of each valid job's plan with its index and key, empty windows included."""
    return _spine(job_plans(Tables(spark, data_dir).load_jobs))


def extraction_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window of each valid jdbc job stamped with the hash of its extraction settings and bounds."""
    jobs = job_plans(Tables(spark, data_dir).load_jobs).where(F.col("source_type") == JDBC)
    return plan_windows(jobs).select("job_id", "dataset", "range_start", "range_end",
                                     source_fingerprint().alias("fingerprint"))


def overwrite_partition_conflicts(spark: SparkSession, data_dir: str,
                                  granularity: str = "month") -> DataFrame:
    """Target partitions that two or more windows of one overwriting job intersect."""
    if granularity not in ("month", "day"):
        raise ValueError("granularity must be 'month' or 'day'")
    jobs = job_plans(Tables(spark, data_dir).load_jobs).where(
        F.col("write_mode") == "overwrite_partitions")
    windows = plan_windows(jobs)
    last = F.timestamp_micros(F.unix_micros("range_end") - 1)
    if granularity == "month":
        first_p, last_p = month_start("range_start"), month_start(last)
        parts = F.expr("sequence(__first, __last, INTERVAL 1 MONTH)")
    else:
        first_p, last_p = F.date_trunc("DAY", "range_start"), F.date_trunc("DAY", last)
        parts = F.expr("sequence(__first, __last, INTERVAL 1 DAY)")
    per = (windows.withColumns({"__first": first_p, "__last": last_p})
           .select("job_id", "dataset", F.explode(parts).alias("partition_start")))
    return (per.groupBy("job_id", "dataset", "partition_start")
            .agg(F.count(F.lit(1)).cast("int").alias("window_count"))
            .where(F.col("window_count") >= 2))


def overwrite_partition_conflicts_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that each overwriting job writes, and those it shares between its windows or with other jobs.

    Overwriting a day that another job of the same target also fills would
    erase that job's rows (``foreign_days``).
    """
    jobs = job_plans(Tables(spark, data_dir).load_jobs).where(
        F.col("write_mode") == "overwrite_partitions")
    names = [F.col("target")[k].alias(k) for k in ("catalog", "database", "table")]
    days = F.expr("sequence(to_date(range_start), to_date(timestamp_micros(unix_micros(range_end) - 1)))")
    per_job = (plan_windows(jobs)
               .select("config_path", "job_id", "dataset", *names, F.explode(days).alias("day"))
               .groupBy("config_path", "job_id", "dataset", "catalog", "database", "table", "day")
               .agg(F.count(F.lit(1)).alias("windows")))
    same_day = Window.partitionBy("catalog", "database", "table", "day")
    return (per_job.withColumn("jobs", F.count(F.lit(1)).over(same_day))
            .groupBy("config_path", "job_id", "dataset")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("windows") > 1).alias("shared_days"),
                 F.count_if(F.col("jobs") > 1).alias("foreign_days")))


def jdbc_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The database request that reads each planned window, to check templates before a run.

    Passwords are never shown, only whether a job has one.
    """
    s = F.col("source")

    def bound(name: str) -> Column:
        fraction = F.when(F.unix_micros(name) % 1_000_000 != 0, F.date_format(name, ".SSSSSS"))
        return F.concat(F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss"), F.coalesce(fraction, F.lit("")), F.lit("Z"))

    sql = F.replace(s["query_template"], F.lit("{start}"), bound("range_start"))
    jobs = job_plans(Tables(spark, data_dir).load_jobs).where(F.col("source_type") == JDBC)
    return plan_windows(jobs).select(
        "config_path", "job_id", "dataset", "range_start", "range_end",
        s["jdbc_url"].alias("url"), s["user"].alias("user"),
        F.coalesce(s["driver"], F.lit(DEFAULT_DRIVER)).alias("driver"),
        F.coalesce(s["fetch_size"].cast("long"), F.lit(DEFAULT_FETCH_SIZE).cast("long")).alias("fetch_size"),
        F.replace(sql, F.lit("{end}"), bound("range_end")).alias("sql"),
        s["password"].isNotNull().alias("has_password"))


def ledger_compaction(spark: SparkSession, data_dir: str, keep_from: str = "2024-01-01T00:00:00Z",
                      path: str | None = None) -> DataFrame:
    """Write the ledger with its old events folded into a snapshot per window; return the snapshots.

    The compacted ledger goes to ``path``, a new folder (by default one under
    the checkpoint folder); the ledger itself stays as it is.
    """
    compacted = compact(Tables(spark, data_dir).load_ledger, _utc_micros(spark, keep_from),
                        path or scratch_path(spark, "compacted-ledger"))
    return snapshot_states(compacted.snapshots())


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each valid job's source relation has its timestamp column (schema only)."""
    tables = Tables(spark, data_dir)
    jobs = job_plans(tables.load_jobs)
    names = [r["relation"] for r in jobs.select("relation").distinct().collect()]
    schema_rows = [(n, sorted(tables.relation(n).columns)) for n in names if n is not None]
    available = spark.createDataFrame(
        schema_rows, "relation string, available array<string>")
    joined = jobs.join(available, "relation", "left")
    missing = F.filter(F.array(F.col("timestamp_column")),
                       lambda c: ~F.coalesce(F.array_contains("available", c), F.lit(False)))
    return joined.select("config_path", "relation", missing.alias("missing"),
                         F.coalesce("available", F.array().cast("array<string>")).alias("available"),
                         (F.size(missing) == 0).alias("ok"))


def backfill_admission(spark: SparkSession, data_dir: str,
                       by_month: tuple[str, ...] = ("lake.market.trades_eu",)) -> DataFrame:
    """Whether each configuration may run, or would erase or double rows that are already loaded.

    Targets in ``by_month`` are partitioned by UTC month, all others by day.
    """
    tables = Tables(spark, data_dir)
    names = [r[0] for r in job_plans(tables.load_jobs).select("relation").distinct().collect() if r[0] is not None]
    return admission(tables.load_jobs, tables.load_ledger, tables.load_control,
                     {n: tables.relation(n).columns for n in names}, by_month)


def balanced_read_ranges(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                         dataset: str = "ticks", parts: int = 64) -> DataFrame:
    """The job's windows cut into time ranges that hold about equally many source rows."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    ts = F.col(ctx.job["timestamp_column"])
    rows = tag_job_windows(read_job_source(spark, ctx.job, None, ctx.relations).select(ts.alias("ts")), ctx.job, F.col("ts"))
    return balanced_ranges(ctx.spine, rows, parts)


# Scans and filters --------------------------------------------------------


def time_range_filter(spark: SparkSession, data_dir: str, lo: str = "2024-01-01T00:00:00Z",
                      hi: str = "2024-01-08T00:00:00Z", column: str = "trade_timestamp") -> DataFrame:
    """Ticks rows with ``lo <= trade_timestamp < hi`` (UTC); NULL never matches, repeats kept."""
    ticks = Tables(spark, data_dir).ticks
    return ticks.where(in_range(F.col(column), _utc_micros(spark, lo), _utc_micros(spark, hi)))


def target_table_scan(spark: SparkSession, data_dir: str, lo: str = "2023-01-01T00:00:00Z",
                      hi: str = "2024-01-01T00:00:00Z", column: str = "trade_timestamp") -> DataFrame:
    """Target rows with ``lo <= timestamp < hi`` (UTC), all columns unchanged."""
    target = Tables(spark, data_dir).target_trades
    return target.where(in_range(F.col(column), _utc_micros(spark, lo), _utc_micros(spark, hi)))


def file_window_scan(spark: SparkSession, data_dir: str, lo: str = "2024-01-01T00:00:00Z",
                     hi: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Export lines read as text whose parsed trade time lies in ``[lo, hi)``, with that time."""
    exports = Tables(spark, data_dir).tick_exports
    return _file_scan(exports, _utc_micros(spark, lo), _utc_micros(spark, hi))


def jdbc_window_scan(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                     dataset: str = "ticks") -> DataFrame:
    """Every source row of the job's plan, unchanged, with its window and key.

    The relation is read through the job's template semantics (exact symbol,
    half-open bounds) from the ``ticks`` table that stands for the database.
    """
    ctx = JobContext(spark, data_dir, job_id, dataset)
    raw = read_job_source(spark, ctx.job, None, ctx.relations)
    tagged = tag_job_windows(raw, ctx.job)
    return tagged.withColumn("window_key", window_key()).drop("job_id", "dataset")


# Normalization ------------------------------------------------------------


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines with trade and dispatch time texts turned into UTC timestamps (lenient)."""
    return N.normalize_timestamps(Tables(spark, data_dir).tick_exports)


def normalize_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick prices as ``decimal(18,8)`` and volumes as ``decimal(26,8)``, lenient."""
    return N.normalize_decimals(Tables(spark, data_dir).ticks)


def normalize_trades(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ticks with the full normalization applied, same columns and rows."""
    return N.normalize_trades(Tables(spark, data_dir).ticks, strict=strict)


def normalize_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines normalized to the target types, lenient."""
    return N.normalize_exports(Tables(spark, data_dir).tick_exports)


def normalize_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rejected rows of both sources, written to a quarantine table and read back.

    Without ``quarantine_path`` the table goes to a fresh folder under the
    session's checkpoint root.
    """
    tables = Tables(spark, data_dir)
    rejects = N.normalize_quarantine(tables.ticks, tables.tick_exports)
    path = quarantine_path or scratch_path(spark, "quarantine")
    return N.write_quarantine(rejects, path)


# Buckets ------------------------------------------------------------------


def month_buckets(spark: SparkSession, data_dir: str, start: str = "2023-01-20T00:00:00Z",
                  end: str = "2024-02-10T00:00:00Z") -> DataFrame:
    """Rows and decimal sums per calendar month of trade time, empty months included."""
    lo, hi = _utc_micros(spark, start), _utc_micros(spark, end)
    bounds = spark.range(1).select(
        month_start(F.timestamp_micros(F.lit(lo))).alias("first"),
        F.timestamp_micros(F.lit(hi)).alias("end"))
    months = (bounds.select(F.explode(F.expr(
        "sequence(first, timestamp_micros(unix_micros(end) - 1), INTERVAL 1 MONTH)")).alias("m"), "end")
        .select(F.col("m").alias("month_start"), F.least(next_month("m"), F.col("end")).alias("month_end")))
    first_us = spark.range(1).select(F.unix_micros(month_start(F.timestamp_micros(F.lit(lo))))).first()[0]
    ticks = N.LENIENT.apply(Tables(spark, data_dir).ticks)
    rows = ticks.where(in_range(F.col("trade_timestamp"), first_us, hi))
    agg = rows.groupBy(month_start("trade_timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("price").cast(R.SUM_TYPE)).cast(R.SUM_TYPE).alias("price_sum"),
        F.sum(F.col("volume").cast(R.SUM_TYPE)).cast(R.SUM_TYPE).alias("volume_sum"))
    return (months.join(agg, "month_start", "left").fillna(0, subset=["row_count"])
            .select("month_start", "month_end", "row_count", "price_sum", "volume_sum"))


def month_chunk_buckets(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Rows per n-day chunk of each calendar month, restarting on day 1."""
    ticks = Tables(spark, data_dir).ticks
    ts = F.col("trade_timestamp")
    return (ticks.where(ts.isNotNull())
            .groupBy(chunk_start(ts, n).alias("chunk_start"), chunk_end(ts, n).alias("chunk_end"))
            .agg(F.count(F.lit(1)).alias("row_count")))


# Counts and reconciliation -------------------------------------------------


def source_window_counts(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                         dataset: str = "ticks") -> DataFrame:
    """Normalized source rows per planned window of a job, 0 for empty windows."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    return R.source_window_counts(ctx.spine, ctx.source_rows())


def custom_transform(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                     dataset: str = "ticks",
                     transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Source counts per window after a caller's transform of the normalized rows.

    Without a transform, the rows are counted after lenient normalization and
    dropping rows without a price, a typical cleaning step.
    """
    ctx = JobContext(spark, data_dir, job_id, dataset)
    if transform is None:
        def transform(df: DataFrame) -> DataFrame:
            return df.where(F.col("price").isNotNull())
    return R.source_window_counts(ctx.spine, ctx.source_rows(transform=transform))


def target_window_counts(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                         dataset: str = "ticks") -> DataFrame:
    """Rows of the job's target per planned window, whoever wrote them."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    return R.target_window_counts(ctx.spine, ctx.target(), ctx.job)


def reconcile_counts(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                     dataset: str = "ticks") -> DataFrame:
    """Source and target counts per planned window of a job and whether they match."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    return R.reconcile_counts(ctx.spine, ctx.source_rows(), ctx.target_rows())


def window_decimal_sums(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                        dataset: str = "ticks") -> DataFrame:
    """Price and volume sums per planned window on both sides, a check counts alone miss."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    return R.window_decimal_sums(ctx.spine, ctx.source_rows(), ctx.target_rows())


def window_content_diff(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                        dataset: str = "ticks") -> DataFrame:
    """Row contents per planned window whose number of copies differs between source and target."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    return R.window_content_diff(ctx.source_rows(), ctx.target_rows())


def repeated_source_rows(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                         dataset: str = "ticks") -> DataFrame:
    """Source rows, distinct rows and exact repeats per planned window."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    raw = tag_job_windows(read_job_source(spark, ctx.job, None, ctx.relations), ctx.job)
    columns = ctx.tables.ticks.columns
    return R.repeated_source_rows(ctx.spine, raw, columns)


def symbol_window_counts(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                         dataset: str = "ticks") -> DataFrame:
    """Source and target counts per planned window and exact symbol text."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    return R.symbol_window_counts(ctx.source_rows(), ctx.target_rows())


def _all_jobs_rows(tables: Tables, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Source rows and target rows of every valid job, counted by window (``copies``).

    Rows are counted by day and symbol before they are matched to jobs.
    """
    keep = ["job_id", "dataset", "range_start", "copies"]
    day, split = F.col("day"), split_days(jobs)
    jdbc_jobs = jobs.where((F.col("source_type") == JDBC) & (F.col("relation") == "ticks"))
    file_jobs = jobs.where((F.col("source_type") == FILES) & (F.col("relation") == "tick_exports"))
    ts = F.col("trade_timestamp")
    src_ticks = tag_many_jobs(rows_per_day(tables.ticks, ts, split), jdbc_jobs, day).select(*keep)
    exports = as_text(tables.tick_exports)
    parsed = exports.select("symbol", parse_timestamp_text("trade_timestamp").alias("parsed"))
    src_files = tag_many_jobs(rows_per_day(parsed, F.col("parsed"), split), file_jobs, day).select(*keep)
    target_name = F.concat_ws(".", F.col("target")["catalog"], F.col("target")["database"],
                              F.col("target")["table"])
    main = jobs.where(target_name == MAIN_TARGET)
    dst = tag_many_jobs(rows_per_day(tables.target_trades, ts, split), main, day, with_symbol=False)
    return src_ticks.unionByName(src_files), dst.select(*keep)


def reconcile_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every window of every valid job, from one pass over each table."""
    tables = Tables(spark, data_dir)
    jobs = job_plans(tables.load_jobs)
    src, dst = _all_jobs_rows(tables, jobs)
    out = R.reconcile_counts(_spine(jobs), src, dst)
    return out.drop("window_key")


def empty_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned windows of every valid job holding no source row."""
    tables = Tables(spark, data_dir)
    jobs = job_plans(tables.load_jobs)
    src, _ = _all_jobs_rows(tables, jobs)
    spine = _spine(jobs)
    return (spine.join(src.select(*R.JOB_WINDOW).distinct(), R.JOB_WINDOW, "left_anti")
            .select("job_id", "dataset", "range_start", "range_end"))


def source_retirement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which months of the source can be dropped because the target holds every row and no window is open."""
    tables = Tables(spark, data_dir)
    name = F.concat_ws(".", *[F.col("target")[k] for k in ("catalog", "database", "table")])
    jobs = job_plans(tables.load_jobs).where(name == MAIN_TARGET)
    states = P.planned_states(jobs, tables.load_ledger, tables.load_control)
    still_open = (states.where(~F.coalesce(F.col("status") == L.DONE, F.lit(False)))
                  .groupBy(month_start("range_start").alias("month_start")).agg(F.count(F.lit(1)).alias("open_windows")))
    months = R.months_not_in_target(tables.ticks, tables.target_trades).join(still_open, "month_start", "left")
    open_windows = F.coalesce("open_windows", F.lit(0))
    return months.select("month_start", "source_rows", "missing_rows", "lossy_rows", open_windows.alias("open_windows"),
                         (F.col("missing_rows") + F.col("lossy_rows") + open_windows == 0).alias("retirable"))


# Ledger and control table ---------------------------------------------------


def ledger_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger folded into one current row per window (control-table shape)."""
    return L.ledger_current_state(Tables(spark, data_dir).load_ledger)


def ledger_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger events that break the window state rules, one row per event and rule."""
    tables = Tables(spark, data_dir)
    return L.ledger_integrity_check(tables.load_ledger, tables.load_jobs)


def window_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, failures, outcomes, first claim and final status of every ledger window."""
    return L.window_attempt_history(Tables(spark, data_dir).load_ledger)


def window_load_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microseconds from the last claim to each DONE event of a window."""
    return L.window_load_durations(Tables(spark, data_dir).load_ledger)


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose current state is FAILED in either store, with the latest error and counts."""
    tables = Tables(spark, data_dir)
    return L.failure_report(tables.load_ledger, tables.load_control)


def job_progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid job: windows planned, per state, rows loaded and whether it is complete."""
    tables = Tables(spark, data_dir)
    return P.job_progress_summary(job_plans(tables.load_jobs), tables.load_ledger, tables.load_control)


def control_pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned windows of control-table jobs that a run would claim and load."""
    tables = Tables(spark, data_dir)
    return P.control_pending_windows(job_plans(tables.load_jobs), tables.load_control, tables.load_ledger)


def fingerprint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """DONE windows whose recorded fingerprint differs from the current configuration's."""
    tables = Tables(spark, data_dir)
    return P.fingerprint_drift(job_plans(tables.load_jobs), tables.load_ledger, tables.load_control)


def window_plan_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded windows that overlap a planned window without the same bounds."""
    tables = Tables(spark, data_dir)
    return P.window_plan_overlaps(job_plans(tables.load_jobs), tables.load_ledger, tables.load_control)


def stuck_running_windows(spark: SparkSession, data_dir: str, as_of: str = "2025-03-01T00:00:00Z",
                          max_age_hours: float = 6.0) -> DataFrame:
    """Windows left RUNNING with a claim older than ``as_of - max_age`` in either store."""
    tables = Tables(spark, data_dir)
    cutoff = _utc_micros(spark, as_of) - int(max_age_hours * 3_600_000_000)
    return P.stuck_running_windows(job_plans(tables.load_jobs), tables.load_ledger,
                                   tables.load_control, cutoff)


def pending_windows(ctx: JobContext, skip_running: bool = False) -> DataFrame:
    """Planned windows of a ledger job still to load, with their state (NULL: new)."""
    states = L.window_states(ctx.tables.load_ledger)
    planned = ctx.spine.join(states, L.WINDOW_KEY, "left")
    skip = [L.DONE] + ([L.RUNNING] if skip_running else [])
    return planned.where(F.col("status").isNull() | ~F.col("status").isin(*skip))


def _window_ranges(windows: DataFrame) -> list[tuple[int, int]]:
    """Contiguous ranges covering the given windows (metadata only)."""
    bounds = windows.select(F.unix_micros("range_start").alias("s"),
                            F.unix_micros("range_end").alias("e")).collect()
    return merged_ranges([(r["s"], r["e"]) for r in bounds])


def pending_window_rows(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                        dataset: str = "ticks", skip_running: bool = False) -> DataFrame:
    """Normalized source rows of every planned window that still needs loading.

    The pending windows become a few range predicates that reach the scan.
    """
    ctx = JobContext(spark, data_dir, job_id, dataset)
    ranges = _window_ranges(pending_windows(ctx, skip_running))
    if not ranges:
        rows = R.job_window_rows(spark, ctx.job, ctx.relations).limit(0)
    else:
        rows = R.job_window_rows(spark, ctx.job, ctx.relations, ranges=ranges)
    return rows.select(*TRADE_COLUMNS, "range_start", "range_end")


def backfill_dry_run(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                     dataset: str = "ticks", skip_running: bool = False) -> DataFrame:
    """Windows a run would load, why, and their source rows; nothing is written."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    pending = pending_windows(ctx, skip_running)
    ranges = _window_ranges(pending)
    raw = read_job_source(spark, ctx.job, ranges or None, ctx.relations)
    counts = R.count_by_window(tag_job_windows(raw, ctx.job), "src_row_count")
    out = pending.join(counts, R.JOB_WINDOW, "left").fillna(0, subset=["src_row_count"])
    return out.select("job_id", "dataset", "range_start", "range_end",
                      F.coalesce("status", F.lit("NEW")).alias("pending_reason"), "src_row_count")


def late_rows_after_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per DONE window of ledger jdbc jobs: source rows that arrived after it was read."""
    tables = Tables(spark, data_dir)
    jobs = job_plans(tables.load_jobs).where(
        (F.col("store_type") == "ledger") & (F.col("source_type") == JDBC)
        & (F.col("relation") == "ticks"))
    planned = plan_windows(jobs).select(*L.WINDOW_KEY)
    done = P.done_read_times(tables.load_ledger).join(planned, L.WINDOW_KEY)
    rows = tag_many_jobs(tables.ticks, jobs, F.col("trade_timestamp")).select(
        *L.WINDOW_KEY, "ingested_at")
    late = rows.join(done, L.WINDOW_KEY).where(F.col("ingested_at") > F.col("read_at"))
    return late.groupBy(*L.WINDOW_KEY, "read_at").agg(
        F.count(F.lit(1)).alias("late_row_count"), F.max("ingested_at").alias("last_ingested_at"))


def window_settle_time(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                       dataset: str = "ticks") -> DataFrame:
    """Per window with rows: how long after it closes its rows finish arriving."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    raw = tag_job_windows(read_job_source(spark, ctx.job, None, ctx.relations), ctx.job)
    keys = ["job_id", "dataset", "range_start", "range_end"]
    return Prof.settle_times(raw, keys).select(*keys, "row_count", "settle_p99_us", "settle_max_us")


def approx_window_counts(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                         dataset: str = "ticks", fraction: float | None = None) -> DataFrame:
    """Cheap per-window row estimates for sizing batches.

    By default only the timestamp column is read (column pruning and pushed
    range filters, no normalization); with ``fraction`` a Bernoulli sample of
    rows is counted and scaled up.
    """
    ctx = JobContext(spark, data_dir, job_id, dataset)
    ts = ctx.job["timestamp_column"]
    raw = read_job_source(spark, ctx.job, None, ctx.relations).select(ts)
    if fraction is not None:
        raw = raw.sample(fraction=fraction, seed=17)
    counts = tag_job_windows(raw, ctx.job).groupBy(*R.JOB_WINDOW).agg(
        (F.count(F.lit(1)) / F.lit(fraction or 1.0)).alias("estimated_rows"))
    out = ctx.spine.join(counts, R.JOB_WINDOW, "left").fillna(0.0, subset=["estimated_rows"])
    return out.select("job_id", "dataset", "range_start", "range_end",
                      F.col("estimated_rows").cast("double").alias("estimated_rows"))


def approx_distinct_ticks_per_window(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                                     dataset: str = "ticks", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tick ids per window, with the exact row count."""
    ctx = JobContext(spark, data_dir, job_id, dataset)
    raw = tag_job_windows(read_job_source(spark, ctx.job, None, ctx.relations), ctx.job)
    return raw.groupBy("job_id", "dataset", "range_start", "range_end").agg(
        F.approx_count_distinct("tick_id", rsd).cast("double").alias("distinct_ticks"),
        F.count(F.lit(1)).alias("rows_total"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th-percentile price per symbol and month."""
    return Prof.price_quantiles(Tables(spark, data_dir).ticks)


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, distinct lines, lines that would not normalize, time span."""
    return Prof.export_file_quality(as_text(Tables(spark, data_dir).tick_exports))


def sampled_row_check(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                      dataset: str = "ticks", fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of target rows, each checked for an equal normalized source row.

    The sample is written first, so its rows stay fixed if tasks rerun and
    Spark knows its size.  Only source rows with a sampled ``tick_id`` are
    kept.  Both sides are then reduced to distinct contents (a map-side
    combined aggregation, so a row repeated many times counts once), compared
    null-safely, and the verdicts are joined back to the sampled rows.
    """
    ctx = JobContext(spark, data_dir, job_id, dataset)
    content = [*R.JOB_WINDOW, *TRADE_COLUMNS]
    target = ctx.target_rows().select(*content, "range_end")
    path = scratch_path(spark, "sampled-rows")
    target.where(F.rand(seed) < F.lit(fraction)).write.parquet(path)
    sample = spark.read.schema(target.schema).parquet(path)
    ids = sample.select(F.col("tick_id").alias("__id")).distinct()
    source = (ctx.source_rows().select(*content)
              .join(ids, F.col("tick_id").eqNullSafe(F.col("__id")), "left_semi").distinct())
    asked = sample.select(*content).distinct()

    def same(left: str, right: str) -> list:
        keys = [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in R.JOB_WINDOW]
        return keys + [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in TRADE_COLUMNS]

    found = (asked.alias("a").join(source.alias("c"), same("a", "c"), "left_semi")
             .withColumn("found", F.lit(True)))
    out = sample.alias("s").join(found.alias("f"), same("s", "f"), "left")
    return out.select("s.job_id", "s.dataset", "s.range_start", "s.range_end", "s.tick_id",
                      "s.trade_timestamp", F.coalesce(F.col("f.found"), F.lit(False)).alias("found"))


def late_row_forecast(spark: SparkSession, data_dir: str, chunk_days: int = 7,
                      horizon_days: int = 60) -> DataFrame:
    """Forecast the late rows each recently closed window will still receive.

    The data's own clock is the latest ``ingested_at``.  From windows closed
    more than ``horizon_days`` ago (whose arrivals are complete), the share of
    a window's rows that has arrived ``d`` whole days after it closed gives a
    completion curve.  A recently closed window of age ``d`` that has
    received ``r`` rows is forecast to receive ``r / share(d) - r`` more.
    Ledger windows with the same bounds report when they were last loaded
    and with how many rows.
    """
    tables = Tables(spark, data_dir)
    ticks = tables.ticks.select("trade_timestamp", "ingested_at")
    now_us = ticks.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
    day = 86_400_000_000
    rows = ticks.where(F.col("trade_timestamp").isNotNull()).select(
        chunk_start("trade_timestamp", chunk_days).alias("range_start"),
        chunk_end("trade_timestamp", chunk_days).alias("range_end"), "ingested_at")
    lag_days = F.greatest(F.lit(0), F.floor((F.unix_micros("ingested_at") - F.unix_micros("range_end")) / day))
    closed_long_ago = F.unix_micros("range_end") < F.lit(now_us - horizon_days * day)
    history = (rows.where(closed_long_ago).select(lag_days.alias("lag_day"))
               .groupBy("lag_day").agg(F.count(F.lit(1)).alias("n")))
    ages = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(horizon_days).cast("long")))
    arrived = F.sum(F.when(F.col("lag_day") <= F.col("age_days"), F.col("n")))
    curve = (history.select("*", ages.alias("age_days")).groupBy("age_days")
             .agg((arrived / F.sum("n")).alias("arrived_share")))
    recent = rows.where(~closed_long_ago & (F.unix_micros("range_end") <= F.lit(now_us)))
    received = recent.groupBy("range_start", "range_end").agg(F.count(F.lit(1)).alias("received_rows"))
    age = F.floor((F.lit(now_us) - F.unix_micros("range_end")) / day)
    received = received.withColumn("age_days", age.cast("long"))
    share = received.join(curve, "age_days", "left")
    forecast = F.when(F.col("arrived_share") > 0,
                      F.col("received_rows") / F.col("arrived_share") - F.col("received_rows"))
    loads = L.window_states(tables.load_ledger).where(F.col("status") == L.DONE).groupBy(
        "range_start", "range_end").agg(F.max("done_src_row_count").alias("loaded_rows"))
    return (share.withColumn("forecast_late_rows", F.round(forecast, 1))
            .join(loads, ["range_start", "range_end"], "left")
            .select("range_start", "range_end", "age_days", "received_rows", "arrived_share",
                    "forecast_late_rows", "loaded_rows"))


def conflicting_target_ticks(spark: SparkSession, data_dir: str, job_id: str = "ticks-2023",
                             dataset: str = "ticks") -> DataFrame:
    """Target tick ids in each planned window stored with more than one content.

    A second writer or a bad reload can leave rows that repeat a tick id with
    another price; the window's count may still match the source, so this
    check looks at content per id instead.
    """
    ctx = JobContext(spark, data_dir, job_id, dataset)
    out = R.conflicting_ids(ctx.target_rows(), "tick_id", TRADE_COLUMNS)
    return out.select("job_id", "dataset", "range_start", "range_end", "tick_id", "versions", "rows",
                      "min_price", "max_price")


def out_of_window_rows(spark: SparkSession, data_dir: str, job_id: str = "exports-2024",
                       dataset: str = "exports") -> DataFrame:
    """Lines a raw-text range filter returns for a window but whose parsed time lies elsewhere.

    A source that compares the trade time text with the bounds written
    ``yyyy-MM-ddTHH:mm:ssZ`` (code-point order) returns lines with offsets,
    spaces or junk for the wrong window; those lines must fail the window
    before anything is written.

    The windows follow each other without gaps, so a text's window is found
    in the sorted bounds.  A valid time written like the bounds is never
    astray and is left out before that search.
    """
    ctx = JobContext(spark, data_dir, job_id, dataset)
    as_bound = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    bounds = ctx.spine.orderBy("window_index").select(
        F.date_format("range_start", as_bound).alias("lo"), F.date_format("range_end", as_bound).alias("hi")).collect()
    every_bound = [b["lo"] for b in bounds] + [bounds[-1]["hi"]]
    lines = read_job_source(spark, ctx.job, None, ctx.relations).select(
        "line_id", F.col(ctx.job["timestamp_column"]).alias("raw_trade_timestamp"))
    t = F.col("raw_trade_timestamp")
    p = F.col("parsed_trade_timestamp")
    like_bounds = t.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
    suspects = (lines.withColumn("parsed_trade_timestamp", parse_timestamp_text(t))
                .where(t.isNotNull() & (p.isNull() | ~like_bounds)))
    out = suspects.withColumn("window_index", text_window(t, every_bound)).join(ctx.spine, "window_index")
    return (out.where(p.isNull() | (p < F.col("range_start")) | (p >= F.col("range_end")))
            .select("job_id", "dataset", "range_start", "range_end", "line_id",
                    "raw_trade_timestamp", "parsed_trade_timestamp"))


# Reference SQL (DuckDB) ---------------------------------------------------------
#
# Each statement runs over the loader's tables registered as views under their
# own names and states what the query of the same name returns; timestamps are
# returned as naive UTC values.  The tests compare each report with it.


def _spine_sql(job_id: str, dataset: str) -> str:
    """CTEs ``j`` (the job's settings) and ``spine`` (its windows) in DuckDB SQL."""
    return f"""
j AS (
  SELECT CAST(replace(windowing."start", 'Z', '') AS TIMESTAMP) AS s,
         CAST(replace(windowing."end", 'Z', '') AS TIMESTAMP) AS e,
         CAST(trim(coalesce(windowing.chunk_days, '7')) AS INTEGER) AS n,
         source.symbol AS sym
  FROM load_jobs
  WHERE coalesce(job_id, legacy_job_id) = '{job_id}' AND dataset = '{dataset}'),
months AS (
  SELECT unnest(generate_series(date_trunc('month', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS m,
         e, n, sym
  FROM j),
spine AS (
  SELECT '{job_id}' AS job_id, '{dataset}' AS dataset,
         m + to_days(CAST(k * n AS INTEGER)) AS range_start,
         least(m + to_days(CAST((k + 1) * n AS INTEGER)), m + INTERVAL 1 MONTH, e) AS range_end, sym
  FROM months, range(0, 31) r(k)
  WHERE m + to_days(CAST(k * n AS INTEGER)) < least(m + INTERVAL 1 MONTH, e))"""


TICKS_UTC_SQL = """
  SELECT tick_id, symbol, venue, timezone('UTC', trade_timestamp) AS trade_timestamp,
         timezone('UTC', dispatcher_time) AS dispatcher_time, price, volume, side,
         timezone('UTC', ingested_at) AS ingested_at, conditions, meta, note
"""

TIME_RANGE_FILTER_SQL = TICKS_UTC_SQL + """
  FROM ticks
  WHERE trade_timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND trade_timestamp < TIMESTAMPTZ '2024-01-08 00:00:00+00'
"""

TARGET_TABLE_SCAN_SQL = TICKS_UTC_SQL + """
  FROM target_trades
  WHERE trade_timestamp >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
    AND trade_timestamp < TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

MONTH_CHUNK_BUCKETS_SQL = """
WITH t AS (SELECT timezone('UTC', trade_timestamp) AS ts FROM ticks WHERE trade_timestamp IS NOT NULL),
c AS (SELECT date_trunc('month', ts) AS m,
             date_trunc('month', ts) + to_days(CAST(((day(ts) - 1) // 7) * 7 AS INTEGER)) AS chunk_start
      FROM t)
SELECT chunk_start, least(chunk_start + INTERVAL 7 DAY, m + INTERVAL 1 MONTH) AS chunk_end,
       count(*) AS row_count
FROM c GROUP BY ALL
"""

SOURCE_WINDOW_COUNTS_SQL = f"""
WITH {_spine_sql("ticks-2023", "ticks")},
src AS (SELECT timezone('UTC', trade_timestamp) AS ts, symbol FROM ticks)
SELECT job_id, dataset, range_start, range_end,
       (SELECT count(*) FROM src WHERE ts >= range_start AND ts < range_end
          AND (spine.sym IS NULL OR src.symbol = spine.sym)) AS src_row_count
FROM spine
"""

TARGET_WINDOW_COUNTS_SQL = f"""
WITH {_spine_sql("ticks-2023", "ticks")},
dst AS (SELECT timezone('UTC', trade_timestamp) AS ts FROM target_trades)
SELECT job_id, dataset, range_start, range_end,
       (SELECT count(*) FROM dst WHERE ts >= range_start AND ts < range_end) AS dst_row_count
FROM spine
"""

RECONCILE_COUNTS_SQL = f"""
WITH {_spine_sql("ticks-2023", "ticks")},
src AS (SELECT timezone('UTC', trade_timestamp) AS ts, symbol FROM ticks),
dst AS (SELECT timezone('UTC', trade_timestamp) AS ts FROM target_trades),
counted AS (
  SELECT job_id, dataset, range_start, range_end,
         (SELECT count(*) FROM src WHERE ts >= range_start AND ts < range_end
            AND (spine.sym IS NULL OR src.symbol = spine.sym)) AS src_row_count,
         (SELECT count(*) FROM dst WHERE ts >= range_start AND ts < range_end) AS dst_row_count
  FROM spine)
SELECT job_id, dataset, range_start, range_end,
       strftime(range_start, '%Y-%m-%dT%H:%M:%S') || '+00:00__' || strftime(range_end, '%Y-%m-%dT%H:%M:%S')
         || '+00:00' AS window_key,
       src_row_count, dst_row_count, src_row_count = dst_row_count AS matched
FROM counted
"""

LEDGER_CURRENT_STATE_SQL = """
SELECT job_id, dataset, timezone('UTC', range_start) AS range_start, timezone('UTC', range_end) AS range_end,
       arg_max_null(status, seq) AS status,
       arg_max_null(fingerprint, seq) FILTER (WHERE status = 'RUNNING') AS fingerprint,
       timezone('UTC', arg_max_null(event_at, seq) FILTER (WHERE status = 'RUNNING')) AS started_at,
       CASE WHEN max(seq) FILTER (WHERE status IN ('DONE', 'FAILED'))
                 > max(seq) FILTER (WHERE status = 'RUNNING')
            THEN timezone('UTC', arg_max_null(event_at, seq) FILTER (WHERE status IN ('DONE', 'FAILED')))
       END AS finished_at,
       arg_max_null(src_row_count, seq) FILTER (WHERE status = 'DONE') AS src_row_count,
       arg_max_null(dst_row_count, seq) FILTER (WHERE status = 'DONE') AS dst_row_count,
       arg_max_null(error, seq) FILTER (WHERE status = 'FAILED') AS last_error
FROM load_ledger
GROUP BY job_id, dataset, range_start, range_end
"""

WINDOW_ATTEMPT_HISTORY_SQL = """
SELECT job_id, dataset, timezone('UTC', range_start) AS range_start, timezone('UTC', range_end) AS range_end,
       count(*) FILTER (WHERE status = 'RUNNING') AS attempts,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       count(*) FILTER (WHERE status = 'DONE') AS done_events,
       timezone('UTC', min(event_at) FILTER (WHERE status = 'RUNNING')) AS first_claim_at,
       timezone('UTC', arg_max_null(event_at, seq)) AS last_event_at,
       arg_max_null(status, seq) AS final_status
FROM load_ledger
GROUP BY job_id, dataset, range_start, range_end
"""

WINDOW_LOAD_DURATIONS_SQL = """
SELECT seq, job_id, dataset, timezone('UTC', range_start) AS range_start, timezone('UTC', range_end) AS range_end,
       epoch_us(event_at) - epoch_us(claim_at) AS duration_us
FROM (
  SELECT *, last_value(CASE WHEN status = 'RUNNING' THEN event_at END IGNORE NULLS) OVER (
           PARTITION BY job_id, dataset, range_start, range_end ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS claim_at
  FROM load_ledger)
WHERE status = 'DONE' AND claim_at IS NOT NULL
"""

FAILURE_REPORT_SQL = """
SELECT 'ledger' AS store, job_id, dataset, timezone('UTC', range_start) AS range_start,
       timezone('UTC', range_end) AS range_end,
       arg_max_null(error, seq) FILTER (WHERE status = 'FAILED') AS last_error,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS INTEGER) AS failures,
       arg_max_null(src_row_count, seq) FILTER (WHERE status = 'FAILED') AS src_row_count,
       arg_max_null(dst_row_count, seq) FILTER (WHERE status = 'FAILED') AS dst_row_count
FROM load_ledger
GROUP BY job_id, dataset, range_start, range_end
HAVING arg_max_null(status, seq) = 'FAILED'
UNION ALL
SELECT 'control', job_id, dataset, timezone('UTC', range_start), timezone('UTC', range_end), last_error,
       1, src_row_count, dst_row_count
FROM load_control WHERE status = 'FAILED'
"""

CONFLICTING_TARGET_TICKS_SQL = f"""
WITH {_spine_sql("ticks-2023", "ticks")},
dst AS ({TICKS_UTC_SQL} FROM target_trades),
tagged AS (SELECT spine.job_id, spine.dataset, spine.range_start, spine.range_end, dst.*
           FROM dst JOIN spine ON dst.trade_timestamp >= spine.range_start
                              AND dst.trade_timestamp < spine.range_end)
SELECT job_id, dataset, range_start, range_end, tick_id,
       count(DISTINCT row(symbol, venue, trade_timestamp, dispatcher_time, price, volume, side,
                          ingested_at, conditions, meta, note)) AS versions,
       count(*) AS "rows", min(price) AS min_price, max(price) AS max_price
FROM tagged
GROUP BY job_id, dataset, range_start, range_end, tick_id
HAVING count(DISTINCT row(symbol, venue, trade_timestamp, dispatcher_time, price, volume, side,
                          ingested_at, conditions, meta, note)) > 1
"""

# Decimal normalization in DuckDB: price rounds on the cast; a double volume is
# taken in its shortest decimal text first, NaN becomes NULL.
_DECIMALS_SQL = """TRY_CAST(price AS DECIMAL(18,8)) AS price,
       CASE WHEN isnan(volume) THEN NULL ELSE TRY_CAST(CAST(volume AS VARCHAR) AS DECIMAL(26,8)) END AS volume"""

NORMALIZE_DECIMALS_SQL = f"""
SELECT tick_id, timezone('UTC', trade_timestamp) AS trade_timestamp, {_DECIMALS_SQL}
FROM ticks
"""

MONTH_BUCKETS_SQL = f"""
WITH months AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH)) AS month_start),
b AS (SELECT month_start, least(month_start + INTERVAL 1 MONTH, TIMESTAMP '2024-02-10') AS month_end FROM months),
t AS (SELECT timezone('UTC', trade_timestamp) AS ts, {_DECIMALS_SQL} FROM ticks)
SELECT month_start, month_end, count(t.ts) AS row_count,
       CAST(sum(t.price) AS DECIMAL(38,8)) AS price_sum, CAST(sum(t.volume) AS DECIMAL(38,8)) AS volume_sum
FROM b LEFT JOIN t ON t.ts >= b.month_start AND t.ts < b.month_end
GROUP BY month_start, month_end
"""

WINDOW_DECIMAL_SUMS_SQL = f"""
WITH {_spine_sql("ticks-2023", "ticks")},
src AS (SELECT timezone('UTC', trade_timestamp) AS ts, symbol, {_DECIMALS_SQL} FROM ticks),
dst AS (SELECT timezone('UTC', trade_timestamp) AS ts, price, volume FROM target_trades),
sums AS (
  SELECT job_id, dataset, range_start, range_end,
    (SELECT CAST(sum(price) AS DECIMAL(38,8)) FROM src WHERE ts >= range_start AND ts < range_end
       AND (spine.sym IS NULL OR src.symbol = spine.sym)) AS src_price_sum,
    (SELECT CAST(sum(price) AS DECIMAL(38,8)) FROM dst WHERE ts >= range_start AND ts < range_end) AS dst_price_sum,
    (SELECT CAST(sum(volume) AS DECIMAL(38,8)) FROM src WHERE ts >= range_start AND ts < range_end
       AND (spine.sym IS NULL OR src.symbol = spine.sym)) AS src_volume_sum,
    (SELECT CAST(sum(volume) AS DECIMAL(38,8)) FROM dst WHERE ts >= range_start AND ts < range_end) AS dst_volume_sum
  FROM spine)
SELECT *, (src_price_sum IS NOT DISTINCT FROM dst_price_sum)
          AND (src_volume_sum IS NOT DISTINCT FROM dst_volume_sum) AS sums_matched
FROM sums
"""

SYMBOL_WINDOW_COUNTS_SQL = f"""
WITH {_spine_sql("ticks-2023", "ticks")},
s AS (SELECT spine.job_id, spine.dataset, spine.range_start, spine.range_end, t.symbol, count(*) AS n
      FROM spine JOIN ticks t ON timezone('UTC', t.trade_timestamp) >= spine.range_start
                             AND timezone('UTC', t.trade_timestamp) < spine.range_end
                             AND (spine.sym IS NULL OR t.symbol = spine.sym)
      GROUP BY ALL),
d AS (SELECT spine.job_id, spine.dataset, spine.range_start, spine.range_end, t.symbol, count(*) AS n
      FROM spine JOIN target_trades t ON timezone('UTC', t.trade_timestamp) >= spine.range_start
                                     AND timezone('UTC', t.trade_timestamp) < spine.range_end
      GROUP BY ALL)
SELECT coalesce(s.job_id, d.job_id) AS job_id, coalesce(s.dataset, d.dataset) AS dataset,
       coalesce(s.range_start, d.range_start) AS range_start, coalesce(s.range_end, d.range_end) AS range_end,
       coalesce(s.symbol, d.symbol) AS symbol, coalesce(s.n, 0) AS src_row_count,
       coalesce(d.n, 0) AS dst_row_count, coalesce(s.n, 0) = coalesce(d.n, 0) AS matched
FROM s FULL OUTER JOIN d ON s.range_start = d.range_start AND s.symbol IS NOT DISTINCT FROM d.symbol
"""

REPEATED_SOURCE_ROWS_SQL = f"""
WITH {_spine_sql("ticks-2023", "ticks")},
t AS (SELECT spine.job_id, spine.dataset, spine.range_start, spine.range_end, x.*
      FROM spine LEFT JOIN ticks x ON timezone('UTC', x.trade_timestamp) >= spine.range_start
                                  AND timezone('UTC', x.trade_timestamp) < spine.range_end
                                  AND (spine.sym IS NULL OR x.symbol = spine.sym)),
c AS (SELECT job_id, dataset, range_start, range_end, count(tick_id) AS row_count,
             count(DISTINCT CASE WHEN tick_id IS NOT NULL THEN row(tick_id, symbol, venue, trade_timestamp,
                   dispatcher_time, price, volume, side, ingested_at, conditions, meta, note) END) AS distinct_rows
      FROM t GROUP BY job_id, dataset, range_start, range_end)
SELECT job_id, dataset, range_start, range_end, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows
FROM c
"""

LEDGER_INTEGRITY_CHECK_SQL = """
WITH e AS (
  SELECT *, lag(status) OVER (PARTITION BY job_id, dataset, range_start, range_end ORDER BY seq) AS prev_status,
         lag(event_at) OVER (ORDER BY seq) AS prev_at
  FROM load_ledger),
jobs AS (
  SELECT DISTINCT coalesce(job_id, legacy_job_id) AS job_id, dataset FROM load_jobs
  WHERE coalesce(job_id, legacy_job_id) IS NOT NULL AND dataset IS NOT NULL)
SELECT seq, 'unknown status' AS rule FROM e
WHERE status IS NULL OR status NOT IN ('PENDING', 'RUNNING', 'DONE', 'FAILED')
UNION ALL
SELECT seq, 'outcome without claim' FROM e
WHERE status IN ('DONE', 'FAILED') AND (prev_status IS NULL OR prev_status <> 'RUNNING')
UNION ALL
SELECT seq, 'repeated outcome' FROM e WHERE status = 'DONE' AND prev_status = 'DONE'
UNION ALL
SELECT seq, 'unconfigured job' FROM load_ledger l
WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = l.job_id AND j.dataset = l.dataset)
UNION ALL
SELECT seq, 'clock behind' FROM e WHERE event_at < prev_at
"""

JOB_CONFIG_VALIDATION_SQL = r"""
WITH v AS (
  SELECT config_path, coalesce(job_id, legacy_job_id) AS rid, dataset, windowing."mode" AS mode,
         windowing."start" AS st, windowing."end" AS en, windowing.chunk_days AS cd,
         coalesce(target.write_mode, 'overwrite_partitions') AS wm, source."type" AS stype,
         source.query_template AS tpl
  FROM load_jobs),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(st, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?Z')
         THEN try_cast(replace(replace(st, 'Z', ''), 'T', ' ') AS TIMESTAMP) END AS s_ts,
    CASE WHEN regexp_full_match(en, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?Z')
         THEN try_cast(replace(replace(en, 'Z', ''), 'T', ' ') AS TIMESTAMP) END AS e_ts,
    CASE WHEN cd IS NULL THEN 7
         WHEN regexp_full_match(trim(cd), '[+-]?\d{1,9}') THEN CAST(trim(cd) AS INTEGER) END AS chunk,
    replace(replace(tpl, '{start}', ''), '{end}', '') AS rest
  FROM v),
r AS (
  SELECT *, CASE
    WHEN rid IS NULL THEN 'missing job id'
    WHEN dataset IS NULL THEN 'missing dataset'
    WHEN mode IS DISTINCT FROM 'monthly_chunks' THEN 'unsupported mode'
    WHEN NOT coalesce(ends_with(st, 'Z') AND ends_with(en, 'Z'), false) THEN 'bound not UTC'
    WHEN s_ts IS NULL OR e_ts IS NULL THEN 'invalid bound'
    WHEN chunk IS NULL OR chunk <= 0 THEN 'invalid chunk_days'
    WHEN s_ts >= e_ts THEN 'empty range'
    WHEN wm NOT IN ('append', 'overwrite_partitions') THEN 'unsupported write_mode'
    WHEN stype = 'jdbc' AND (tpl IS NULL OR NOT contains(tpl, '{start}') OR NOT contains(tpl, '{end}')
                             OR contains(rest, '{') OR contains(rest, '}')) THEN 'bad template'
  END AS reason
  FROM p)
SELECT config_path, rid AS resolved_job_id, dataset, reason IS NULL AS valid, reason, chunk AS chunk_days,
       wm AS write_mode
FROM r
"""

def _key_sql(col: str) -> str:
    return (f"strftime({col}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us({col}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(epoch_us({col}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00'")


WINDOW_SPINE_SQL = f"""
WITH valid AS (SELECT config_path, resolved_job_id, dataset, chunk_days FROM ({JOB_CONFIG_VALIDATION_SQL}) WHERE valid),
j AS (SELECT v.resolved_job_id AS job_id, v.dataset, v.chunk_days AS n,
             CAST(replace(replace(l.windowing."start", 'Z', ''), 'T', ' ') AS TIMESTAMP) AS s,
             CAST(replace(replace(l.windowing."end", 'Z', ''), 'T', ' ') AS TIMESTAMP) AS e
      FROM valid v JOIN load_jobs l ON v.config_path = l.config_path),
months AS (SELECT job_id, dataset, n, e,
                  unnest(generate_series(date_trunc('month', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS m
           FROM j),
w AS (SELECT job_id, dataset, m + to_days(CAST(k * n AS INTEGER)) AS range_start,
             least(m + to_days(CAST((k + 1) * n AS INTEGER)), m + INTERVAL 1 MONTH, e) AS range_end
      FROM months, range(0, 31) r(k)
      WHERE m + to_days(CAST(k * n AS INTEGER)) < least(m + INTERVAL 1 MONTH, e))
SELECT job_id, dataset,
       CAST(row_number() OVER (PARTITION BY job_id, dataset ORDER BY range_start) - 1 AS INTEGER) AS window_index,
       range_start, range_end, {_key_sql("range_start")} || '__' || {_key_sql("range_end")} AS window_key
FROM w
"""

STUCK_RUNNING_WINDOWS_SQL = f"""
WITH spine AS (SELECT job_id, dataset, range_start, range_end FROM ({WINDOW_SPINE_SQL})),
led AS (
  SELECT 'ledger' AS store, job_id, dataset, timezone('UTC', range_start) AS range_start,
         timezone('UTC', range_end) AS range_end, arg_max_null(status, seq) AS status,
         timezone('UTC', arg_max_null(event_at, seq) FILTER (WHERE status = 'RUNNING')) AS running_since
  FROM load_ledger GROUP BY job_id, dataset, range_start, range_end),
ctl AS (
  SELECT DISTINCT 'control' AS store, job_id, dataset, timezone('UTC', range_start) AS range_start,
         timezone('UTC', range_end) AS range_end, status, timezone('UTC', started_at) AS running_since
  FROM load_control),
st AS (SELECT * FROM led UNION ALL SELECT * FROM ctl)
SELECT store, job_id, dataset, range_start, range_end, running_since,
       EXISTS (SELECT 1 FROM spine p WHERE p.job_id = st.job_id AND p.dataset = st.dataset
                 AND p.range_start = st.range_start AND p.range_end = st.range_end) AS in_plan
FROM st
WHERE status = 'RUNNING' AND running_since < TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 6 HOUR
"""

JOB_PROGRESS_SUMMARY_SQL = f"""
WITH spine AS (SELECT * FROM ({WINDOW_SPINE_SQL})),
jt AS (SELECT DISTINCT coalesce(job_id, legacy_job_id) AS job_id, dataset, state_store."type" AS store
       FROM load_jobs),
led AS (
  SELECT job_id, dataset, timezone('UTC', range_start) AS range_start, timezone('UTC', range_end) AS range_end,
         arg_max_null(status, seq) AS status,
         arg_max_null(src_row_count, seq) FILTER (WHERE status = 'DONE') AS done_src
  FROM load_ledger GROUP BY job_id, dataset, range_start, range_end),
ctl AS (
  SELECT DISTINCT job_id, dataset, timezone('UTC', range_start) AS range_start,
         timezone('UTC', range_end) AS range_end, status,
         CASE WHEN status = 'DONE' THEN src_row_count END AS done_src
  FROM load_control),
planned AS (
  SELECT sp.job_id, sp.dataset,
         CASE WHEN jt.store = 'ledger' THEN l.status ELSE c.status END AS status,
         CASE WHEN jt.store = 'ledger' THEN l.done_src ELSE c.done_src END AS done_src
  FROM spine sp
  JOIN jt ON jt.job_id = sp.job_id AND jt.dataset = sp.dataset
  LEFT JOIN led l ON jt.store = 'ledger' AND l.job_id = sp.job_id AND l.dataset = sp.dataset
                 AND l.range_start = sp.range_start AND l.range_end = sp.range_end
  LEFT JOIN ctl c ON jt.store = 'postgres' AND c.job_id = sp.job_id AND c.dataset = sp.dataset
                 AND c.range_start = sp.range_start AND c.range_end = sp.range_end)
SELECT job_id, dataset, count(*) AS windows,
       count(*) FILTER (WHERE status = 'DONE') AS done,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       count(*) FILTER (WHERE status = 'PENDING') AS pending,
       count(*) FILTER (WHERE status IS NULL) AS new,
       CAST(coalesce(sum(done_src) FILTER (WHERE status = 'DONE'), 0) AS BIGINT) AS rows_loaded,
       count(*) FILTER (WHERE status = 'DONE') = count(*) AS complete
FROM planned GROUP BY job_id, dataset
"""

REFERENCE_SQL: dict[str, str] = {
    "job_progress_summary": JOB_PROGRESS_SUMMARY_SQL,
    "stuck_running_windows": STUCK_RUNNING_WINDOWS_SQL,
    "window_spine": WINDOW_SPINE_SQL,
    "job_config_validation": JOB_CONFIG_VALIDATION_SQL,
    "ledger_integrity_check": LEDGER_INTEGRITY_CHECK_SQL,
    "window_decimal_sums": WINDOW_DECIMAL_SUMS_SQL,
    "symbol_window_counts": SYMBOL_WINDOW_COUNTS_SQL,
    "repeated_source_rows": REPEATED_SOURCE_ROWS_SQL,
    "normalize_decimals": NORMALIZE_DECIMALS_SQL,
    "month_buckets": MONTH_BUCKETS_SQL,
    "conflicting_target_ticks": CONFLICTING_TARGET_TICKS_SQL,
    "time_range_filter": TIME_RANGE_FILTER_SQL,
    "target_table_scan": TARGET_TABLE_SCAN_SQL,
    "month_chunk_buckets": MONTH_CHUNK_BUCKETS_SQL,
    "source_window_counts": SOURCE_WINDOW_COUNTS_SQL,
    "target_window_counts": TARGET_WINDOW_COUNTS_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "ledger_current_state": LEDGER_CURRENT_STATE_SQL,
    "window_attempt_history": WINDOW_ATTEMPT_HISTORY_SQL,
    "window_load_durations": WINDOW_LOAD_DURATIONS_SQL,
    "failure_report": FAILURE_REPORT_SQL,
}
