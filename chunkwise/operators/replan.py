"""Loading under a changed plan, and loading finished windows again where they went wrong."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.operators import reconcile as R
from chunkwise.operators.backfill import NEVER_STOP, Backfill, BackfillOptions, LedgerProgress, job_target
from chunkwise.operators.ledger import LedgerStore
from chunkwise.operators.sinks import TargetCatalog
from chunkwise.operators.windows import merged_ranges, without
from chunkwise.plans.config import job_config
from chunkwise.session import scratch_path
from chunkwise.sources.relation import Relation
from chunkwise.tables import DONE, WINDOW_KEY


def load_changed_plan(spark: SparkSession, load_jobs: DataFrame, job_id: str, dataset: str,
                      relations: Mapping[str, Relation] | None, targets: TargetCatalog,
                      ledger: LedgerStore) -> DataFrame:
    """Load the times of a job's plan that no finished window covers, whatever that window's bounds.

    For use after ``chunk_days`` or the bounds of a job changed.  Source rows
    replace the target's rows at exactly those times; all other times keep
    theirs, even on the same day.  Each planned window then becomes DONE with
    its own bounds, so a second run writes nothing.  Values that do not fit
    become null.

    Returns one row per planned window: ``src_row_count`` (its source rows),
    ``loaded_rows`` (those written now) and ``dst_row_count`` (its target rows).
    """
    job = job_config(load_jobs, job_id, dataset)
    target = job_target(job, targets)
    run = Backfill(spark, load_jobs, job_id, dataset, relations, target, LedgerProgress(ledger),
                   BackfillOptions(strict=False, validate_counts=False, stop=NEVER_STOP))
    finished = [bounds for bounds, status in run.progress.states(job).items() if status == DONE]
    pending = [w for w in run.plan() if w.status != DONE]
    for w in pending:
        w.parts = without([(w.start_us, w.end_us)], finished)
    run.run(pending)
    loaded = spark.createDataFrame([(w.start_us, w.loaded) for w in pending], "start_us long, loaded long")
    counts = R.reconcile_counts(run.spine_df, R.job_window_rows(spark, job, relations), R.target_window_rows(target.read(), job))
    return counts.join(loaded, F.unix_micros("range_start") == F.col("start_us"), "left").select(
        *WINDOW_KEY, "src_row_count", F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded_rows"), "dst_row_count")


def differing_windows(src_rows: DataFrame, dst_rows: DataFrame) -> DataFrame:
    """Windows whose rows differ between the sides, with the copies missing from the target and those beyond the source."""
    ahead = F.col("src_copies") - F.col("dst_copies")
    return R.window_content_diff(src_rows, dst_rows).groupBy(*WINDOW_KEY).agg(
        F.sum(F.greatest(ahead, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-ahead, F.lit(0))).alias("extra_rows"))


def repair_finished_windows(spark: SparkSession, load_jobs: DataFrame, job_id: str, dataset: str,
                            relations: Mapping[str, Relation] | None, targets: TargetCatalog,
                            ledger: LedgerStore) -> DataFrame:
    """Load finished windows again whose target rows no longer equal the source.

    Rows are compared by content and number of copies, so a lost row beside a
    doubled one is found although the counts agree.  Only windows that differ
    are claimed and written; a failure stops no other window.

    Returns one row per such window: the rows that were missing and those too
    many, and the status and counts of the new load.
    """
    job = job_config(load_jobs, job_id, dataset)
    target = job_target(job, targets)
    run = Backfill(spark, load_jobs, job_id, dataset, relations, target, LedgerProgress(ledger),
                   BackfillOptions(stop=NEVER_STOP))
    done = [w for w in run.plan() if w.status == DONE]
    ranges = merged_ranges([(w.start_us, w.end_us) for w in done])
    if ranges:
        src = R.job_window_rows(spark, job, relations, ranges=ranges)
        dst = R.target_window_rows(target.read(ranges), job)
    else:
        src = R.job_window_rows(spark, job, relations).limit(0)
        dst = R.target_window_rows(target.read([]), job)
    path = scratch_path(spark, "differing-windows")  # what was wrong is known only before the repair
    differing_windows(src, dst).write.parquet(path)
    wrong = spark.read.parquet(path)
    starts = {r[0] for r in wrong.select(F.unix_micros("range_start")).collect()}
    report = run.run([w for w in done if w.start_us in starts])
    return wrong.join(report, WINDOW_KEY).select(
        *WINDOW_KEY, "missing_rows", "extra_rows", "status", "src_row_count", "dst_row_count")
