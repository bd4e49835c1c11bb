"""Reloading finished windows when late rows arrive.

Ticks are watched as a stream.  Every micro-batch is first kept by day in a
"received" table, where a replay replaces it.  Rows of
the batch that fall in a DONE window of the job and arrived after the
window's last read (``read_at``, the claim before its last DONE event)
trigger a reload of those windows: their rows received so far are
normalized strictly, replace the windows' target days, and new RUNNING and
DONE (or FAILED) events are appended.  The reload's claim is dated at the
batch's latest ``ingested_at``, up to which it has read.  Whatever a later batch
brings for a window that was reloaded before is late too, even with that same
arrival time.  All the windows a batch touches are reloaded together, as one
backfill batch.

A reload reads and writes whole windows, however few rows are late.  Many small
micro-batches therefore load a window many times over: read a backlog in few
large ones (``maxFilesPerTrigger``).

The windows to reload are written down before they are claimed.  A window
whose reload was cut off (RUNNING) or ended FAILED is therefore reloaded with
the next batch, or with the same one when it is replayed after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chunkwise.functions.buckets import DAY_MICROS
from chunkwise.operators.backfill import NEVER_STOP, Backfill, BackfillOptions, LedgerProgress
from chunkwise.operators.ledger import LedgerStore, window_states
from chunkwise.operators.progress import done_read_times
from chunkwise.operators.sinks import DayPartitionedTable
from chunkwise.operators.windows import tag_job_windows
from chunkwise.plans.config import job_config
from chunkwise.streaming.common import read_batches, write_batch
from chunkwise.tables import DONE, WINDOW_KEY

ASKED_SCHEMA = T.StructType([T.StructField("s", T.LongType())])


def late_windows(batch: DataFrame, job: dict, ledger: DataFrame, reloaded: DataFrame) -> list[int]:
    """Starts (epoch µs) of DONE windows receiving rows after their last read.

    ``reloaded`` holds the starts (``s``) of windows that earlier batches reloaded.
    """
    mine = (F.col("job_id") == job["job_id"]) & (F.col("dataset") == job["dataset"])
    done = done_read_times(ledger.where(mine))
    latest = tag_job_windows(batch, job).groupBy(*WINDOW_KEY).agg(F.max("ingested_at").alias("latest"))
    touched = latest.join(done, WINDOW_KEY).select(
        F.unix_micros("range_start").alias("s"), (F.col("latest") > F.col("read_at")).alias("late"))
    again = reloaded.select("s").distinct().withColumn("again", F.lit(True))
    return [r["s"] for r in touched.join(again, "s", "left").where("late OR again").collect()]


def unfinished_reloads(asked: DataFrame, job: dict, ledger: DataFrame) -> list[int]:
    """Starts (epoch µs) of windows asked to be reloaded (``s``) whose state is not DONE."""
    mine = (F.col("job_id") == job["job_id"]) & (F.col("dataset") == job["dataset"])
    open_windows = window_states(ledger.where(mine)).where(F.col("status") != DONE)
    starts = open_windows.select(F.unix_micros("range_start").alias("s"))
    return [r["s"] for r in asked.select("s").join(starts, "s").distinct().collect()]


def start_late_reload(spark: SparkSession, ticks: DataFrame, load_jobs: DataFrame, job_id: str,
                      dataset: str, target: DayPartitionedTable, ledger: LedgerStore,
                      received_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the watcher; it reloads DONE windows of one ledger job as late rows arrive.

    ``received_root`` keeps the rows received so far and the reloads asked for.
    """
    job = job_config(load_jobs, job_id, dataset)
    received = DayPartitionedTable(spark, f"{received_root}/rows", ticks.schema, job["timestamp_column"])
    asked_root = f"{received_root}/reloads"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        received.write_batch(batch, "received", batch_id)
        asked = read_batches(spark, asked_root, ASKED_SCHEMA)
        starts = {*late_windows(batch, job, ledger.read(), asked), *unfinished_reloads(asked, job, ledger.read())}
        if not starts:
            return
        write_batch(spark.createDataFrame([(s,) for s in starts], ASKED_SCHEMA), asked_root, batch_id)
        clock = batch.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        options = BackfillOptions(windows=frozenset(starts), reload_done=True, stop=NEVER_STOP)
        rows = received.read([(s, s + job["chunk_days"] * DAY_MICROS) for s in starts])
        Backfill(spark, load_jobs, job_id, dataset, {job["relation"]: rows}, target,
                 LedgerProgress(ledger, clock_us=clock), options).run()

    writer = ticks.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
