"""Stateful streaming: running window counts, ledger state and continuous reconciliation.

Each job is a streaming aggregation whose state lives in the query's
checkpoint, so a restart resumes from it without losing or double-counting
an event.  Results leave in ``update`` mode through idempotent per-batch
folders (``chunkwise.streaming.common``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chunkwise.functions.buckets import chunk_end, chunk_start
from chunkwise.operators.ledger import ledger_fold, finish_current_state
from chunkwise.operators.windows import tag_job_windows
from chunkwise.streaming.common import latest_per_key, read_batches, write_batch
from chunkwise.tables import WINDOW_KEY


def _start_updates(agg: DataFrame, out_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_root, batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Running per-window counts with a watermark ------------------------------------

COUNT_SCHEMA = T.StructType([
    T.StructField("chunk_start", T.TimestampType()),
    T.StructField("chunk_end", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
])


def start_window_counts(ticks: DataFrame, out_root: str, checkpoint: str, n: int = 7,
                        delay: str = "14 days", available_now: bool = True) -> StreamingQuery:
    """Running row counts per n-day month chunk of trade time.

    The watermark trails the latest chunk start seen by ``delay``; a row whose
    chunk starts before the watermark arrives too late and is dropped, and
    the state of chunks behind the watermark is released.
    """
    ts = F.col("trade_timestamp")
    rows = ticks.where(ts.isNotNull()).select(chunk_start(ts, n).alias("chunk_start"),
                                              chunk_end(ts, n).alias("chunk_end"))
    agg = (rows.withWatermark("chunk_start", delay)
           .groupBy("chunk_start", "chunk_end").agg(F.count(F.lit(1)).alias("row_count")))
    return _start_updates(agg, out_root, checkpoint, available_now)


def window_counts(spark: SparkSession, out_root: str) -> DataFrame:
    updates = read_batches(spark, out_root, COUNT_SCHEMA)
    return latest_per_key(updates, ["chunk_start", "chunk_end"])


# Ledger state from a stream of events ----------------------------------------

def _fold_schema() -> T.StructType:
    return T.StructType([
        T.StructField("job_id", T.StringType()), T.StructField("dataset", T.StringType()),
        T.StructField("range_start", T.TimestampType()), T.StructField("range_end", T.TimestampType()),
        T.StructField("status", T.StringType()), T.StructField("fingerprint", T.StringType()),
        T.StructField("started_at", T.TimestampType()), T.StructField("__run_seq", T.LongType()),
        T.StructField("__out_at", T.TimestampType()), T.StructField("__out_seq", T.LongType()),
        T.StructField("src_row_count", T.LongType()), T.StructField("dst_row_count", T.LongType()),
        T.StructField("last_error", T.StringType()),
    ])


def start_ledger_state(events: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Fold ledger events arriving in any order into per-window state.

    Every value is chosen by ``seq`` (``max_by``), so an event of lower seq
    arriving later never overrides one of higher seq.
    """
    agg = events.groupBy(*WINDOW_KEY).agg(*ledger_fold())
    return _start_updates(agg, out_root, checkpoint, available_now)


def ledger_state(spark: SparkSession, out_root: str) -> DataFrame:
    folded = latest_per_key(read_batches(spark, out_root, _fold_schema()), WINDOW_KEY)
    return finish_current_state(folded)


# Continuous reconciliation -----------------------------------------------------

RECON_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("src_row_count", T.LongType()), T.StructField("dst_row_count", T.LongType()),
])


def start_reconcile(source: DataFrame, target: DataFrame, job: dict, out_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Per-window source and target counts of one job over two arriving streams."""
    keys = ["job_id", "dataset", "range_start"]
    src = tag_job_windows(source, job).select(*keys, F.lit(1).alias("s"), F.lit(0).alias("d"))
    dst = tag_job_windows(target, job).select(*keys, F.lit(0).alias("s"), F.lit(1).alias("d"))
    agg = src.unionByName(dst).groupBy(*keys).agg(
        F.sum("s").cast("long").alias("src_row_count"), F.sum("d").cast("long").alias("dst_row_count"))
    return _start_updates(agg, out_root, checkpoint, available_now)


def reconciled(spark: SparkSession, out_root: str, spine: DataFrame) -> DataFrame:
    """The plan with the latest streamed counts; windows without rows show 0."""
    keys = ["job_id", "dataset", "range_start"]
    counts = latest_per_key(read_batches(spark, out_root, RECON_SCHEMA), keys)
    out = spine.join(counts, keys, "left").fillna(0, subset=["src_row_count", "dst_row_count"])
    return out.select("job_id", "dataset", "range_start", "range_end", "window_key", "src_row_count",
                      "dst_row_count", (F.col("src_row_count") == F.col("dst_row_count")).alias("matched"))
