"""Streaming ingestion of arriving ticks and of landing export files.

Ticks arrive as a stream in arrival order; each row is normalized (lenient)
and written by UTC day to the target.  A micro-batch replayed after a stop
replaces its own rows, so each row lands exactly once, and backfills can
append to the same table or overwrite its days.

Export files land in a folder and are read as a stream with the fixed
all-text schema; the file source records processed files in its checkpoint,
so a restart reads none twice.  Each micro-batch splits its lines into target
rows (a usable trade time) and a quarantine (none), both written so that a
replayed batch replaces rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chunkwise.functions.buckets import chunk_end, chunk_start, utc_day
from chunkwise.functions.timetext import parse_timestamp_text
from chunkwise.operators.normalize import LENIENT
from chunkwise.operators.sinks import DayPartitionedTable
from chunkwise.sources.files import CSV_READ_OPTIONS, restore_empty_text
from chunkwise.streaming.common import read_batches, write_batch
from chunkwise.tables import EXPORT_TEXT_SCHEMA


def start_tick_ingest(ticks: DataFrame, target: DayPartitionedTable, checkpoint: str,
                      available_now: bool = True, name: str = "ticks") -> StreamingQuery:
    """Normalize a stream of ticks and add it to a day-partitioned target, exactly once.

    ``name`` tells this stream's rows from those of other streams into the target.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        target.write_batch(LENIENT.apply(batch), name, batch_id)

    writer = ticks.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def chunk_counts(target: DayPartitionedTable, n: int = 7) -> DataFrame:
    """Target rows per n-day month chunk of the timestamp column."""
    ts = F.col(target.ts_col)
    return (target.read().where(ts.isNotNull())
            .groupBy(chunk_start(ts, n).alias("chunk_start"), chunk_end(ts, n).alias("chunk_end"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def read_export_stream(spark: SparkSession, landing: str, fmt: str = "csv",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing export files as a stream with the fixed all-text schema."""
    reader = spark.readStream.schema(EXPORT_TEXT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        return restore_empty_text(reader.options(**CSV_READ_OPTIONS).csv(landing))
    return reader.format(fmt).load(landing)


def start_export_ingest(lines: DataFrame, target: DayPartitionedTable, quarantine_root: str,
                        checkpoint: str, available_now: bool = True, name: str = "exports") -> StreamingQuery:
    """Normalize landing export lines; target rows by day, unusable lines to a quarantine."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("__t", parse_timestamp_text("trade_timestamp")).persist()
        try:
            good = parsed.where(F.col("__t").isNotNull()).drop("__t")
            target.write_batch(LENIENT.apply(good), name, batch_id)
            write_batch(parsed.where(F.col("__t").isNull()).drop("__t"), quarantine_root, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def export_day_counts(spark: SparkSession, target: DayPartitionedTable, quarantine_root: str) -> DataFrame:
    """Target rows per UTC day, plus one row with a NULL day for quarantined lines."""
    days = (target.read().groupBy(utc_day(F.col(target.ts_col)).alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count")))
    quarantined = read_batches(spark, quarantine_root, EXPORT_TEXT_SCHEMA).agg(
        F.count(F.lit(1)).alias("row_count")).select(F.lit(None).cast("date").alias("day"), "row_count")
    return days.unionByName(quarantined.where(F.col("row_count") > 0))
