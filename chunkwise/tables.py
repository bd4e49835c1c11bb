"""Schemas of the tables the loader reads and writes, and typed readers.

Tables are read with an explicit schema wherever the library owns the layout
(targets, ledgers, control snapshots), because a folder with no data files has
no schema Spark could infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chunkwise.session import data_path, pin_utc

META = T.StructType([
    T.StructField("order_ref", T.StringType()),
    T.StructField("maker", T.BooleanType()),
    T.StructField("fee", T.DoubleType()),
])

# Target types of the two decimal columns.
PRICE_TYPE = T.DecimalType(18, 8)
VOLUME_TYPE = T.DecimalType(26, 8)

# Rows as stored in the target table.
TRADE_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("trade_timestamp", T.TimestampType()),
    T.StructField("dispatcher_time", T.TimestampType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("volume", VOLUME_TYPE),
    T.StructField("side", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
    T.StructField("meta", META),
    T.StructField("note", T.StringType()),
])
TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]

# Lines of the text exports; every field is text except the storage ids.
EXPORT_TEXT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("trade_timestamp", T.StringType()),
    T.StructField("dispatcher_time", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("trade_ref", T.StringType()),
])

# Normalized export lines as stored in the exports target.
EXPORT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("trade_timestamp", T.TimestampType()),
    T.StructField("dispatcher_time", T.TimestampType()),
    T.StructField("price", PRICE_TYPE),
    T.StructField("volume", VOLUME_TYPE),
    T.StructField("side", T.StringType()),
    T.StructField("trade_ref", T.StringType()),
])

# Append-only progress events.
LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("src_row_count", T.LongType()),
    T.StructField("dst_row_count", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("event_at", T.TimestampType()),
])

# One mutable row per window, as kept by control-table jobs.
CONTROL_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("src_row_count", T.LongType()),
    T.StructField("dst_row_count", T.LongType()),
    T.StructField("last_error", T.StringType()),
])
CONTROL_COLUMNS = [f.name for f in CONTROL_SCHEMA.fields]

WINDOW_KEY = ["job_id", "dataset", "range_start", "range_end"]

# Window states.
PENDING, RUNNING, DONE, FAILED = "PENDING", "RUNNING", "DONE", "FAILED"
STATES = (PENDING, RUNNING, DONE, FAILED)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named Parquet tables of a data folder."""
    pin_utc(spark)
    return spark.read.parquet(data_path(data_dir, name))


class Tables:
    """The loader's input tables inside one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = pin_utc(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def relation(self, name: str) -> DataFrame:
        """A source relation by the name a job configuration gives it."""
        return read_table(self.spark, self.data_dir, name)
