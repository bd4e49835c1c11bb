"""Shared pieces of the streaming jobs.

Exactly-once output without a transactional sink: each micro-batch writes
into its own folder ``batch=<id>`` with overwrite, so a batch replayed after
a restart replaces its own output instead of adding to it.  Aggregations
emit updated rows in ``update`` mode; readers take, per key, the row of the
highest batch id, which is the current value because the streaming state
holds the full aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chunkwise.session import exists, list_children


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows idempotently under ``root``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` (empty when none), with ``batch`` as a column."""
    if not exists(spark, root) or not any(n.startswith("batch=") for n in list_children(spark, root)):
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())]))
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    return spark.read.schema(full).option("basePath", root).parquet(root)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode output: per key, the row of the highest batch."""
    values = [c for c in updates.columns if c not in keys and c != "batch"]
    aggs = [F.max_by(c, "batch").alias(c) for c in values]
    return updates.groupBy(*keys).agg(*aggs)


def run_to_end(query_builder: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait until it has read everything."""
    query = query_builder()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
