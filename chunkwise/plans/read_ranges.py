"""Cutting windows into time ranges of bounded row counts, so that parallel reads take equally long.

Rows are counted by hour in one pass over the timestamps.  Only hours that
hold more rows than a range may are counted again in finer steps, down to
single microseconds; there are never more of them than ranges asked for.  Each
window's counts are then packed into ranges from its start to its end.  Rows
with equal timestamps always stay in one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.operators.windows import in_ranges, merged_ranges
from chunkwise.session import scratch_path
from chunkwise.tables import WINDOW_KEY

#: Widths in microseconds in which rows are counted: an hour, then ever finer.
STEPS = (3_600_000_000, 3_600_000, 3_600, 1)
_RANGES = "array<struct<start: long, rows: long>>"


def _counted(times: DataFrame, width: int, name: str) -> DataFrame:
    """Rows per window and step of ``width`` microseconds, written so that they are counted once."""
    spark = times.sparkSession
    path = scratch_path(spark, name)
    start = (F.floor(F.col("at") / width) * width).cast("long")
    counts = times.groupBy(*WINDOW_KEY, start.alias("start")).agg(F.count(F.lit(1)).alias("rows"))
    counts.write.parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def time_counts(times: DataFrame, most: int | None = None, parts: int = 64) -> tuple[DataFrame, int]:
    """Rows per window and time step, and the rows a range should hold at most.

    ``times`` holds a window and a timestamp ``ts`` per row.  That most is
    the total over ``parts``, rounded up, unless given.  A step holds no more
    rows than that, or those of one microsecond.
    """
    times = times.select(*WINDOW_KEY, "ts", F.unix_micros("ts").alias("at"))
    counts = _counted(times, STEPS[0], "time-counts")
    if most is None:
        most = max(1, -(-(counts.agg(F.sum("rows")).first()[0] or 0) // parts))
    full = counts
    for width, finer in zip(STEPS, STEPS[1:]):
        crowded = sorted(r[0] for r in full.where(F.col("rows") > most).select("start").distinct().collect())
        if not crowded:
            break
        ranges = merged_ranges([(s, s + width) for s in crowded])
        full = _counted(times.where(in_ranges(F.col("ts"), ranges)), finer, "time-counts")
        counts = counts.where(~F.col("start").isin(crowded)).unionByName(full)
    return counts, most


def balanced_ranges(spine: DataFrame, times: DataFrame, parts: int = 64) -> DataFrame:
    """Read ranges of every window of ``spine``: ``read_start``, ``read_end`` and ``row_count``.

    A range holds at most a ``parts``-th of all rows, unless all its rows
    have one timestamp, and two neighbours of one window hold more than that
    together.  A window without rows has one range.
    """
    counts, most = time_counts(times, parts=parts)
    steps = counts.groupBy(*WINDOW_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "rows"))).alias("steps"))

    def pack(s, step):
        is_full = (s["rows"] > 0) & (s["rows"] + step["rows"] > most)
        closed = F.concat(s["ranges"], F.array(F.struct(s["start"].alias("start"), s["rows"].alias("rows"))))
        return F.struct(F.when(is_full, closed).otherwise(s["ranges"]).alias("ranges"),
                        F.when(is_full, step["start"]).otherwise(s["start"]).alias("start"),
                        F.when(is_full, step["rows"]).otherwise(s["rows"] + step["rows"]).alias("rows"))

    begin = F.struct(F.array().cast(_RANGES).alias("ranges"), F.unix_micros("range_start").alias("start"),
                     F.lit(0).cast("long").alias("rows"))
    ranges = F.aggregate(
        F.coalesce("steps", F.array().cast(_RANGES)), begin, pack,
        lambda s: F.concat(s["ranges"], F.array(F.struct(s["start"].alias("start"), s["rows"].alias("rows")))))
    found = spine.join(steps, WINDOW_KEY, "left").select(*WINDOW_KEY, ranges.alias("ranges"))
    following = F.get("ranges", F.col("place") + 1)["start"]
    return (found.select("*", F.posexplode("ranges").alias("place", "range"))
            .select(*WINDOW_KEY, F.timestamp_micros("range.start").alias("read_start"),
                    F.coalesce(F.timestamp_micros(following), F.col("range_end")).alias("read_end"),
                    F.col("range.rows").alias("row_count")))
