"""The window plan of a job, as a table (the "spine").

From the first instant of ``start``'s UTC month, each month ``[m, next)``,
cut at ``end``, is split into chunks of ``chunk_days`` days from ``m``; a
month's last chunk ends at the month's end or at ``end``.  Windows are
half-open, ordered, gap-free and never cross a month.  Note that ``start`` is
floored to its month, so window keys stay stable between runs.

The plan is built per job with array expressions and ``posexplode``, so no
shuffle is needed and the index comes from the array position.  A plan has
at most 31 windows per month of its range, which bounds its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.buckets import DAY_MICROS, window_key

_WINDOWS = f"""
flatten(transform(
  sequence(0, __n_months - 1),
  i -> transform(
    sequence(0, cast(ceil(
      (unix_micros(least(timestampadd(MONTH, i + 1, __plan_start), end_ts))
       - unix_micros(timestampadd(MONTH, i, __plan_start)))
      / (__days * {DAY_MICROS}D)) as int) - 1),
    k -> named_struct(
      'range_start', timestamp_micros(unix_micros(timestampadd(MONTH, i, __plan_start))
                                      + cast(k as bigint) * __days * {DAY_MICROS}L),
      'range_end', least(
        timestamp_micros(unix_micros(timestampadd(MONTH, i, __plan_start))
                         + cast(k + 1 as bigint) * __days * {DAY_MICROS}L),
        least(timestampadd(MONTH, i + 1, __plan_start), end_ts))))))
"""


def with_plan_bounds(jobs: DataFrame) -> DataFrame:
    """Add ``plan_start`` (``start`` floored to its month) and ``plan_end``."""
    return jobs.withColumns({
        "plan_start": F.date_trunc("MONTH", "start_ts"),
        "plan_end": F.col("end_ts"),
    })


def plan_windows(jobs: DataFrame) -> DataFrame:
    """Explode validated jobs (``job_id``, ``dataset``, ``start_ts``, ``end_ts``,
    ``chunk_days``) into one row per window, keeping the job's other columns.

    Adds ``window_index`` (from 0), ``range_start``, ``range_end`` and
    ``window_key``.
    """
    last = F.timestamp_micros(F.unix_micros("end_ts") - 1)
    staged = with_plan_bounds(jobs).withColumns({
        "__days": F.least(F.col("chunk_days"), F.lit(31)),  # a chunk never crosses a month
        "__plan_start": F.col("plan_start"),
        "__n_months": (F.year(last) * 12 + F.month(last))
        - (F.year("plan_start") * 12 + F.month("plan_start")) + 1,
    })
    exploded = staged.select("*", F.posexplode(F.expr(_WINDOWS)).alias("window_index", "w"))
    return (exploded
            .withColumns({
                "window_index": F.col("window_index").cast("int"),
                "range_start": F.col("w.range_start"),
                "range_end": F.col("w.range_end"),
            })
            .withColumn("window_key", window_key())
            .drop("w", "__plan_start", "__n_months", "__days"))


def window_spine(valid: DataFrame) -> DataFrame:
    """Every window of each valid job's plan with its index and key."""
    return plan_windows(valid).select(
        "job_id", "dataset", "window_index", "range_start", "range_end", "window_key")
