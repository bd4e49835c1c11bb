"""Assigning rows to the windows of a job's plan.

A row's window follows from its timestamp alone (month chunk arithmetic), so
tagging rows with their window is a projection: no join with the plan and no
shuffle.  The plan's outer bounds are literals, so the range filter reaches the
scan (Parquet statistics, JDBC ``WHERE``).  Rows outside the plan, or with a
NULL timestamp, belong to no window and are dropped.

For reports across many jobs the rows are matched to a table of (job, month)
pairs by a join on the month, which Spark broadcasts when it is small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.buckets import chunk_end, chunk_start


def micros_literal(micros: int) -> Column:
    """A timestamp literal from epoch microseconds (folded to a constant)."""
    return F.timestamp_micros(F.lit(int(micros)))


def in_range(ts: Column, lo_us: int, hi_us: int) -> Column:
    """Half-open ``lo <= ts < hi`` on epoch-microsecond bounds; NULL never matches."""
    return (ts >= micros_literal(lo_us)) & (ts < micros_literal(hi_us))


def symbol_filter(df: DataFrame, symbol: str | None, col: str = "symbol") -> DataFrame:
    """Keep rows whose symbol equals ``symbol`` exactly (all rows when None)."""
    return df if symbol is None else df.where(F.col(col) == F.lit(symbol))


def tag_windows(df: DataFrame, ts: Column, plan_start_us: int, plan_end_us: int,
                chunk_days: int) -> DataFrame:
    """Rows of ``df`` inside the plan, with ``range_start`` and ``range_end``."""
    inside = df.where(in_range(ts, plan_start_us, plan_end_us))
    return inside.withColumns({
        "range_start": chunk_start(ts, chunk_days),
        "range_end": chunk_end(ts, chunk_days, micros_literal(plan_end_us)),
    })


def tag_job_windows(df: DataFrame, job: dict, ts: Column | None = None) -> DataFrame:
    """Rows of one job's source inside its plan, tagged with job and window."""
    ts = F.col(job["timestamp_column"]) if ts is None else ts
    rows = tag_windows(df, ts, job["plan_start_us"], job["plan_end_us"], job["chunk_days"])
    return rows.withColumns({"job_id": F.lit(job["job_id"]), "dataset": F.lit(job["dataset"])})


def tag_many_jobs(rows: DataFrame, jobs: DataFrame, ts: Column, with_symbol: bool = True) -> DataFrame:
    """Match rows to every job whose plan (and symbol filter) holds them.

    ``jobs`` carries ``job_id``, ``dataset``, ``plan_start``, ``plan_end``,
    ``chunk_days`` and ``symbol``.  It is expanded to one row per job and
    month of its plan (windows never cross a month) and joined to the rows on
    the month of their timestamp, followed by the exact range and symbol
    conditions.  Without jobs the result is empty.
    """
    months = jobs.select(
        F.col("job_id").alias("__job_id"), F.col("dataset").alias("__dataset"),
        F.col("plan_start").alias("__lo"), F.col("plan_end").alias("__hi"),
        F.col("chunk_days").alias("__n"), F.col("symbol").alias("__symbol"),
        F.explode(F.expr("sequence(plan_start, timestamp_micros(unix_micros(plan_end) - 1), "
                         "INTERVAL 1 MONTH)")).alias("__month"))
    bounds = jobs.agg(F.unix_micros(F.min("plan_start")).alias("lo"),
                      F.unix_micros(F.max("plan_end")).alias("hi")).first()
    rows = (rows.withColumn("__ts", ts).where(in_range(F.col("__ts"), bounds["lo"] or 0, bounds["hi"] or 0))
            .withColumn("__month", F.date_trunc("MONTH", F.col("__ts"))))
    matched = rows.join(months, "__month").where(
        (F.col("__ts") >= F.col("__lo")) & (F.col("__ts") < F.col("__hi")))
    if with_symbol:
        matched = matched.where(F.col("__symbol").isNull() | (F.col("symbol") == F.col("__symbol")))
    return (matched.withColumns({
        "job_id": F.col("__job_id"), "dataset": F.col("__dataset"),
        "range_start": chunk_start(F.col("__ts"), F.col("__n")),
        "range_end": chunk_end(F.col("__ts"), F.col("__n"), F.col("__hi")),
    }).drop("__job_id", "__dataset", "__lo", "__hi", "__n", "__symbol", "__ts", "__month"))


def split_days(jobs: DataFrame) -> list[date]:
    """Days within which a job's plan ends, so that a window holds only part of them."""
    ends = jobs.where(F.date_trunc("DAY", "plan_end") != F.col("plan_end"))
    return [r[0] for r in ends.select(F.to_date("plan_end")).distinct().collect()]


def rows_per_day(rows: DataFrame, ts: Column, split: list[date]) -> DataFrame:
    """Rows counted by ``day`` and ``symbol``, as ``copies``, to be matched to the windows of many jobs.

    Windows hold whole days, so a day's rows of one symbol always belong
    together.  Only on ``split`` days are rows counted by their exact time.
    """
    exact = F.to_date(ts).isin(split) if split else F.lit(False)
    return (rows.groupBy(F.when(exact, ts).otherwise(F.date_trunc("DAY", ts)).alias("day"), "symbol")
            .agg(F.count(F.lit(1)).alias("copies")))


def text_window(text: Column, bounds: list[str]) -> Column:
    """Position of the half-open range ``[bounds[i], bounds[i + 1])`` that holds a text, by code point.

    ``bounds`` are sorted.  Texts before the first bound get -1, those from
    the last one on its position.
    """
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= text)) - 1


def merged_ranges(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Coalesce sorted ``(start_us, end_us)`` windows into contiguous ranges.

    Used to turn a set of pending windows into a few scan predicates.
    """
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(windows):
        if out and out[-1][1] == lo:
            out[-1] = (out[-1][0], hi)
        else:
            out.append((lo, hi))
    return out


def without(ranges: list[tuple[int, int]], covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The times of half-open ``ranges`` that no range of ``covered`` holds; covered ranges may overlap."""
    left = []
    for lo, hi in ranges:
        for a, b in sorted(covered):
            if b <= lo or a >= hi:
                continue
            if a > lo:
                left.append((lo, a))
            lo = max(lo, b)
        if lo < hi:
            left.append((lo, hi))
    return left


def in_ranges(ts: Column, ranges: list[tuple[int, int]]) -> Column:
    """OR of half-open range predicates (FALSE for no range)."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | in_range(ts, lo, hi)
    return cond
