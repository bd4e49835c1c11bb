"""Profiles of windows and export files: arrival lags, quantiles, repeats, quality.

Exact order statistics (``rank_select``) are computed without sending a whole
group to one task: equal values are counted first, then counted by slices of
the value's range; the slice holding the wanted rank is the only one whose
values are ranked.  Approximate statistics use Spark's mergeable sketches
(``approx_count_distinct``, ``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chunkwise.functions.decimals import decimal_problem, to_decimal
from chunkwise.functions.timetext import parse_timestamp_text
from chunkwise.tables import EXPORT_TEXT_SCHEMA, PRICE_TYPE, VOLUME_TYPE

HOUR_MICROS = 3_600_000_000


def rank_select(df: DataFrame, keys: list[str], value: str, rank: Column, width: int) -> DataFrame:
    """Per group of ``keys``, the whole-number ``value`` at 1-based ascending ``rank``.

    ``rank`` is an expression over ``n`` (the group's row count).  Returns
    ``keys``, ``n`` and ``selected``.  ``width`` is the span of values that
    are ranked together.
    """
    counted = (df.select(*keys, value).where(F.col(value).isNotNull()).groupBy(*keys, value)
               .agg(F.count(F.lit(1)).alias("__cnt")).withColumn("__slice", F.floor(F.col(value) / F.lit(width))))
    before = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counted.groupBy(*keys, "__slice").agg(F.sum("__cnt").alias("__size")).withColumns({
        "__before": F.coalesce(F.sum("__size").over(before), F.lit(0)),
        "n": F.sum("__size").over(Window.partitionBy(*keys)),
    }).withColumn("__rank", rank)
    hit = slices.where((F.col("__rank") > F.col("__before")) & (F.col("__rank") <= F.col("__before") + F.col("__size")))
    chosen = counted.join(hit.select(*keys, "__slice", "n", "__before", "__rank"), [*keys, "__slice"])
    upto = F.sum("__cnt").over(Window.partitionBy(*keys, "__slice").orderBy(value))
    reached = chosen.withColumn("__upto", F.col("__before") + upto).where(F.col("__upto") >= F.col("__rank"))
    return reached.groupBy(*keys).agg(F.first("n").alias("n"), F.min(value).alias("selected"))


def settle_times(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per window: rows, the 99th-percentile arrival lag and the largest lag (µs).

    ``rows`` carry ``ingested_at`` and ``range_end``; a row's lag is
    ``ingested_at - range_end``.  The 99th percentile is the smallest lag L
    such that at least 99% of the window's rows have lag <= L, that is the
    value at rank ceil(0.99 * n).
    """
    lagged = rows.select(*keys, (F.unix_micros("ingested_at") - F.unix_micros("range_end")).alias("lag"))
    stats = lagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                      F.max("lag").alias("settle_max_us"))
    p99 = rank_select(lagged, keys, "lag", F.ceil(F.col("n") * F.lit(0.99)).cast("long"),
                      width=HOUR_MICROS)
    return stats.join(p99.select(*keys, F.col("selected").alias("settle_p99_us")), keys)


def export_file_quality(exports: DataFrame) -> DataFrame:
    """Lines, distinct lines, lines that would not normalize and the time span per file."""
    content = [f.name for f in EXPORT_TEXT_SCHEMA.fields if f.name != "line_id"]
    t = parse_timestamp_text("trade_timestamp")
    bad_price = F.col("price").isNull() | decimal_problem("price", EXPORT_TEXT_SCHEMA["price"].dataType,
                                                          PRICE_TYPE).isNotNull()
    bad_volume = F.col("volume").isNull() | decimal_problem(
        "volume", EXPORT_TEXT_SCHEMA["volume"].dataType, VOLUME_TYPE).isNotNull()
    per_content = exports.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(t.isNull().cast("int")).alias("bad_time"),
        F.first(bad_price.cast("int")).alias("bad_price"),
        F.first(bad_volume.cast("int")).alias("bad_volume"),
        F.first(t).alias("t"),
    )
    return per_content.groupBy("export_file").agg(
        F.sum("copies").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("bad_time") * F.col("copies")).cast("long").alias("bad_time"),
        F.sum(F.col("bad_price") * F.col("copies")).cast("long").alias("bad_price"),
        F.sum(F.col("bad_volume") * F.col("copies")).cast("long").alias("bad_volume"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


def price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th-percentile normalized price per symbol and month.

    ``percentile_approx`` keeps a bounded, mergeable summary per group, so a
    hot symbol does not need its values in one place; its rank error is at
    most ``n / accuracy``.
    """
    price = to_decimal(F.col("price"), ticks.schema["price"].dataType, PRICE_TYPE)
    rows = ticks.select("symbol", F.date_trunc("MONTH", "trade_timestamp").alias("month_start"),
                        price.alias("price")).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.99], accuracy)
    return (rows.groupBy("symbol", "month_start")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "month_start", "n", F.col("q")[0].cast(PRICE_TYPE).alias("p50"),
                    F.col("q")[1].cast(PRICE_TYPE).alias("p99")))
