"""Per-window reconciliation of source and target.

Each check is one grouped aggregation per side, keyed by the window, then a
join to the job's plan so that windows holding no rows show zeros.  The
aggregations combine map-side, so only one partial row per window and task
is shuffled, whatever the skew of rows across windows; the plan and the
per-window results are small (bounded by the number of windows).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.operators.normalize import LENIENT, REJECT_REASON, Normalizer
from chunkwise.operators.windows import tag_job_windows
from chunkwise.sources.relation import read_job_source
from chunkwise.tables import TRADE_COLUMNS

JOB_WINDOW = ["job_id", "dataset", "range_start"]
SUM_TYPE = T.DecimalType(38, 8)


def job_window_rows(spark: SparkSession, job: dict,
                    relations: Mapping[str, DataFrame] | None = None,
                    normalizer: Normalizer = LENIENT,
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    ranges: list[tuple[int, int]] | None = None,
                    with_reason: bool = False) -> DataFrame:
    """A job's normalized source rows inside ``ranges``, tagged with their window.

    ``transform`` runs on the normalized rows before they are tagged and
    counted (identity by default).  With ``with_reason`` a ``reject_reason``
    column tells which rows strict normalization would reject.
    """
    raw = read_job_source(spark, job, ranges, relations)
    ts_col = job["timestamp_column"]
    norm = Normalizer(timestamp_col=ts_col, strict=False)
    norm = normalizer if normalizer.timestamp_col == ts_col else norm
    rows = norm.apply_with_reason(raw) if with_reason else norm.apply(raw)
    if transform is not None:
        rows = transform(rows)
    return tag_job_windows(rows, job, F.col(ts_col))


def count_by_window(rows: DataFrame, name: str) -> DataFrame:
    """Row count per job window; rows with ``copies`` stand for so many."""
    copies = F.sum("copies") if "copies" in rows.columns else F.count(F.lit(1))
    return rows.groupBy(*JOB_WINDOW).agg(copies.alias(name))


def with_zero_counts(spine: DataFrame, counts: DataFrame, *names: str) -> DataFrame:
    """The plan left-joined to per-window counts, missing counts as 0."""
    joined = spine.join(counts, JOB_WINDOW, "left")
    return joined.fillna(0, subset=list(names))


def source_window_counts(spine: DataFrame, rows: DataFrame) -> DataFrame:
    """Source rows per planned window, 0 for empty windows."""
    return (with_zero_counts(spine, count_by_window(rows, "src_row_count"), "src_row_count")
            .select("job_id", "dataset", "range_start", "range_end", "src_row_count"))


def target_window_rows(target: DataFrame, job: dict) -> DataFrame:
    """Target rows inside the job's plan, tagged with their window."""
    return tag_job_windows(target, job, F.col(job["timestamp_column"]))


def target_window_counts(spine: DataFrame, target: DataFrame, job: dict) -> DataFrame:
    """All target rows per planned window, whoever wrote them; 0 for empty windows."""
    counts = count_by_window(target_window_rows(target, job), "dst_row_count")
    return (with_zero_counts(spine, counts, "dst_row_count")
            .select("job_id", "dataset", "range_start", "range_end", "dst_row_count"))


def reconcile_counts(spine: DataFrame, src_rows: DataFrame, dst_rows: DataFrame) -> DataFrame:
    """Source and target counts per planned window and whether they match."""
    src = count_by_window(src_rows, "src_row_count")
    dst = count_by_window(dst_rows, "dst_row_count")
    out = with_zero_counts(spine.join(src, JOB_WINDOW, "left"), dst, "src_row_count", "dst_row_count")
    return out.select("job_id", "dataset", "range_start", "range_end", "window_key",
                      "src_row_count", "dst_row_count",
                      (F.col("src_row_count") == F.col("dst_row_count")).alias("matched"))


def _sums(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.groupBy(*JOB_WINDOW).agg(
        F.sum(F.col("price").cast(SUM_TYPE)).cast(SUM_TYPE).alias(f"{prefix}_price_sum"),
        F.sum(F.col("volume").cast(SUM_TYPE)).cast(SUM_TYPE).alias(f"{prefix}_volume_sum"))


def window_decimal_sums(spine: DataFrame, src_rows: DataFrame, dst_rows: DataFrame) -> DataFrame:
    """Decimal sums of price and volume per window on both sides, and whether they agree."""
    out = spine.join(_sums(src_rows, "src"), JOB_WINDOW, "left").join(
        _sums(dst_rows, "dst"), JOB_WINDOW, "left")
    matched = (F.col("src_price_sum").eqNullSafe(F.col("dst_price_sum"))
               & F.col("src_volume_sum").eqNullSafe(F.col("dst_volume_sum")))
    return out.select("job_id", "dataset", "range_start", "range_end",
                      "src_price_sum", "dst_price_sum", "src_volume_sum", "dst_volume_sum",
                      matched.alias("sums_matched"))


def _side_counts(src_rows: DataFrame, dst_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Copies of each key on both sides, from one aggregation over the union.

    Grouping (not joining) on the content means NULLs, arrays and structs
    compare by value, and only one shuffle is needed.
    """
    src = src_rows.select(*keys, F.lit(1).alias("__src"), F.lit(0).alias("__dst"))
    dst = dst_rows.select(*keys, F.lit(0).alias("__src"), F.lit(1).alias("__dst"))
    return src.unionByName(dst).groupBy(*keys).agg(
        F.sum("__src").cast("long").alias("src"), F.sum("__dst").cast("long").alias("dst"))


def window_content_diff(src_rows: DataFrame, dst_rows: DataFrame,
                        columns: list[str] = TRADE_COLUMNS) -> DataFrame:
    """Distinct row contents per window whose copy counts differ between sides."""
    keys = JOB_WINDOW + ["range_end"] + list(columns)
    out = _side_counts(src_rows, dst_rows, keys).where(F.col("src") != F.col("dst"))
    return out.select("job_id", "dataset", "range_start", "range_end", "tick_id", "trade_timestamp",
                      "price", "volume", F.col("src").alias("src_copies"),
                      F.col("dst").alias("dst_copies"))


def months_not_in_target(source: DataFrame, target: DataFrame, normalizer: Normalizer = LENIENT) -> DataFrame:
    """Per UTC month of source rows: ``source_rows``, ``missing_rows`` and ``lossy_rows``.

    Missing are the copies of a normalized row that the source has beyond the
    target; what the target has beyond the source does not matter.  Lossy rows
    hold a price or volume that does not fit the target's type.  Both sides
    meet in one grouping by content, so nulls and nested values compare.
    """
    lossy = F.coalesce(F.col(REJECT_REASON).endswith("out of range"), F.lit(False)).cast("int")
    src = normalizer.apply_with_reason(source).select(*TRADE_COLUMNS, F.lit(1).alias("__src"), F.lit(0).alias("__dst"), lossy.alias("__lossy"))
    dst = target.select(*TRADE_COLUMNS, F.lit(0).alias("__src"), F.lit(1).alias("__dst"), F.lit(0).alias("__lossy"))
    contents = src.unionByName(dst).groupBy(*TRADE_COLUMNS).agg(*[F.sum(c).alias(c) for c in ("__src", "__dst", "__lossy")])
    return (contents.where("__src > 0").groupBy(F.date_trunc("MONTH", normalizer.timestamp_col).alias("month_start"))
            .agg(F.sum("__src").alias("source_rows"), F.sum(F.greatest(F.col("__src") - F.col("__dst"), F.lit(0))).alias("missing_rows"),
                 F.sum("__lossy").alias("lossy_rows")).where("month_start IS NOT NULL"))


def repeated_source_rows(spine: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, distinct rows (all columns, NULLs equal) and exact repeats per window."""
    per_content = rows.groupBy(*JOB_WINDOW, *columns).agg(F.count(F.lit(1)).alias("copies"))
    per_window = per_content.groupBy(*JOB_WINDOW).agg(
        F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    out = with_zero_counts(spine, per_window, "row_count", "distinct_rows")
    return out.select("job_id", "dataset", "range_start", "range_end",
                      F.col("row_count").cast("long").alias("row_count"),
                      F.col("distinct_rows").cast("long").alias("distinct_rows"),
                      (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("repeated_rows"))


def symbol_window_counts(src_rows: DataFrame, dst_rows: DataFrame) -> DataFrame:
    """Source and target counts per window and exact symbol text."""
    keys = JOB_WINDOW + ["range_end", "symbol"]
    out = _side_counts(src_rows, dst_rows, keys)
    return out.select("job_id", "dataset", "range_start", "range_end", "symbol",
                      F.col("src").alias("src_row_count"), F.col("dst").alias("dst_row_count"),
                      (F.col("src") == F.col("dst")).alias("matched"))


def conflicting_ids(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Per window, ids that appear with more than one distinct row content.

    Exact copies of a row are not conflicts (a feed may repeat a row); an id
    whose copies differ in any column (for example, the price) is.  Contents
    are first reduced per (window, id, content), combining map-side, then
    counted per (window, id); ids are not skewed, so neither step is.
    """
    keys = JOB_WINDOW + ["range_end", id_col]
    others = [c for c in columns if c != id_col]
    per_content = rows.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("copies"))
    return (per_content.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").cast("long").alias("rows"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .where(F.col("versions") > 1))
