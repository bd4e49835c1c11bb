"""Validation of job configurations, as a table operation.

Each configuration row is checked before any work and gets its resolved id,
its effective ``chunk_days`` and write mode, and the first reason it cannot
run.  The checks, in order:

1. ``missing job id``: neither ``job_id`` nor ``legacy_job_id`` is set.
2. ``missing dataset``.
3. ``unsupported mode``: the window mode is not exactly ``monthly_chunks``.
4. ``bound not UTC``: ``start`` or ``end`` does not end in ``Z``.
5. ``invalid bound``: a bound is not a real ISO date-time.
6. ``invalid chunk_days``: after trimming spaces not a whole number above 0
   (null means 7).
7. ``empty range``: ``start`` is not before ``end``.
8. ``unsupported write_mode``: not exactly ``append`` or
   ``overwrite_partitions`` (null means the latter).
9. ``bad template``: a ``jdbc`` source whose template lacks ``{start}`` or
   ``{end}``, or holds any other brace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.timetext import parse_timestamp_text

MONTHLY_CHUNKS = "monthly_chunks"
APPEND = "append"
OVERWRITE_PARTITIONS = "overwrite_partitions"
WRITE_MODES = (APPEND, OVERWRITE_PARTITIONS)
DEFAULT_CHUNK_DAYS = 7
DEFAULT_TIMESTAMP_COLUMN = "trade_timestamp"

# ISO date, or date and time; the zone is checked separately.
# Windows never cross a month, so longer chunks plan the same windows.
MONTH_DAYS = 31
_ISO_BOUND = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?Z\z"


def parse_bound(text: Column) -> Column:
    """UTC instant of a configured bound (ISO text ending in ``Z``), else NULL."""
    full = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}Z\z"),
                  F.concat(F.substring(text, 1, 10), F.lit("T00:00:00Z")))
    full = full.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}Z\z"),
                     F.concat(F.substring(text, 1, 16), F.lit(":00Z")))
    full = full.otherwise(text)
    return F.when(text.rlike(_ISO_BOUND), parse_timestamp_text(full))


def _chunk_days(text: Column) -> Column:
    trimmed = F.trim(text)
    # Any whole number is valid; one beyond an int means the same as the largest int, a window per month.
    sign = F.when(trimmed.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    number = F.when(trimmed.rlike(r"^[+-]?\d+\z"), F.coalesce(trimmed.try_cast("int"), sign * F.lit(2_147_483_647)))
    return F.when(text.isNull(), F.lit(DEFAULT_CHUNK_DAYS)).otherwise(number)


def _bad_template(source: Column) -> Column:
    template = source["query_template"]
    rest = F.replace(F.replace(template, F.lit("{start}"), F.lit("")), F.lit("{end}"), F.lit(""))
    return (source["type"] == "jdbc") & (
        template.isNull()
        | ~template.contains("{start}")
        | ~template.contains("{end}")
        | rest.contains("{")
        | rest.contains("}")
    )


def validate_jobs(load_jobs: DataFrame) -> DataFrame:
    """Add the validation columns to every configuration row.

    Adds ``resolved_job_id``, ``valid``, ``reason``, ``chunk_days`` (int, the
    effective value or NULL), ``write_mode`` (effective text),
    ``timestamp_column`` (effective), and the parsed bounds ``start_ts`` and
    ``end_ts``.  Keeps the ``source``, ``target`` and ``state_store`` structs.
    """
    w = F.col("windowing")
    # Parse once in a first projection; the reasons below refer to the results.
    parsed = load_jobs.select(
        "*",
        w["start"].alias("__start_text"), w["end"].alias("__end_text"), w["mode"].alias("__mode"),
        parse_bound(w["start"]).alias("start_ts"),
        parse_bound(w["end"]).alias("end_ts"),
        _chunk_days(w["chunk_days"]).alias("__chunk"),
        F.coalesce(F.col("target")["write_mode"], F.lit(OVERWRITE_PARTITIONS)).alias("__write_mode"),
        F.coalesce(F.col("job_id"), F.col("legacy_job_id")).alias("resolved_job_id"),
        _bad_template(F.col("source")).alias("__bad_template"),
    )
    start_text, end_text = F.col("__start_text"), F.col("__end_text")
    start_ts, end_ts, chunk, mode = F.col("start_ts"), F.col("end_ts"), F.col("__chunk"), F.col("__write_mode")
    reason = (
        F.when(F.col("resolved_job_id").isNull(), F.lit("missing job id"))
        .when(F.col("dataset").isNull(), F.lit("missing dataset"))
        .when(F.coalesce(F.col("__mode") != MONTHLY_CHUNKS, F.lit(True)), F.lit("unsupported mode"))
        .when(~F.coalesce(start_text.endswith("Z") & end_text.endswith("Z"), F.lit(False)),
              F.lit("bound not UTC"))
        .when(start_ts.isNull() | end_ts.isNull(), F.lit("invalid bound"))
        .when(chunk.isNull() | (chunk <= 0), F.lit("invalid chunk_days"))
        .when(start_ts >= end_ts, F.lit("empty range"))
        .when(~mode.isin(*WRITE_MODES), F.lit("unsupported write_mode"))
        .when(F.col("__bad_template"), F.lit("bad template"))
    )
    return parsed.select(
        "config_path",
        "resolved_job_id",
        "dataset",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        chunk.alias("chunk_days"),
        mode.alias("write_mode"),
        F.coalesce(F.col("target")["timestamp_column"],
                   F.lit(DEFAULT_TIMESTAMP_COLUMN)).alias("timestamp_column"),
        "start_ts",
        "end_ts",
        "source", "target", "state_store",
    )


def job_config_validation(load_jobs: DataFrame) -> DataFrame:
    """One row per configuration: whether it can run and the first reason it cannot."""
    return validate_jobs(load_jobs).select(
        "config_path", "resolved_job_id", "dataset", "valid", "reason", "chunk_days", "write_mode")


def valid_jobs(load_jobs: DataFrame) -> DataFrame:
    """Configurations that pass validation, with ``job_id`` set to the resolved id."""
    return (validate_jobs(load_jobs).where("valid")
            .withColumnRenamed("resolved_job_id", "job_id"))


def job_config(load_jobs: DataFrame, job_id: str, dataset: str) -> dict:
    """Collect one job's configuration (metadata only), validating it first.

    Raises ``ValueError`` naming the reason when the configuration cannot run
    or when no configuration has that id and dataset.
    """
    rows = (validate_jobs(load_jobs)
            .where((F.col("resolved_job_id") == job_id) & (F.col("dataset") == dataset))
            .withColumns({
                "plan_start_us": F.unix_micros(F.date_trunc("MONTH", "start_ts")),
                "plan_end_us": F.unix_micros("end_ts"),
            })
            .collect())
    if not rows:
        raise ValueError(f"no job configuration for job_id={job_id!r} dataset={dataset!r}")
    if len(rows) > 1:
        raise ValueError(f"several configurations share job_id={job_id!r} dataset={dataset!r}")
    row = rows[0].asDict(recursive=True)
    if not row["valid"]:
        raise ValueError(f"job {job_id}/{dataset} ({row['config_path']}) cannot run: {row['reason']}")
    row["job_id"] = row.pop("resolved_job_id")
    row["chunk_days"] = min(row["chunk_days"], MONTH_DAYS)
    row["symbol"] = row["source"]["symbol"]
    row["relation"] = row["source"]["relation"]
    return row


def job_plans(load_jobs: DataFrame) -> DataFrame:
    """Valid jobs with their plan bounds, symbol filter and relation as columns."""
    return valid_jobs(load_jobs).withColumns({
        "plan_start": F.date_trunc("MONTH", "start_ts"),
        "plan_end": F.col("end_ts"),
        "chunk_days": F.least(F.col("chunk_days"), F.lit(MONTH_DAYS)),
        "symbol": F.col("source")["symbol"],
        "relation": F.col("source")["relation"],
        "source_type": F.col("source")["type"],
        "store_type": F.col("state_store")["type"],
    })
