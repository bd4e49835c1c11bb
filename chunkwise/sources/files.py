"""Reading text exports with a fixed all-text schema.

Export files are CSV (or Parquet) with every field as text.  The schema is
fixed rather than inferred, so a malformed file cannot change column types,
and the event time is parsed with the strict text rule
(``chunkwise.functions.timetext``).  Text without a zone is UTC, so the
session time zone does not change which lines fall in a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions.timetext import parse_timestamp_text
from chunkwise.operators.windows import in_range
from chunkwise.session import pin_utc
from chunkwise.tables import EXPORT_TEXT_SCHEMA

# CSV options under which text round-trips exactly: quoted fields may hold
# commas, quotes and line breaks; spaces around values are kept; an empty
# quoted field ("") is empty text and an empty unquoted field is NULL.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
CSV_WRITE_OPTIONS = {**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"},
                     "emptyValue": '""', "quoteAll": "false"}
# A quoted empty field is read as this marker (a NUL character cannot occur in
# the text fields) and turned back into empty text, so it stays apart from NULL.
_EMPTY_MARK = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK}


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the empty-field marker of CSV reads back into empty text."""
    return df.select([
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields])


def read_exports(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Export lines at ``path`` with the fixed all-text schema."""
    pin_utc(spark)
    reader = spark.read.schema(EXPORT_TEXT_SCHEMA)
    if fmt == "csv":
        return restore_empty_text(reader.options(**CSV_READ_OPTIONS).csv(path))
    return reader.format(fmt).load(path)


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column of an export relation to the fixed text schema."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in EXPORT_TEXT_SCHEMA.fields])


def with_event_time(df: DataFrame, col: str = "trade_timestamp") -> DataFrame:
    """Add ``event_time``: the parsed UTC instant of the trade time text."""
    return df.withColumn("event_time", parse_timestamp_text(col))


def file_window_scan(exports: DataFrame, lo_us: int, hi_us: int) -> DataFrame:
    """Lines whose parsed trade time ``t`` has ``lo <= t < hi``, plus ``event_time``."""
    return with_event_time(as_text(exports)).where(in_range(F.col("event_time"), lo_us, hi_us))
