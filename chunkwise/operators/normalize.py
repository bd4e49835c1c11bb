"""Normalization of source rows to the target types.

The event time and the optional dispatch time become UTC ``timestamp``
values, ``price`` becomes ``decimal(18,8)`` and ``volume`` ``decimal(26,8)``,
rounding half away from zero.  Every other column passes through unchanged,
in the same order, and the row count never changes.

Two modes:

* *lenient*: a value that cannot be converted becomes NULL;
* *strict*: such a value is an error.  Strict normalization is expressed as a
  reject reason per row (``reject_reason``), so a load can fail exactly the
  windows holding bad rows, and ``Normalizer.apply`` raises on them.

All conversions are built-in expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.decimals import decimal_problem, to_decimal
from chunkwise.functions.timetext import timestamp_text_invalid, to_utc_instant
from chunkwise.session import pin_utc
from chunkwise.tables import PRICE_TYPE, VOLUME_TYPE

REJECT_REASON = "reject_reason"


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Raise ``ValueError`` naming missing and available columns (exact case)."""
    absent = sorted(set(required) - set(df.columns))
    if absent:
        raise ValueError(f"the source lacks {', '.join(absent)}; it has {', '.join(sorted(df.columns))}")


@dataclass(frozen=True)
class Normalizer:
    """Converts the time and decimal columns of a source relation."""

    timestamp_col: str = "trade_timestamp"
    dispatcher_col: str = "dispatcher_time"
    price_col: str = "price"
    volume_col: str = "volume"
    strict: bool = False

    def _types(self, df: DataFrame) -> dict[str, T.DataType]:
        return {f.name: f.dataType for f in df.schema.fields}

    def converted(self, df: DataFrame) -> dict[str, Column]:
        """Lenient converted value for each normalized column present in ``df``."""
        types = self._types(df)
        out: dict[str, Column] = {}
        for name in (self.timestamp_col, self.dispatcher_col):
            if name in types:
                out[name] = to_utc_instant(F.col(name), types[name])
        if self.price_col in types:
            out[self.price_col] = to_decimal(F.col(self.price_col), types[self.price_col], PRICE_TYPE)
        if self.volume_col in types:
            out[self.volume_col] = to_decimal(F.col(self.volume_col), types[self.volume_col],
                                              VOLUME_TYPE)
        return out

    def reject_reason(self, df: DataFrame) -> Column:
        """First reason strict normalization rejects a row, or NULL.

        In order: ``timestamp invalid``, ``price invalid``, ``price out of
        range``, ``volume invalid``, ``volume out of range``.  NULL values and
        NaN doubles are never rejected.
        """
        types = self._types(df)
        bad_time = F.lit(False)
        for name in (self.timestamp_col, self.dispatcher_col):
            if name in types:
                dtype = types[name]
                if isinstance(dtype, T.StringType):
                    bad_time = bad_time | timestamp_text_invalid(name)
        reason = F.when(bad_time, F.lit("timestamp invalid"))
        for name, target, label in ((self.price_col, PRICE_TYPE, "price"),
                                    (self.volume_col, VOLUME_TYPE, "volume")):
            if name in types:
                problem = decimal_problem(F.col(name), types[name], target)
                reason = reason.when(problem.isNotNull(), F.concat(F.lit(label + " "), problem))
        return reason

    def check(self, df: DataFrame) -> None:
        """Fail fast, before any row is read, when the event-time column is absent."""
        require_columns(df, [self.timestamp_col])

    def apply(self, df: DataFrame) -> DataFrame:
        """Normalize ``df``; strict mode raises on the first rejected row."""
        self.check(df)
        pin_utc(df.sparkSession)
        values = self.converted(df)
        if self.strict:
            reason = self.reject_reason(df)
            guard = F.when(reason.isNotNull(),
                           F.raise_error(F.concat(F.lit("strict normalization rejected a row: "),
                                                  reason)))
            first = self.timestamp_col
            values[first] = F.coalesce(guard.cast(T.TimestampType()), values[first])
        return df.withColumns(values)

    def apply_with_reason(self, df: DataFrame) -> DataFrame:
        """Lenient values plus a ``reject_reason`` column for strict checks."""
        self.check(df)
        pin_utc(df.sparkSession)
        reason = self.reject_reason(df)
        return df.withColumn(REJECT_REASON, reason).withColumns(self.converted(df))


LENIENT = Normalizer()
STRICT = Normalizer(strict=True)


def normalize_trades(ticks: DataFrame, strict: bool = False) -> DataFrame:
    """The full source-row normalization of ticks: same columns, same rows."""
    return Normalizer(strict=strict).apply(ticks)


def normalize_decimals(ticks: DataFrame) -> DataFrame:
    """Tick prices as ``decimal(18,8)`` and volumes as ``decimal(26,8)`` (lenient)."""
    return LENIENT.apply(ticks).select("tick_id", "trade_timestamp", "price", "volume")


def normalize_timestamps(exports: DataFrame) -> DataFrame:
    """Export lines with their trade and dispatch time texts as UTC timestamps."""
    return Normalizer(price_col="", volume_col="").apply(exports)


def normalize_exports(exports: DataFrame) -> DataFrame:
    """Export lines with times as timestamps and price and volume as decimals."""
    return LENIENT.apply(exports)


def quarantine_rows(df: DataFrame, source: str, id_col: str,
                    normalizer: Normalizer = LENIENT) -> DataFrame:
    """Rows strict normalization would reject: ``source``, ``row_id``, ``reason``."""
    reason = normalizer.reject_reason(df)
    return (df.select(F.lit(source).alias("source"), F.col(id_col).alias("row_id"),
                      reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def normalize_quarantine(ticks: DataFrame, exports: DataFrame) -> DataFrame:
    """Rejected ticks rows (each repeat) and rejected export lines, with the reason."""
    return (quarantine_rows(ticks, "ticks", "tick_id")
            .unionByName(quarantine_rows(exports, "tick_exports", "line_id")))


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Write rejected rows to a quarantine table and return it as read back."""
    rejects.write.mode("errorifexists").parquet(path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)
