"""Parsing of timestamp text into UTC instants with built-in expressions.

Accepted text, after trimming spaces: ``yyyy-MM-dd``, then ``T`` or one
space, ``HH:mm:ss``, an optional fraction of 1 to 9 digits (digits beyond
the sixth are truncated) and an optional zone ``Z`` or ``+hh:mm``/``-hh:mm``.
Text without a zone is UTC.  The value must be a real calendar time.  Epoch
digits, empty text and anything else is invalid.

The instant is built with ``try_make_timestamp`` and an explicit zone, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)"
    r"(?:\.(\d{1,9}))?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"
)


def parse_timestamp_text(col: Column | str) -> Column:
    """Lenient parse: the UTC instant of valid text, else NULL."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    # The date and time fields sit at fixed positions once the text matches.
    def field(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    fraction = F.rpad(F.substring(F.regexp_extract(text, r"^.{19}\.(\d{1,9})", 1), 1, 6), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), fraction).cast(T.DecimalType(8, 6))
    zone = F.regexp_extract(text, r"([+-]\d{2}:\d{2})$", 1)
    zone = F.when(zone == "", F.lit("UTC")).otherwise(zone)
    made = F.try_make_timestamp(field(1, 4), field(6, 2), field(9, 2), field(12, 2),
                                field(15, 2), seconds, zone)
    return F.when(text.rlike(TIMESTAMP_TEXT), made)


def timestamp_text_invalid(col: Column | str) -> Column:
    """True for non-null text that does not parse; NULL text is not invalid."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_timestamp_text(c).isNull()


def to_utc_instant(col: Column | str, dtype: T.DataType) -> Column:
    """Normalize a column of any supported type to a UTC ``timestamp``.

    Text follows the rule above, whole numbers are epoch seconds, a
    ``timestamp_ntz`` is read as UTC wall time and a ``timestamp`` is kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.StringType):
        return parse_timestamp_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_utc_timestamp(c.cast(T.TimestampType()), F.current_timezone())
    if isinstance(dtype, T.DateType):
        return F.to_utc_timestamp(c.cast(T.TimestampType()), F.current_timezone())
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.timestamp_seconds(c)
    raise TypeError(f"cannot read a timestamp from a column of type {dtype.simpleString()}")
