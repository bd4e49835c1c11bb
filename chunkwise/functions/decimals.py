"""Decimal normalization with built-in casts.

Values round half away from zero to the target scale, then must fit the target
precision.  Text is a number when, after trimming spaces, it is an optional
sign, digits with at most one point and an optional exponent; decimal commas,
words, ``NaN`` and empty text are not numbers.  A double is taken in its
shortest exact decimal form, and NaN becomes NULL without being an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_decimal(col: Column | str, dtype: T.DataType, target: T.DecimalType) -> Column:
    """Lenient cast of a column of ``dtype`` to ``target``: NULL when it cannot be."""
    c = _col(col)
    if isinstance(dtype, T.StringType):
        text = F.trim(c)
        return F.when(text.rlike(NUMBER_TEXT), text.try_cast(target))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c.try_cast(target))
    return c.try_cast(target)


def decimal_problem(col: Column | str, dtype: T.DataType, target: T.DecimalType) -> Column:
    """``'invalid'``, ``'out of range'`` or NULL for each value of ``col``.

    NULL values and NaN doubles are never a problem; text that is not a
    number is invalid; a number that does not fit ``target`` after rounding is
    out of range.
    """
    c = _col(col)
    converted = to_decimal(c, dtype, target)
    if isinstance(dtype, T.StringType):
        text = F.trim(c)
        return (F.when(c.isNull(), F.lit(None))
                .when(~text.rlike(NUMBER_TEXT), F.lit("invalid"))
                .when(converted.isNull(), F.lit("out of range")))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c.isNotNull() & ~F.isnan(c) & converted.isNull(), F.lit("out of range"))
    return F.when(c.isNotNull() & converted.isNull(), F.lit("out of range"))
