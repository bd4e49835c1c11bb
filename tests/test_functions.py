"""Timestamp text parsing, decimal normalization, window keys and fingerprints."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.buckets import chunk_end, chunk_start, window_key
from chunkwise.functions.decimals import decimal_problem, to_decimal
from chunkwise.functions.fingerprint import fingerprint
from chunkwise.functions.timetext import parse_timestamp_text

UTC = dt.timezone.utc

# Timestamp texts made up for the test, covering every accepted and rejected form.
TEXT_CASES = [
    ("2023-07-04T14:00:00+02:00", dt.datetime(2023, 7, 4, 12, 0)),
    ("2023-07-04T14:00:00-05:30", dt.datetime(2023, 7, 4, 19, 30)),
    ("2025-01-01T00:00:00Z", dt.datetime(2025, 1, 1)),
    ("2025-01-01 00:00:00", dt.datetime(2025, 1, 1)),
    ("  2025-01-01T00:00:00.5Z ", dt.datetime(2025, 1, 1, 0, 0, 0, 500000)),
    ("2025-01-01T00:00:00.123456789Z", dt.datetime(2025, 1, 1, 0, 0, 0, 123456)),
    ("2024-02-29T23:59:59.999999Z", dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ("2024-02-30T00:00:00Z", None),
    ("2023-02-29T00:00:00Z", None),
    ("2025-01-01T24:00:00Z", None),
    ("2025-01-01T00:00:60Z", None),
    ("2025-01-01T00:00Z", None),
    ("2025-01-01", None),
    ("1735689600", None),
    ("", None),
    ("junk", None),
    ("2025-01-01T00:00:00.Z", None),
    ("2025-01-01T00:00:00.1234567890Z", None),
    ("2025-01-01  00:00:00", None),
    (None, None),
]


def test_timestamp_text_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXT_CASES], "t string")
    got = [r["p"] for r in df.select(parse_timestamp_text("t").alias("p")).collect()]
    assert got == [want for _, want in TEXT_CASES]


def test_timestamp_text_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-01-01 00:00:00",), ("2025-06-01T12:00:00+02:00",)], "t string")
    expr = F.unix_micros(parse_timestamp_text("t")).alias("m")
    base = [r["m"] for r in df.select(expr).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [r["m"] for r in df.select(expr).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
    assert base[0] == int(dt.datetime(2025, 1, 1, tzinfo=UTC).timestamp() * 1_000_000)


DECIMAL_TEXT = [
    ("1.000000005", Decimal("1.00000001"), None),
    ("-1.000000005", Decimal("-1.00000001"), None),
    (" 12.5 ", Decimal("12.50000000"), None),
    ("1e3", Decimal("1000.00000000"), None),
    ("+.5", Decimal("0.50000000"), None),
    ("10000000000", None, "out of range"),
    ("9999999999.999999995", None, "out of range"),
    ("abc", None, "invalid"),
    ("NaN", None, "invalid"),
    ("1,5", None, "invalid"),
    ("", None, "invalid"),
    ("N/A", None, "invalid"),
    (None, None, None),
]


def test_decimal_text(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DECIMAL_TEXT], "t string")
    target = T.DecimalType(18, 8)
    rows = df.select(to_decimal("t", T.StringType(), target).alias("v"),
                     decimal_problem("t", T.StringType(), target).alias("p")).collect()
    assert [r["v"] for r in rows] == [v for _, v, _ in DECIMAL_TEXT]
    assert [r["p"] for r in rows] == [p for _, _, p in DECIMAL_TEXT]


def test_double_volume(spark):
    df = spark.createDataFrame([(float("nan"),), (3.2e18,), (1.000000005,), (0.1,), (None,)], "v double")
    target = T.DecimalType(26, 8)
    rows = df.select(to_decimal("v", T.DoubleType(), target).alias("v"),
                     decimal_problem("v", T.DoubleType(), target).alias("p")).collect()
    assert [r["v"] for r in rows] == [None, None, Decimal("1.00000001"), Decimal("0.10000000"), None]
    assert [r["p"] for r in rows] == [None, "out of range", None, None, None]


def test_wide_decimal_kept(spark):
    df = spark.createDataFrame([("999999999999999999.99999999",)], "t string")
    v = df.select(to_decimal("t", T.StringType(), T.DecimalType(26, 8))).first()[0]
    assert v == Decimal("999999999999999999.99999999")


def test_chunks_restart_each_month(spark):
    rows = [(dt.datetime(2024, 1, 31, 23, 59, 59),), (dt.datetime(2024, 2, 1),), (dt.datetime(2024, 2, 29, 12),),
            (dt.datetime(1970, 1, 1),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(chunk_start("ts", 7).alias("s"), chunk_end("ts", 7).alias("e")).collect()
    assert [(r["s"], r["e"]) for r in got] == [
        (dt.datetime(2024, 1, 29), dt.datetime(2024, 2, 1)),
        (dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 8)),
        (dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1)),
        (dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 8)),
    ]


def test_window_key_format(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 8, 0, 0, 0, 500))],
                               "range_start timestamp, range_end timestamp")
    key = df.select(window_key()).first()[0]
    assert key == "2025-01-01T00:00:00+00:00__2025-01-08T00:00:00.000500+00:00"


def test_fingerprint_known_value(spark):
    template = "SELECT * FROM trades WHERE trade_timestamp >= '{start}' AND trade_timestamp < '{end}'"
    df = spark.createDataFrame(
        [("jdbc:postgresql://db.example/market", "reader", None, None, template,
          dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 8))],
        "url string, user string, driver string, fetch_size long, template string, "
        "range_start timestamp, range_end timestamp")
    got = df.select(fingerprint(F.col("url"), F.col("user"), F.col("driver"), F.col("fetch_size"),
                                F.col("template"), F.col("range_start"), F.col("range_end"))).first()[0]
    payload = (f"url=jdbc:postgresql://db.example/market;user=reader;driver=;fetch_size=;"
               f"template={template};start=2025-01-01T00:00:00+00:00;end=2025-01-08T00:00:00+00:00")
    assert got == hashlib.sha256(payload.encode()).hexdigest()
    assert got == "de2d6a61f578e2d5cc8a4c8a760d3595c41abe4a576582a16dcec9bb03ecc5b3"


@pytest.mark.parametrize("strict", [False, True])
def test_normalizer_keeps_rows_and_columns(spark, strict):
    from chunkwise.operators.normalize import Normalizer
    df = spark.createDataFrame(
        [(1, "2025-01-01T00:00:00Z", "2025-01-01T00:00:01Z", "1.5", "2", ["a"], "x")],
        "id long, trade_timestamp string, dispatcher_time string, price string, volume string, "
        "tags array<string>, other string")
    out = Normalizer(strict=strict).apply(df)
    assert out.columns == df.columns
    row = out.first()
    assert row["trade_timestamp"] == dt.datetime(2025, 1, 1)
    assert row["price"] == Decimal("1.50000000") and row["tags"] == ["a"]


def test_strict_normalizer_raises_and_names_missing(spark):
    from chunkwise.operators.normalize import STRICT
    df = spark.createDataFrame([("abc", "1")], "trade_timestamp string, price string")
    with pytest.raises(Exception, match="strict normalization rejected"):
        STRICT.apply(df).collect()
    with pytest.raises(ValueError, match="the source lacks trade_timestamp"):
        STRICT.apply(spark.createDataFrame([("1",)], "Trade_Timestamp string"))
