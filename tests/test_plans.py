"""Window plans and configuration validation."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chunkwise.plans.config import job_config_validation, valid_jobs
from chunkwise.plans.spine import window_spine

JOBS_SCHEMA = (
    "config_path string, job_id string, legacy_job_id string, dataset string, "
    "windowing struct<mode:string,start:string,end:string,chunk_days:string>, "
    "source struct<type:string,relation:string,symbol:string,jdbc_url:string,user:string,password:string,"
    "driver:string,fetch_size:bigint,query_template:string,format:string,path:string>, "
    "target struct<type:string,catalog:string,database:string,table:string,timestamp_column:string,"
    "write_mode:string>, state_store struct<type:string,dsn:string,schema:string,table:string>"
)
TEMPLATE = "SELECT * FROM t WHERE ts >= '{start}' AND ts < '{end}'"


def job(path, start, end, chunk="7", mode="monthly_chunks", job_id="j", dataset="d",
        write_mode=None, template=TEMPLATE, legacy=None):
    """A made-up job configuration row."""
    return (path, job_id, legacy, dataset, (mode, start, end, chunk),
            ("jdbc", "ticks", None, "jdbc:x", "u", None, None, None, template, None, None),
            ("iceberg", "lake", "db", "t", None, write_mode), ("ledger", None, None, None))


def plan(spark, start, end, chunk):
    df = spark.createDataFrame([job("p", start, end, chunk)], JOBS_SCHEMA)
    rows = window_spine(valid_jobs(df)).orderBy("window_index").collect()
    return [(r["range_start"], r["range_end"]) for r in rows]


def bounds(windows):
    return [w[0] for w in windows] + [windows[-1][1]]


def d(*a):
    return dt.datetime(*a)


def test_reference_plans(spark):
    q = plan(spark, "2025-01-01T00:00:00Z", "2025-04-01T00:00:00Z", None)
    assert len(q) == 14 and q[0][0] == d(2025, 1, 1) and q[-1][1] == d(2025, 4, 1)
    assert bounds(plan(spark, "2025-01-01T00:00:00Z", "2025-02-01T00:00:00Z", "10")) == [
        d(2025, 1, 1), d(2025, 1, 11), d(2025, 1, 21), d(2025, 1, 31), d(2025, 2, 1)]
    assert bounds(plan(spark, "2025-01-01T00:00:00Z", "2025-02-01T00:00:00Z", "15")) == [
        d(2025, 1, 1), d(2025, 1, 16), d(2025, 1, 31), d(2025, 2, 1)]
    assert bounds(plan(spark, "2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z", "7"))[-2:] == [
        d(2024, 2, 29), d(2024, 3, 1)]
    assert bounds(plan(spark, "2025-01-20T00:00:00Z", "2025-02-10T00:00:00Z", "7")) == [
        d(2025, 1, 1), d(2025, 1, 8), d(2025, 1, 15), d(2025, 1, 22), d(2025, 1, 29), d(2025, 2, 1),
        d(2025, 2, 8), d(2025, 2, 10)]
    assert bounds(plan(spark, "2025-01-01T00:00:00Z", "2025-03-01T00:00:00Z", "40")) == [
        d(2025, 1, 1), d(2025, 2, 1), d(2025, 3, 1)]
    assert len(plan(spark, "1995-01-01T00:00:00Z", "2002-01-01T00:00:00Z", "7")) == 415


def test_last_microsecond_is_covered(spark):
    windows = plan(spark, "2024-01-01T00:00:00Z", "2024-01-31T23:59:59.999999Z", "7")
    assert windows[-1][1] == d(2024, 1, 31, 23, 59, 59, 999999)


@settings(max_examples=25, deadline=None)
@given(start=st.datetimes(min_value=d(2000, 1, 1), max_value=d(2030, 1, 1)),
       days=st.integers(min_value=1, max_value=400), chunk=st.integers(min_value=1, max_value=45))
def test_plans_are_gap_free_and_month_bound(spark, start, days, chunk):
    end = start + dt.timedelta(days=days, seconds=start.second)
    fmt = "%Y-%m-%dT%H:%M:%SZ"
    windows = plan(spark, start.strftime(fmt), end.strftime(fmt), str(chunk))
    assert windows[0][0] == d(start.year, start.month, 1)
    assert windows[-1][1] == end.replace(microsecond=0)
    for (s, e), (s2, _) in zip(windows, windows[1:]):
        assert e == s2
    for s, e in windows:
        assert s < e and e - s <= dt.timedelta(days=chunk)
        last = e - dt.timedelta(microseconds=1)
        assert (s.year, s.month) == (last.year, last.month)


def test_validation_reasons(spark):
    rows = [
        job("ok", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z"),
        job("legacy", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", job_id=None, legacy="old"),
        job("no-id", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", job_id=None),
        job("no-ds", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", dataset=None),
        job("mode", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", mode="daily"),
        job("zone", "2024-01-01T00:00:00", "2024-02-01T00:00:00Z"),
        job("date", "2024-02-30T00:00:00Z", "2024-04-01T00:00:00Z"),
        job("chunk0", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", chunk="0"),
        job("chunk-neg", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", chunk="-3"),
        job("chunk-text", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", chunk="seven"),
        job("chunk-space", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", chunk=" 15"),
        job("range", "2024-03-15T00:00:00Z", "2024-03-02T00:00:00Z"),
        job("wm", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", write_mode="APPEND"),
        job("tpl", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", template="SELECT '{start}'"),
        job("braces", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", template=TEMPLATE + " AND x <> '{}'"),
    ]
    out = {r["config_path"]: r for r in job_config_validation(spark.createDataFrame(rows, JOBS_SCHEMA)).collect()}
    reasons = {k: v["reason"] for k, v in out.items()}
    assert reasons == {
        "ok": None, "legacy": None, "no-id": "missing job id", "no-ds": "missing dataset",
        "mode": "unsupported mode", "zone": "bound not UTC", "date": "invalid bound",
        "chunk0": "invalid chunk_days", "chunk-neg": "invalid chunk_days", "chunk-text": "invalid chunk_days",
        "chunk-space": None,
        "range": "empty range", "wm": "unsupported write_mode", "tpl": "bad template",
        "braces": "bad template",
    }
    assert out["legacy"]["resolved_job_id"] == "old"
    assert out["chunk-space"]["chunk_days"] == 15 and out["chunk-text"]["chunk_days"] is None
    assert out["chunk0"]["chunk_days"] == 0 and out["chunk-neg"]["chunk_days"] == -3
    assert out["ok"]["write_mode"] == "overwrite_partitions" and out["wm"]["write_mode"] == "APPEND"


def test_given_configurations(spark, sf001):
    from chunkwise.tables import Tables
    out = job_config_validation(Tables(spark, sf001).load_jobs)
    valid = sorted(r["config_path"] for r in out.where("valid").collect())
    assert "jobs/ticks-2023.yaml" in valid and "jobs/legacy/ticks-h1.yaml" in valid
    assert out.where(F.col("valid") & F.col("reason").isNotNull()).count() == 0


def test_very_long_chunks_plan_one_window_a_month(spark):
    months = [(d(2024, 1, 1), d(2024, 2, 1)), (d(2024, 2, 1), d(2024, 2, 10))]
    for chunk in ("31", "999999999", "123456789012"):
        assert plan(spark, "2024-01-05T00:00:00Z", "2024-02-10T00:00:00Z", chunk) == months


def test_line_break_at_the_end_makes_text_invalid(spark):
    from chunkwise.functions.decimals import to_decimal
    from chunkwise.functions.timetext import parse_timestamp_text
    from pyspark.sql import types as T
    df = spark.createDataFrame([("2024-01-01T00:00:00Z", "1.5"), ("2024-01-01T00:00:00Z\n", "1.5\n")], "t string, n string")
    got = df.select(parse_timestamp_text("t"), to_decimal("n", T.StringType(), T.DecimalType(18, 8))).collect()
    assert all(v is not None for v in got[0]) and list(got[1]) == [None, None]
