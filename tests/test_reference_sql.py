"""Each report with reference SQL returns exactly what DuckDB computes over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row

from chunkwise import reports


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reports.REFERENCE_SQL))
def test_report_matches_reference_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    duck = _duck(data)
    df = getattr(reports, name)(spark, data)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    cur = duck.execute(reports.REFERENCE_SQL[name])
    cols = [c[0] for c in cur.description]
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    assert cols == df.columns
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("job_id,dataset", [("ticks-2023", "ticks"), ("ticks-2023", "ticks_eu"),
                                            ("zor-usd-backfill", "zor_usd")])
def test_all_jobs_reconcile_equals_per_job(spark, sf001, job_id, dataset):
    from pyspark.sql import functions as F
    every = reports.reconcile_all_jobs(spark, sf001).where(
        (F.col("job_id") == job_id) & (F.col("dataset") == dataset))
    one = reports.reconcile_counts(spark, sf001, job_id, dataset).drop("window_key")
    assert every.count() == one.count() > 0
    assert every.exceptAll(one).count() == 0
