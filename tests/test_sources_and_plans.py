"""Sources (CSV round trip, JDBC templates) and physical plan properties."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chunkwise import reports
from chunkwise.sources.files import CSV_WRITE_OPTIONS, read_exports
from chunkwise.sources.jdbc import fill_template, iso_z
from chunkwise.tables import EXPORT_TEXT_SCHEMA


def test_csv_exports_round_trip_exactly(spark, data_root, scratch):
    for folder in ("sf0.01", "odd"):
        lines = spark.read.parquet(os.path.join(data_root, folder, "tick_exports.parquet")).select(
            [f.name for f in EXPORT_TEXT_SCHEMA.fields])
        out = f"{scratch}/{folder}"
        lines.write.options(**CSV_WRITE_OPTIONS).csv(out)
        back = read_exports(spark, out)
        assert lines.exceptAll(back).count() == 0 and back.exceptAll(lines).count() == 0


def test_csv_keeps_odd_text(spark, scratch):
    # Text made up for the test: quotes, commas, line breaks, spaces, empty and NULL.
    rows = [(1, "f", 2, ' a"b,c ', "x\ny", "", None, "1,5", " 2 ", "", "r")]
    df = spark.createDataFrame(rows, EXPORT_TEXT_SCHEMA)
    df.write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch}/odd")
    assert read_exports(spark, f"{scratch}/odd").collect() == df.collect()


def test_template_fill():
    assert iso_z(0) == "1970-01-01T00:00:00Z" and iso_z(1) == "1970-01-01T00:00:00.000001Z"
    sql = fill_template("SELECT * FROM t WHERE ts >= '{start}' AND ts < '{end}' AND x = '{{}}'", 0, 86_400_000_000)
    assert sql == "SELECT * FROM t WHERE ts >= '1970-01-01T00:00:00Z' AND ts < '1970-01-02T00:00:00Z' AND x = '{{}}'"
    with pytest.raises(ValueError):
        fill_template("SELECT 1 WHERE ts >= '{start}'", 0, 1)


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_range_filters_reach_the_scan(spark, sf001):
    plan = _plan(reports.time_range_filter(spark, sf001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(trade_timestamp" in plan
    assert "LessThan(trade_timestamp" in plan
    plan = _plan(reports.source_window_counts(spark, sf001))
    assert "GreaterThanOrEqual(trade_timestamp" in plan


def test_cheap_estimate_reads_one_column(spark, sf001):
    plan = _plan(reports.approx_window_counts(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "ticks.parquet" in line]
    assert scans and all("ReadSchema: struct<trade_timestamp:timestamp>" in line for line in scans)


@pytest.mark.parametrize("name", ["reconcile_counts", "window_content_diff", "normalize_exports",
                                  "export_file_quality", "window_settle_time", "ledger_current_state"])
def test_no_python_in_plans(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "*(" in plan


def test_counts_do_not_depend_on_session_zone(spark, sf001):
    base = sorted(tuple(r) for r in reports.source_window_counts(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in reports.source_window_counts(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_settle_percentile_matches_brute_force(spark, sf001):
    got = {r["range_start"]: (r["settle_p99_us"], r["settle_max_us"])
           for r in reports.window_settle_time(spark, sf001).collect()}
    rows = reports.jdbc_window_scan(spark, sf001).select(
        "range_start", (F.unix_micros("ingested_at") - F.unix_micros("range_end")).alias("lag")).collect()
    lags: dict = {}
    for r in rows:
        lags.setdefault(r["range_start"], []).append(r["lag"])
    for start, values in lags.items():
        values.sort()
        k = -(-99 * len(values) // 100)
        assert got[start] == (values[k - 1], values[-1])


def test_jdbc_ranges_are_cut_into_bounded_queries():
    from chunkwise.sources.jdbc import JdbcSource
    day = 86_400_000_000
    src = JdbcSource(url="jdbc:x", template="SELECT '{start}', '{end}'", max_range_days=7)
    assert src.pieces([(0, 10 * day), (20 * day, 21 * day)]) == [(0, 7 * day), (7 * day, 10 * day),
                                                                  (20 * day, 21 * day)]
    assert JdbcSource(url="jdbc:x", template="", max_range_days=None).pieces([(0, 10 * day)]) == [(0, 10 * day)]


def _frozen(value):
    if isinstance(value, (list, tuple)):
        return tuple(_frozen(v) for v in value)
    return value


def test_sampled_row_verdicts_match_brute_force(spark, sf001):
    from chunkwise.tables import TRADE_COLUMNS
    ctx = reports.JobContext(spark, sf001, "ticks-2023", "ticks")
    source = {_frozen(tuple(r)) for r in ctx.source_rows().select(*TRADE_COLUMNS).collect()}
    by_key: dict = {}
    for r in ctx.target_rows().select(*TRADE_COLUMNS).collect():
        by_key.setdefault((r["tick_id"], r["trade_timestamp"]), []).append(_frozen(tuple(r)) in source)
    rows = reports.sampled_row_check(spark, sf001, fraction=0.3).collect()
    assert rows
    checked = 0
    for r in rows:
        verdicts = set(by_key[(r["tick_id"], r["trade_timestamp"])])
        if len(verdicts) == 1:
            assert r["found"] == verdicts.pop()
            checked += 1
    assert checked > 0 and any(not r["found"] for r in rows)


def test_settle_times_do_not_depend_on_shuffle_reuse(spark, sf001):
    results = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        results.append(sorted(tuple(r) for r in reports.window_settle_time(spark, sf001).collect()))
    spark.conf.unset("spark.sql.exchange.reuse")
    assert results[0] == results[1] and len(results[0]) == 59


class Database:
    """Stands in for a session and its reader, and keeps what is asked of the database."""

    def __init__(self):
        self.read, self.asked = self, []

    def jdbc(self, url, table, predicates, properties):
        self.asked.append((url, table, predicates, properties))
        return self


def test_many_windows_are_one_read_with_the_configured_settings(monkeypatch):
    from chunkwise.sources.jdbc import JdbcSource
    monkeypatch.setenv("LOADER_PASSWORD", "made-up for this test")
    source = JdbcSource.from_config({"jdbc_url": "jdbc:x", "user": "loader", "password": "${LOADER_PASSWORD}",
                                     "driver": "some.Driver", "fetch_size": 50, "query_template": "{start} {end}"})
    day, database = 86_400_000_000, Database()
    source.read_ranges(database, [(0, 8 * day), (20 * day, 21 * day)], "ts")
    assert database.asked == [("jdbc:x", "(1970-01-01T00:00:00Z 1970-01-22T00:00:00Z) pending", [
        "ts >= '1970-01-01T00:00:00Z' AND ts < '1970-01-08T00:00:00Z'",
        "ts >= '1970-01-08T00:00:00Z' AND ts < '1970-01-09T00:00:00Z'",
        "ts >= '1970-01-21T00:00:00Z' AND ts < '1970-01-22T00:00:00Z'"],
        {"driver": "some.Driver", "fetchsize": "50", "user": "loader", "password": "made-up for this test"})]
    assert "made-up" not in repr(source)


def test_a_plain_table_needs_no_template():
    from chunkwise.sources.jdbc import DEFAULT_DRIVER, JdbcSource
    database = Database()
    JdbcSource(url="jdbc:x", table="market.ticks").read_ranges(database, [(0, 1)], "ts")
    (_, table, predicates, properties), = database.asked
    assert table == "market.ticks" and len(predicates) == 1
    assert properties == {"driver": DEFAULT_DRIVER, "fetchsize": "10000"}


def test_reports_over_all_jobs_run_without_file_jobs(spark, sf001, monkeypatch):
    from chunkwise.operators.windows import tag_many_jobs
    from chunkwise.plans.config import job_plans
    jobs = job_plans(spark.read.parquet(f"{sf001}/load_jobs.parquet")).where("source_type = 'none'")
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    tagged = tag_many_jobs(ticks, jobs, F.col("trade_timestamp"))
    assert tagged.count() == 0 and {"job_id", "dataset", "range_start", "range_end"} <= set(tagged.columns)
