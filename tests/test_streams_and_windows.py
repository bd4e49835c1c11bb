"""Streams that share a table with backfills, reloads cut off midway, and reports against plain loops."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chunkwise import reports
from chunkwise.functions.timetext import parse_timestamp_text
from chunkwise.operators.backfill import LedgerProgress
from chunkwise.operators.ledger import LedgerStore, window_states
from chunkwise.operators.sinks import DayPartitionedTable
from chunkwise.plans.config import job_plans
from chunkwise.streaming.ingest import start_tick_ingest
from chunkwise.streaming.reload import start_late_reload
from chunkwise.tables import TRADE_SCHEMA, Tables

BOUND = "%Y-%m-%dT%H:%M:%SZ"


def trades(spark, ticks, rows):
    """Source rows of made-up trades from (id, trade time, arrival time), times as text or None."""
    made = spark.createDataFrame(rows, "tick_id long, t string, a string")
    made = made.select("tick_id", F.col("t").cast("timestamp").alias("trade_timestamp"),
                       F.col("a").cast("timestamp").alias("ingested_at"),
                       F.lit("1.5").alias("price"), F.lit("2").alias("volume"))
    return made.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in made.columns
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in ticks.schema.fields])


def ids(table):
    return sorted(r["tick_id"] for r in table.read().select("tick_id").collect())


def test_streams_and_backfills_share_a_table(spark, sf001, scratch):
    ticks = Tables(spark, sf001).ticks
    arrived = "2023-02-01T00:00:00Z"
    trades(spark, ticks, [(1, "2023-01-01T05:00:00Z", arrived), (2, "2023-01-02T05:00:00Z", arrived),
                          (3, None, arrived)]).write.parquet(f"{scratch}/landing")
    table = DayPartitionedTable(spark, f"{scratch}/target", TRADE_SCHEMA)
    stream = spark.readStream.schema(ticks.schema).parquet(f"{scratch}/landing")
    start_tick_ingest(stream, table, f"{scratch}/progress").awaitTermination()
    assert ids(table) == [1, 2, 3]

    replayed = trades(spark, ticks, [(4, "2023-01-01T06:00:00Z", arrived)])
    table.write_batch(replayed, "ticks", 7)
    table.write_batch(replayed, "ticks", 7)
    assert ids(table) == [1, 2, 3, 4]

    table.write(trades(spark, ticks, [(5, "2023-01-01T07:00:00Z", arrived)]), "append")
    assert ids(table) == [1, 2, 3, 4, 5]
    table.write(trades(spark, ticks, [(6, "2023-01-01T08:00:00Z", arrived)]), "overwrite_partitions")
    assert ids(table) == [2, 3, 6]


def finished_week(spark, path):
    """A ledger in which one week of the job was loaded on 9 January."""
    ledger = LedgerStore(spark, path)
    ledger.append(spark.createDataFrame(
        [(1, "RUNNING", "2023-01-09T00:00:00Z"), (2, "DONE", "2023-01-09T00:05:00Z")],
        "seq long, status string, at string").select(
        "seq", "status", F.lit("ticks-2023").alias("job_id"), F.lit("ticks").alias("dataset"),
        F.lit("2023-01-01T00:00:00Z").cast("timestamp").alias("range_start"),
        F.lit("2023-01-08T00:00:00Z").cast("timestamp").alias("range_end"),
        F.col("at").cast("timestamp").alias("event_at")))
    return ledger


def test_a_reload_cut_off_after_its_claim_is_repeated(spark, sf001, scratch, monkeypatch):
    tables = Tables(spark, sf001)
    ledger = finished_week(spark, f"{scratch}/ledger")
    target = DayPartitionedTable(spark, f"{scratch}/target", TRADE_SCHEMA)

    def watch():
        stream = spark.readStream.schema(tables.ticks.schema).parquet(f"{scratch}/landing")
        start_late_reload(spark, stream, tables.load_jobs, "ticks-2023", "ticks", target, ledger,
                          f"{scratch}/received", f"{scratch}/progress").awaitTermination()

    def state():
        return window_states(ledger.read()).first()

    def stopped(*args):
        raise RuntimeError("stopped before the outcome")

    symbol = tables.load_jobs.where("job_id = 'ticks-2023' AND dataset = 'ticks'").first()["source"]["symbol"]
    late = trades(spark, tables.ticks, [(1, "2023-01-03T00:00:00Z", "2023-01-10T00:00:00Z")])
    late = late.withColumn("symbol", F.lit(symbol or "AAA"))
    late.write.parquet(f"{scratch}/landing")
    with monkeypatch.context() as patch:
        patch.setattr(LedgerProgress, "record", stopped)
        with pytest.raises(Exception):
            watch()
    assert state()["status"] == "RUNNING"
    watch()
    assert (state()["status"], state()["done_src_row_count"], ids(target)) == ("DONE", 1, [1])

    # A row of a later batch with the same arrival time as the reload's last one.
    late.withColumn("tick_id", F.lit(2).cast("long")).write.mode("append").parquet(f"{scratch}/landing")
    watch()
    assert (state()["status"], state()["done_src_row_count"], ids(target)) == ("DONE", 2, [1, 2])


def test_out_of_window_rows_match_comparing_every_line_with_every_window(spark, sf001):
    windows = [(r["range_start"], r["range_end"]) for r in reports.window_spine(spark, sf001).where(
        "job_id = 'exports-2024' AND dataset = 'exports'").collect()]
    lines = Tables(spark, sf001).tick_exports.select(
        "line_id", "trade_timestamp", parse_timestamp_text("trade_timestamp").alias("parsed")).collect()
    expected = sorted(
        (lo, r["line_id"]) for r in lines for lo, hi in windows
        if r["trade_timestamp"] is not None and lo.strftime(BOUND) <= r["trade_timestamp"] < hi.strftime(BOUND)
        and (r["parsed"] is None or not lo <= r["parsed"] < hi))
    found = reports.out_of_window_rows(spark, sf001).collect()
    assert expected and sorted((r["range_start"], r["line_id"]) for r in found) == expected


def test_database_requests_fill_each_template(spark, sf001):
    jobs = {r["config_path"]: r["source"] for r in Tables(spark, sf001).load_jobs.collect()}
    rows = reports.jdbc_read_requests(spark, sf001).collect()
    assert rows
    for r in rows:
        source = jobs[r["config_path"]]
        assert r["range_end"].microsecond == 0
        assert r["sql"] == source["query_template"].replace(
            "{start}", r["range_start"].strftime(BOUND)).replace("{end}", r["range_end"].strftime(BOUND))
        assert r["has_password"] == (source["password"] is not None)
        assert r["driver"] == (source["driver"] or "org.postgresql.Driver")


def test_days_shared_by_overwriting_jobs(spark, sf001):
    jobs = {r["config_path"]: r for r in job_plans(Tables(spark, sf001).load_jobs).where(
        "write_mode = 'overwrite_partitions'").collect()}
    days = {}
    for path, job in jobs.items():
        first = job["plan_start"].date()
        last = (job["plan_end"] - timedelta(microseconds=1)).date()
        days[path] = {first + timedelta(i) for i in range((last - first).days + 1)}
    for r in reports.overwrite_partition_conflicts_day(spark, sf001).collect():
        own = days[r["config_path"]]
        others = set().union(*[days[p] for p in jobs if p != r["config_path"]
                               and jobs[p]["target"][1:4] == jobs[r["config_path"]]["target"][1:4]])
        assert (r["days"], r["shared_days"], r["foreign_days"]) == (len(own), 0, len(own & others))
