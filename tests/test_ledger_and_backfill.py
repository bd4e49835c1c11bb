"""Ledger folding and checks, control-table upserts, sinks and the backfill engine.

Every table here is small and made up for the test; the jobs, windows and
rows are invented to hit one rule each.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chunkwise.operators import control as C
from chunkwise.operators.backfill import BackfillOptions, run_job, run_until_done, retry_failed
from chunkwise.operators.ledger import (LedgerStore, ledger_current_state, ledger_integrity_check,
                                        window_attempt_history, window_load_durations)
from chunkwise.operators.sinks import DayPartitionedTable, TargetCatalog
from chunkwise.operators.windows import in_ranges
from chunkwise.tables import CONTROL_SCHEMA, LEDGER_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA

from test_plans import JOBS_SCHEMA, job


def d(*a):
    return dt.datetime(*a)


W = [(d(2024, 1, 1), d(2024, 1, 8)), (d(2024, 1, 8), d(2024, 1, 15)), (d(2024, 1, 15), d(2024, 1, 22)),
     (d(2024, 1, 22), d(2024, 1, 29)), (d(2024, 1, 29), d(2024, 2, 1))]


def event(seq, w, status, at, job_id="j", dataset="d", src=None, dst=None, err=None, fp="f"):
    return (seq, job_id, dataset, W[w][0], W[w][1], status, fp, src, dst, err, at)


# The five-window scenario: DONE; FAILED; RUNNING; RUNNING-FAILED-RUNNING-DONE; none.
SCENARIO = [
    event(1, 0, "RUNNING", d(2024, 3, 1, 0, 0)), event(2, 0, "DONE", d(2024, 3, 1, 0, 5), src=3, dst=3),
    event(3, 1, "RUNNING", d(2024, 3, 1, 1)), event(4, 1, "FAILED", d(2024, 3, 1, 1, 1), err="boom\nline 2"),
    event(5, 2, "RUNNING", d(2024, 3, 1, 2)),
    event(6, 3, "RUNNING", d(2024, 3, 1, 3)), event(7, 3, "FAILED", d(2024, 3, 1, 3, 1), err="first"),
    event(8, 3, "RUNNING", d(2024, 3, 1, 4)), event(9, 3, "DONE", d(2024, 3, 1, 3, 59), src=2, dst=2),
    event(10, 0, "DONE", d(2024, 3, 2), job_id="other", src=9, dst=9),
    event(11, 0, "DONE", d(2024, 3, 2), dataset="other", src=9, dst=9),
]


def ledger_df(spark, events=SCENARIO):
    return spark.createDataFrame(events, LEDGER_SCHEMA)


def test_current_state(spark):
    rows = {(r["job_id"], r["dataset"], r["range_start"]): r
            for r in ledger_current_state(ledger_df(spark)).collect()}

    def w(i):
        return rows[("j", "d", W[i][0])]

    assert [w(i)["status"] for i in range(4)] == ["DONE", "FAILED", "RUNNING", "DONE"]
    assert w(3)["last_error"] == "first" and w(3)["src_row_count"] == 2
    assert w(1)["last_error"] == "boom\nline 2" and w(1)["finished_at"] == d(2024, 3, 1, 1, 1)
    assert w(2)["finished_at"] is None and w(2)["started_at"] == d(2024, 3, 1, 2)
    assert w(3)["started_at"] == d(2024, 3, 1, 4)
    assert len(rows) == 6


def test_history_durations_and_checks(spark, sf001):
    hist = {r["range_start"]: r for r in window_attempt_history(ledger_df(spark)).where("job_id = 'j' and dataset = 'd'").collect()}
    assert (hist[W[3][0]]["attempts"], hist[W[3][0]]["failures"], hist[W[3][0]]["done_events"]) == (2, 1, 1)
    durations = {r["seq"]: r["duration_us"] for r in window_load_durations(ledger_df(spark)).collect()}
    assert durations == {2: 300_000_000, 9: -60_000_000}
    from chunkwise.tables import Tables
    checks = {(r["seq"], r["rule"]) for r in ledger_integrity_check(ledger_df(spark), Tables(spark, sf001).load_jobs).collect()}
    assert (9, "clock behind") in checks
    assert (10, "outcome without claim") in checks and (10, "unconfigured job") in checks
    assert {rule for seq, rule in checks if seq == 2} == {"unconfigured job"}


def test_clock_check_spans_seq_ranges(spark):
    from chunkwise.operators.ledger import previous_in_ledger
    events = [(1, d(2024, 1, 1)), (5, d(2024, 1, 2)), (9, d(2024, 1, 1, 12)), (30, d(2024, 1, 3))]
    df = spark.createDataFrame(events, "seq long, event_at timestamp")
    got = {r["seq"]: r["prev_event_at"] for r in previous_in_ledger(df, "event_at", seq_range=4).collect()}
    assert got == {1: None, 5: d(2024, 1, 1), 9: d(2024, 1, 2), 30: d(2024, 1, 1, 12)}


def test_control_claim_and_outcomes(spark):
    control = spark.createDataFrame([
        ("j", "d", W[0][0], W[0][1], "DONE", "old", d(2024, 1, 9), d(2024, 1, 9), 3, 3, "kept"),
        ("j", "d", W[1][0], W[1][1], "FAILED", "old", None, None, 4, 5, "bad"),
        ("j", "d", W[2][0], W[2][1], "RUNNING", "old", d(2024, 1, 20), None, None, None, None),
        ("j", "d", W[3][0], W[3][1], "PENDING", None, None, None, None, None, None),
    ], CONTROL_SCHEMA)
    planned = spark.createDataFrame([("j", "d", s, e, "new") for s, e in W],
                                    "job_id string, dataset string, range_start timestamp, range_end timestamp, fingerprint string")
    claimed = {r["range_start"]: r for r in C.claim(control, planned).collect()}
    assert [claimed[s]["status"] for s, _ in W] == ["DONE", "RUNNING", "RUNNING", "RUNNING", "RUNNING"]
    assert [claimed[s]["claimed"] for s, _ in W] == [False, True, True, True, True]
    assert claimed[W[1][0]]["fingerprint"] == "new" and claimed[W[2][0]]["fingerprint"] == "old"
    assert claimed[W[1][0]]["src_row_count"] == 4 and claimed[W[1][0]]["last_error"] == "bad"
    again = {r["range_start"]: r["status"] for r in C.claim(C.claim(control, planned).drop("claimed"), planned).collect()}
    assert again == {s: claimed[s]["status"] for s, _ in W}
    outcomes = spark.createDataFrame([("j", "d", W[1][0], W[1][1], "FAILED", 7, 8, "again"),
                                      ("j", "d", W[4][0], W[4][1], "DONE", 1, 1, None)],
                                     "job_id string, dataset string, range_start timestamp, range_end timestamp, "
                                     "status string, src_row_count long, dst_row_count long, error string")
    claimed_df = C.claim(control, planned).drop("claimed")
    after = {r["range_start"]: r for r in C.record_outcomes(claimed_df, outcomes).collect()}
    assert after[W[1][0]]["status"] == "FAILED" and after[W[1][0]]["src_row_count"] == 4
    assert after[W[1][0]]["last_error"] == "again"
    assert after[W[4][0]]["status"] == "DONE" and after[W[4][0]]["src_row_count"] == 1


def tick(i, ts, price="1.5", symbol="ABC"):
    """A made-up tick row in the source schema of the tests."""
    return (i, symbol, "V", ts, None, Decimal(price), 1.0, "buy", ts, ["T"], None, None)


TICK_SCHEMA = ("tick_id long, symbol string, venue string, trade_timestamp timestamp, "
               "dispatcher_time timestamp, price decimal(30,10), volume double, side string, "
               "ingested_at timestamp, conditions array<string>, "
               "meta struct<order_ref:string,maker:boolean,fee:double>, note string")


def test_sinks(spark, scratch):
    table = DayPartitionedTable(spark, f"{scratch}/t", TRADE_SCHEMA)
    assert table.read().count() == 0
    from chunkwise.operators.normalize import STRICT
    first = STRICT.apply(spark.createDataFrame([tick(1, d(2024, 1, 1, 5)), tick(2, d(2024, 1, 2, 5))], TICK_SCHEMA))
    table.write(first, "append")
    table.write(first, "append")
    assert table.read().count() == 4
    replace = STRICT.apply(spark.createDataFrame([tick(3, d(2024, 1, 2, 6))], TICK_SCHEMA))
    table.write(replace, "overwrite_partitions")
    table.write(replace, "overwrite_partitions")
    assert sorted(r["tick_id"] for r in table.read().collect()) == [1, 1, 3]
    assert table.read([(int(d(2024, 1, 2).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6),
                        int(d(2024, 1, 3).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6))]).count() == 1
    with pytest.raises(ValueError):
        table.write(replace, "merge")


@pytest.fixture
def world(spark, scratch):
    """A made-up job over January 2024 in 7-day windows, with a source and stores."""
    jobs = spark.createDataFrame([job("jobs/j.yaml", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z")], JOBS_SCHEMA)
    rows = [tick(1, d(2024, 1, 1)), tick(2, d(2024, 1, 7, 23, 59, 59, 999999)), tick(3, d(2024, 1, 8)),
            tick(3, d(2024, 1, 8)),  # an exact repeat, loaded as it is
            tick(4, d(2024, 1, 16), price="12500000000.25"),  # does not fit decimal(18,8)
            tick(5, d(2024, 1, 23)), tick(6, d(2024, 1, 30)), tick(7, d(2024, 2, 1)), tick(8, d(1970, 1, 1))]
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    targets = TargetCatalog(spark, f"{scratch}/lake", TRADE_SCHEMA)
    ledger = LedgerStore(spark, f"{scratch}/ledger")
    control = C.ControlStore(spark, f"{scratch}/control")
    return jobs, {"ticks": ticks}, targets, ledger, control


def by_start(report):
    return {r["range_start"]: r for r in report.collect()}


def test_backfill_stops_at_first_failure_then_resumes(spark, world):
    jobs, rel, targets, ledger, control = world
    first = by_start(run_job(spark, jobs, "j", "d", rel, targets, ledger, control))
    assert [first[s]["status"] for s, _ in W] == ["DONE", "DONE", "FAILED", None, None]
    assert [first[s]["attempted"] for s, _ in W] == [True, True, True, False, False]
    assert (first[W[1][0]]["src_row_count"], first[W[1][0]]["dst_row_count"]) == (2, 2)
    assert first[W[2][0]]["src_row_count"] is None
    target = targets.table("lake.db.t")
    assert sorted(r["tick_id"] for r in target.read().collect()) == [1, 2, 3, 3]
    events = ledger.read().groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in events} == {"RUNNING": 3, "DONE": 2, "FAILED": 1}
    # A rerun skips DONE windows and stops again at the same window.
    second = by_start(run_job(spark, jobs, "j", "d", rel, targets, ledger, control))
    assert [second[s]["attempted"] for s, _ in W] == [False, False, True, False, False]
    assert second[W[0][0]]["src_row_count"] == 2
    # Without the bad row the rest loads, and a further run writes nothing.
    fixed = {"ticks": rel["ticks"].where("tick_id != 4")}
    third = by_start(run_job(spark, jobs, "j", "d", fixed, targets, ledger, control))
    assert [third[s]["status"] for s, _ in W] == ["DONE"] * 5
    assert third[W[2][0]]["src_row_count"] == 0 and third[W[2][0]]["dst_row_count"] == 0
    n_events = ledger.read().count()
    fourth = by_start(run_job(spark, jobs, "j", "d", fixed, targets, ledger, control))
    assert not any(r["attempted"] for r in fourth.values())
    assert ledger.read().count() == n_events
    assert sorted(r["tick_id"] for r in target.read().collect()) == [1, 2, 3, 3, 5, 6]


def test_count_mismatch_and_validation_off(spark, world):
    jobs, rel, targets, ledger, control = world
    target = targets.table("lake.db.t")
    from chunkwise.operators.normalize import STRICT
    # A stray row on a day the window does not write survives the overwrite.
    target.write(STRICT.apply(spark.createDataFrame([tick(99, d(2024, 1, 5))], TICK_SCHEMA)), "append")
    report = by_start(run_job(spark, jobs, "j", "d", rel, targets, ledger, control))
    assert report[W[0][0]]["status"] == "FAILED"
    assert (report[W[0][0]]["src_row_count"], report[W[0][0]]["dst_row_count"]) == (2, 3)
    err = ledger.read().where("status = 'FAILED'").first()["error"]
    assert err.startswith("Rowcount mismatch window=2024-01-01T00:00:00+00:00__2024-01-08T00:00:00+00:00 src 2 dst 3")
    assert report[W[1][0]]["attempted"] is False
    lax = by_start(run_job(spark, jobs, "j", "d", rel, targets, LedgerStore(spark, ledger.path + "2"), control,
                           BackfillOptions(validate_counts=False)))
    assert lax[W[0][0]]["status"] == "DONE" and lax[W[0][0]]["dst_row_count"] == 3


def test_batches_retries_and_skip_running(spark, world):
    jobs, rel, targets, ledger, control = world
    report = by_start(run_until_done(spark, jobs, "j", "d", rel, targets, ledger, windows_per_batch=2))
    assert [report[s]["status"] for s, _ in W] == ["DONE", "DONE", "FAILED", "DONE", "DONE"]
    retried = {r["range_start"]: r for r in retry_failed(spark, jobs, "j", "d", rel, targets, ledger, 3).collect()}
    assert list(retried) == [W[2][0]] and retried[W[2][0]]["failed_events"] == 3
    fresh = LedgerStore(spark, ledger.path + "-running")
    fresh.append(spark.createDataFrame([event(1, 0, "RUNNING", d(2024, 3, 1))], LEDGER_SCHEMA))
    skip = by_start(run_job(spark, jobs, "j", "d", rel, targets, fresh, control,
                            BackfillOptions(skip_running=True, stop="never")))
    assert skip[W[0][0]]["status"] == "RUNNING" and skip[W[0][0]]["attempted"] is False
    assert skip[W[1][0]]["status"] == "DONE"


def test_append_mode_duplicates_on_reload(spark, world, scratch):
    jobs, rel, _, ledger, control = world
    append_jobs = spark.createDataFrame(
        [job("jobs/a.yaml", "2024-01-01T00:00:00Z", "2024-01-15T00:00:00Z", write_mode="append")], JOBS_SCHEMA)
    targets = TargetCatalog(spark, f"{scratch}/lake-append", TRADE_SCHEMA)
    first = by_start(run_job(spark, append_jobs, "j", "d", rel, targets, ledger, control))
    assert first[W[1][0]]["dst_row_count"] == 2
    again = by_start(run_job(spark, append_jobs, "j", "d", rel, targets, ledger, control,
                             BackfillOptions(reload_done=True, windows=frozenset())))
    assert not any(r["attempted"] for r in again.values())
    starts = frozenset(int(s.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) for s, _ in W[:2])
    twice = by_start(run_job(spark, append_jobs, "j", "d", rel, targets, ledger, control,
                             BackfillOptions(reload_done=True, windows=starts, stop="never")))
    assert twice[W[1][0]]["status"] == "FAILED" and twice[W[1][0]]["dst_row_count"] == 4


def test_control_store_backfill(spark, world):
    jobs, rel, targets, ledger, control = world
    pg_jobs = jobs.withColumn("state_store", F.struct(F.lit("postgres").alias("type"), F.lit(None).cast("string").alias("dsn"),
                                                      F.lit(None).cast("string").alias("schema"), F.lit(None).cast("string").alias("table")))
    control.write(spark.createDataFrame([("j", "d", W[0][0], W[0][1], "DONE", "x", None, None, 7, 7, "old error")], CONTROL_SCHEMA))
    table = {r["range_start"]: r for r in run_job(spark, pg_jobs, "j", "d", rel, targets, ledger, control).collect()}
    assert table[W[0][0]]["src_row_count"] == 7 and table[W[0][0]]["last_error"] == "old error"
    assert table[W[1][0]]["status"] == "DONE" and table[W[2][0]]["status"] == "FAILED"
    assert W[3][0] not in table
    assert ledger.read().count() == 0
    assert all(c in TRADE_COLUMNS for c in targets.table("lake.db.t").read().columns)


def test_crash_after_claims_resumes_to_a_clean_result(spark, world, scratch):
    jobs, rel, targets, ledger, control = world
    fixed = {"ticks": rel["ticks"].where("tick_id != 4")}
    clean_targets = TargetCatalog(spark, f"{scratch}/lake-clean", TRADE_SCHEMA)
    clean = by_start(run_job(spark, jobs, "j", "d", fixed, clean_targets, LedgerStore(spark, f"{scratch}/l-clean"),
                             control))
    # A run that died after its claims: RUNNING events recorded, part of one day written twice.
    from chunkwise.operators.backfill import Backfill, LedgerProgress
    from chunkwise.operators.normalize import STRICT
    target = targets.table("lake.db.t")
    crashed = Backfill(spark, jobs, "j", "d", fixed, target, LedgerProgress(ledger))
    crashed.progress.claim(spark, crashed.job, crashed.plan())
    partial = STRICT.apply(fixed["ticks"].where("tick_id = 1"))
    target.write(partial.unionByName(partial), "append")
    resumed = by_start(run_job(spark, jobs, "j", "d", fixed, targets, ledger, control))
    assert all(r["attempted"] for r in resumed.values())
    for start, _ in W:
        assert (resumed[start]["status"], resumed[start]["src_row_count"], resumed[start]["dst_row_count"]) == (
            clean[start]["status"], clean[start]["src_row_count"], clean[start]["dst_row_count"])
    got = sorted(tuple(r) for r in target.read().collect())
    want = sorted(tuple(r) for r in clean_targets.table("lake.db.t").read().collect())
    assert got == want


def test_windows_after_the_stop_carry_no_counts(spark, world):
    jobs, rel, targets, ledger, control = world
    ledger.append(spark.createDataFrame([event(1, 4, "RUNNING", d(2024, 3, 1)),
                                         event(2, 4, "DONE", d(2024, 3, 1), src=9, dst=9)], LEDGER_SCHEMA))
    report = by_start(run_job(spark, jobs, "j", "d", rel, targets, ledger, control))
    last = report[W[4][0]]
    assert (last["status"], last["attempted"], last["src_row_count"]) == ("DONE", False, None)


def events_of(ledger):
    return [(r["range_start"], r["status"], r["error"]) for r in ledger.read().orderBy("seq").collect()]


def test_failing_write_is_recorded_and_raised(spark, world, monkeypatch):
    jobs, rel, targets, ledger, control = world

    def broken(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(DayPartitionedTable, "write", broken)
    with pytest.raises(OSError, match="disk full"):
        run_job(spark, jobs, "j", "d", rel, targets, ledger, control, BackfillOptions(windows_per_batch=1))
    assert events_of(ledger) == [(W[0][0], "RUNNING", None), (W[0][0], "FAILED", "OSError: disk full")]


class Source:
    """A source that notes what it is asked for and fails, or returns a stray row, where told."""

    def __init__(self, ticks, fails_at=None, strays_at=None):
        self.ticks, self.fails_at, self.strays_at, self.asked = ticks, fails_at, strays_at, []

    def __call__(self, ranges):
        self.asked.append(ranges)
        holds = lambda at: at is not None and any(lo <= micros(at) < hi for lo, hi in ranges)
        if holds(self.fails_at):
            raise ConnectionError("source read interrupted")
        rows = self.ticks.where(in_ranges(F.col("trade_timestamp"), ranges))
        return rows.unionByName(self.ticks.where("tick_id = 7")) if holds(self.strays_at) else rows


def micros(at):
    return int(at.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


@pytest.mark.parametrize("per_batch,reads", [(1, 2), (60, 4)])
def test_failing_read_is_recorded_for_its_window_and_raised(spark, world, per_batch, reads):
    jobs, rel, targets, ledger, control = world
    source = Source(rel["ticks"], fails_at=W[1][0])
    with pytest.raises(ConnectionError, match="source read interrupted"):
        run_job(spark, jobs, "j", "d", {"ticks": source}, targets, ledger, control, BackfillOptions(windows_per_batch=per_batch))
    assert events_of(ledger) == [
        (W[0][0], "RUNNING", None), (W[0][0], "DONE", None),
        (W[1][0], "RUNNING", None), (W[1][0], "FAILED", "ConnectionError: source read interrupted")]
    assert len(source.asked) == reads


@pytest.mark.parametrize("stop", ["batch", "never"])
def test_one_failing_read_fails_one_window_of_a_batch(spark, world, stop):
    jobs, rel, targets, ledger, control = world
    source = Source(rel["ticks"].where("tick_id != 4"), fails_at=W[1][0])
    with pytest.raises(ConnectionError):
        run_job(spark, jobs, "j", "d", {"ticks": source}, targets, ledger, control, BackfillOptions(stop=stop))
    final = {r["range_start"]: r["status"] for r in ledger_current_state(ledger.read()).collect()}
    assert [final[s] for s, _ in W] == ["DONE", "FAILED", "DONE", "DONE", "DONE"]
    assert sorted(r["tick_id"] for r in targets.table("lake.db.t").read().collect()) == [1, 2, 5, 6]


@pytest.mark.parametrize("stop", ["window", "batch"])
def test_a_batch_reads_its_source_once(spark, world, stop):
    jobs, rel, targets, ledger, control = world
    source = Source(rel["ticks"].where("tick_id != 4"))
    run_job(spark, jobs, "j", "d", {"ticks": source}, targets, ledger, control, BackfillOptions(stop=stop))
    assert source.asked == [[(micros(W[0][0]), micros(W[4][1]))]]


@pytest.mark.parametrize("stop,loaded", [("window", [1, 2]), ("never", [1, 2, 5, 6])])
def test_a_row_outside_its_window_fails_the_window_before_anything_is_written(spark, world, stop, loaded):
    jobs, rel, targets, ledger, control = world
    source = Source(rel["ticks"].where("tick_id != 4"), strays_at=W[1][0])
    report = by_start(run_job(spark, jobs, "j", "d", {"ticks": source}, targets, ledger, control, BackfillOptions(stop=stop)))
    assert report[W[1][0]]["status"] == "FAILED"
    assert "outside the window" in ledger.read().where("status = 'FAILED'").first()["error"]
    assert sorted(r["tick_id"] for r in targets.table("lake.db.t").read().collect()) == loaded


def test_row_arriving_between_check_and_read_is_loaded_and_counted(spark, world, monkeypatch):
    from chunkwise.operators.backfill import Backfill, LedgerProgress
    jobs, rel, targets, ledger, control = world
    relations = {"ticks": rel["ticks"].where("tick_id != 4")}
    run = Backfill(spark, jobs, "j", "d", relations, targets.table("lake.db.t"), LedgerProgress(ledger))
    claim = run.progress.claim

    def claim_then_arrive(*args):
        claim(*args)
        late = spark.createDataFrame([tick(50, d(2024, 1, 3))], TICK_SCHEMA)
        relations["ticks"] = relations["ticks"].unionByName(late)

    monkeypatch.setattr(run.progress, "claim", claim_then_arrive)
    first = by_start(run.run())[W[0][0]]
    assert (first["status"], first["src_row_count"], first["dst_row_count"]) == ("DONE", 3, 3)


def test_retry_ends_with_a_failed_window_of_an_older_plan(spark, world):
    jobs, rel, targets, ledger, control = world
    older = ("j", "d", W[2][0], d(2024, 1, 25))
    ledger.append(spark.createDataFrame([
        (1, *older, "FAILED", "f", None, None, "older plan", d(2024, 3, 1)),
        event(2, 2, "FAILED", d(2024, 3, 1), err="newer plan")], LEDGER_SCHEMA))
    retried = retry_failed(spark, jobs, "j", "d", rel, targets, ledger, 2).collect()
    assert [(r["range_end"], r["failed_events"]) for r in retried] == [(W[2][1], 2)]
