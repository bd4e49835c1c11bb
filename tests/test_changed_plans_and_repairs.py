"""Balanced read ranges, changed plans, repairs, control-table imports and admission.

All jobs, windows and rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from chunkwise.operators.backfill import run_job
from chunkwise.operators.control_import import import_control_table
from chunkwise.operators.ledger import LedgerStore
from chunkwise.operators.normalize import STRICT
from chunkwise.operators.replan import load_changed_plan, repair_finished_windows
from chunkwise.operators.sinks import DayPartitionedTable
from chunkwise.operators.windows import without
from chunkwise.plans.read_ranges import balanced_ranges
from chunkwise.tables import CONTROL_SCHEMA, LEDGER_SCHEMA, TRADE_SCHEMA, WINDOW_KEY

from test_ledger_and_backfill import TICK_SCHEMA, W, d, event, micros, tick, world
from test_plans import JOBS_SCHEMA, job

KEY_SCHEMA = "job_id string, dataset string, range_start timestamp, range_end timestamp"


@pytest.mark.parametrize("parts", [1, 7, 64])
def test_read_ranges_are_balanced_and_complete(spark, parts):
    rng = random.Random(parts)
    times = [rng.randrange(micros(W[0][0]), micros(W[1][1])) for _ in range(300)]
    times += [micros(d(2024, 1, 3, 5)) + rng.randrange(40) for _ in range(400)]  # a burst within microseconds
    times += [micros(W[3][0])] * 300 + [micros(W[3][1]) - 1]  # many rows of one instant; the third window is empty
    spine = spark.createDataFrame([("j", "d", *w) for w in W], KEY_SCHEMA)
    rows = spark.createDataFrame([(t,) for t in times], "us long").withColumn("ts", F.timestamp_micros("us")).join(
        spine, (F.col("ts") >= F.col("range_start")) & (F.col("ts") < F.col("range_end")))
    most = -(-len(times) // parts)
    found = {}
    for r in balanced_ranges(spine, rows, parts).orderBy("read_start").collect():
        found.setdefault((r["range_start"], r["range_end"]), []).append((micros_of(r["read_start"]), micros_of(r["read_end"]), r["row_count"]))
    assert found.keys() == set(W)
    for (start, end), ranges in found.items():
        assert [r[0] for r in ranges] == [micros(start)] + [r[1] for r in ranges[:-1]] and ranges[-1][1] == micros(end)
        for lo, hi, n in ranges:
            held = [t for t in times if lo <= t < hi]
            assert len(held) == n and (n <= most or len(set(held)) == 1)
        assert all(a[2] + b[2] > most for a, b in zip(ranges, ranges[1:]))


def micros_of(at):
    return micros(at) + at.microsecond


def test_uncovered_times():
    assert without([(0, 10)], [(2, 4), (3, 6), (9, 20)]) == [(0, 2), (6, 9)]
    assert without([(0, 10)], []) == [(0, 10)] and without([(0, 10)], [(0, 5), (5, 10)]) == []
    assert without([(0, 10), (20, 30)], [(5, 25)]) == [(0, 5), (25, 30)]


def loaded(spark, *ticks):
    return STRICT.apply(spark.createDataFrame(list(ticks), TICK_SCHEMA))


def test_replacing_times_keeps_the_rest_of_a_day_and_empties_others(spark, scratch):
    table = DayPartitionedTable(spark, f"{scratch}/t", TRADE_SCHEMA)
    table.write(loaded(spark, tick(1, d(2024, 1, 1, 5)), tick(2, d(2024, 1, 1, 18)), tick(3, d(2024, 1, 2, 1)),
                       tick(4, d(2024, 1, 3, 1))), "append")
    table.replace_times(loaded(spark, tick(5, d(2024, 1, 1, 13))), [(micros(d(2024, 1, 1, 12)), micros(d(2024, 1, 3)))])
    assert sorted(r["tick_id"] for r in table.read().collect()) == [1, 4, 5]
    assert table.read([(micros(d(2024, 1, 2)), micros(d(2024, 1, 3)))]).count() == 0
    table.write(loaded(spark, tick(6, d(2024, 1, 2, 9))), "overwrite_partitions")
    assert sorted(r["tick_id"] for r in table.read().collect()) == [1, 4, 5, 6]


def test_changed_plan_loads_only_uncovered_times(spark, world):
    jobs, rel, targets, ledger, control = world
    longer = spark.createDataFrame([job("jobs/j.yaml", "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z", "10")], JOBS_SCHEMA)
    noon = (d(2024, 1, 22), d(2024, 1, 23, 12))  # a finished window that ends within a day
    ledger.append(spark.createDataFrame([
        event(1, 0, "DONE", d(2024, 3, 1)), event(2, 1, "DONE", d(2024, 3, 1)), event(3, 1, "PENDING", d(2024, 3, 1)),
        (4, "j", "d", *noon, "DONE", "f", 1, 1, None, d(2024, 3, 1))], LEDGER_SCHEMA))
    target = targets.table("lake.db.t")
    target.write(loaded(spark, tick(90, d(2024, 1, 2)), tick(91, d(2024, 1, 8, 3)), tick(92, d(2024, 1, 23, 6)),
                        tick(93, d(2024, 1, 23, 18)), tick(94, d(2024, 1, 25))), "append")
    found = {r["range_start"]: tuple(r)[4:] for r in load_changed_plan(spark, longer, "j", "d", rel, targets, ledger).collect()}
    # Ticks 1 and 2 and 5 lie in covered times; 3 (twice), 4 and 6 are loaded.
    assert found == {d(2024, 1, 1): (4, 2, 3), d(2024, 1, 11): (1, 1, 1), d(2024, 1, 21): (2, 1, 2), d(2024, 1, 31): (0, 0, 0)}
    kept = sorted(r["tick_id"] for r in target.read().collect())
    assert kept == [3, 3, 4, 6, 90, 92]
    events = ledger.read().count()
    again = load_changed_plan(spark, longer, "j", "d", rel, targets, ledger)
    assert again.where("loaded_rows > 0").count() == 0 and ledger.read().count() == events
    assert sorted(r["tick_id"] for r in target.read().collect()) == kept


def test_repair_loads_only_windows_that_differ(spark, world):
    jobs, rel, targets, ledger, control = world
    good = {"ticks": rel["ticks"].where("tick_id != 4")}
    run_job(spark, jobs, "j", "d", good, targets, ledger)
    assert repair_finished_windows(spark, jobs, "j", "d", good, targets, ledger).count() == 0
    target = targets.table("lake.db.t")
    # One row lost and another doubled: the counts still agree.
    target.write(loaded(spark, tick(1, d(2024, 1, 1)), tick(1, d(2024, 1, 1))), "overwrite_partitions")
    target.replace_times(loaded(spark), [(micros(d(2024, 1, 7)), micros(d(2024, 1, 8)))])
    before = ledger.read().count()
    row, = repair_finished_windows(spark, jobs, "j", "d", good, targets, ledger).collect()
    assert tuple(row)[2:] == (*W[0], 1, 1, "DONE", 2, 2)
    assert ledger.read().count() == before + 2
    assert sorted(r["tick_id"] for r in target.read().collect()) == [1, 2, 3, 3, 5, 6]
    assert repair_finished_windows(spark, jobs, "j", "d", good, targets, ledger).count() == 0


def test_control_rows_come_back_from_the_ledger_as_they_were(spark, scratch):
    states = itertools.product(("PENDING", "RUNNING", "DONE", "FAILED"), (None, "f"), ((None, None), (3, None), (4, 5)),
                               (None, "first\nsecond"))
    rows = [("j", "d", d(2020, 1, 1) + dt.timedelta(days=i), d(2020, 1, 2) + dt.timedelta(days=i), status, fp, None,
             d(2024, 1, 1), *counts, error) for i, (status, fp, counts, error) in enumerate(states)]
    known = ("j", "d", *W[0], "DONE", "old", None, None, 9, 9, None)
    ledger = LedgerStore(spark, f"{scratch}/ledger")
    ledger.append(spark.createDataFrame([event(7, 0, "FAILED", d(2024, 3, 1), err="kept")], LEDGER_SCHEMA))
    control = spark.createDataFrame(rows + [known], CONTROL_SCHEMA)
    columns = [*WINDOW_KEY, "status", "fingerprint", "src_row_count", "dst_row_count", "last_error"]
    found = {tuple(r) for r in import_control_table(control, ledger).select(*columns).collect()}
    assert {r for r in found if r[2] != W[0][0]} == {r[:6] + r[8:] for r in rows}
    assert [r[4:] for r in found if r[2] == W[0][0]] == [("FAILED", None, None, None, "kept")]
    events = ledger.read().orderBy("seq").collect()
    assert len({r["seq"] for r in events}) == len(events) and events[0]["seq"] == 7
    last: dict = {}
    for r in events[1:]:
        assert r["status"] not in ("DONE", "FAILED") or last[r["range_start"]] == "RUNNING"
        last[r["range_start"]] = r["status"]
    import_control_table(control, ledger)
    assert ledger.read().count() == len(events)
