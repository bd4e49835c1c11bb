"""Values of the reports, compared with plain Python over the same tables.

Plans, states and counts are worked out here from the tables' rows alone, on
the smallest data and on the small tables with nulls and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from chunkwise import reports

UTC = dt.timezone.utc
JOB = ("ticks-2023", "ticks")


class Data:
    """The tables of one folder as Python rows, with plans and states of its jobs."""

    def __init__(self, folder: str):
        self.folder = folder
        self.jobs = {}
        for row in self.rows("load_jobs"):
            if (plan := self.plan(row)) is not None:
                self.jobs[row["job_id"] or row["legacy_job_id"], row["dataset"]] = (row, plan)
        self.ledger = sorted(self.rows("load_ledger"), key=lambda e: e["seq"])

    def rows(self, table: str) -> list[dict]:
        found = pq.read_table(os.path.join(self.folder, f"{table}.parquet")).to_pylist()
        return [{k: v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
                 for k, v in r.items()} for r in found]

    @staticmethod
    def plan(row: dict) -> list[tuple] | None:
        """Windows of a configuration, or None if it cannot run."""
        w, template = row["windowing"], row["source"]["query_template"]
        days = "7" if w["chunk_days"] is None else w["chunk_days"].strip(" ")
        try:
            start, end = (dt.datetime.fromisoformat(w[k][:-1]) for k in ("start", "end") if w[k].endswith("Z"))
            step = int(days)
        except (ValueError, TypeError):
            return None
        rest = (template or "").replace("{start}", "").replace("{end}", "")
        bad_template = row["source"]["type"] == "jdbc" and (
            not template or "{start}" not in template or "{end}" not in template or re.search("[{}]", rest))
        if (step <= 0 or start >= end or w["mode"] != "monthly_chunks" or bad_template or row["dataset"] is None
                or (row["job_id"] or row["legacy_job_id"]) is None
                or row["target"]["write_mode"] not in (None, "append", "overwrite_partitions")):
            return None
        found, at = [], start.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        while at < end:
            month = (at.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
            stop = min(at + dt.timedelta(days=step), month, end)
            found.append((at, stop))
            at = stop
        return found

    def states(self, job: tuple[str, str]) -> dict[tuple, dict]:
        """The last event of each window of a job."""
        return {(e["range_start"], e["range_end"]): e for e in self.ledger if (e["job_id"], e["dataset"]) == job}

    def source(self, job: tuple[str, str]) -> list[dict]:
        symbol = self.jobs[job][0]["source"]["symbol"]
        return [r for r in self.ticks if symbol is None or r["symbol"] == symbol]

    def by_window(self, job: tuple[str, str]) -> dict[tuple, list[dict]]:
        found = {w: [] for w in self.jobs[job][1]}
        for r in self.source(job):
            for w in found:
                if r["trade_timestamp"] is not None and w[0] <= r["trade_timestamp"] < w[1]:
                    found[w].append(r)
        return found

    @property
    def ticks(self) -> list[dict]:
        if not hasattr(self, "_ticks"):
            self._ticks = self.rows("ticks")
        return self._ticks


def fits(value, digits: int) -> bool | None:
    """Whether a number fits a decimal with 8 places and ``digits`` in all; None for nulls and NaN."""
    if value is None or value != value:
        return None
    rounded = Decimal(repr(value) if isinstance(value, float) else value).quantize(Decimal("1e-8"), ROUND_HALF_UP)
    return abs(rounded) < Decimal(10) ** (digits - 8)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root) -> Data:
    return Data(os.path.join(data_root, request.param))


def values(df, *columns: str) -> Counter:
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def test_windows_to_load(spark, data):
    states, held = data.states(JOB), data.by_window(JOB)
    pending = {w: states[w]["status"] if w in states else "NEW" for w in held if w not in states or states[w]["status"] != "DONE"}
    assert values(reports.backfill_dry_run(spark, data.folder), "range_start", "range_end", "pending_reason", "src_row_count") == Counter(
        (*w, reason, len(held[w])) for w, reason in pending.items())
    assert values(reports.pending_window_rows(spark, data.folder), "range_start", "range_end", "tick_id", "ingested_at") == Counter(
        (*w, r["tick_id"], r["ingested_at"]) for w in pending for r in held[w])


def test_transformed_counts_leave_out_rows_without_a_price(spark, data):
    assert values(reports.custom_transform(spark, data.folder), "range_start", "src_row_count") == Counter(
        (w[0], sum(fits(r["price"], 18) is True for r in rows)) for w, rows in data.by_window(JOB).items())


def test_estimated_distinct_ids(spark, data):
    found = {r["range_start"]: r for r in reports.approx_distinct_ticks_per_window(spark, data.folder).collect()}
    held = {w[0]: rows for w, rows in data.by_window(JOB).items() if rows}
    assert found.keys() == held.keys()
    for start, rows in held.items():
        exact = len({r["tick_id"] for r in rows})
        assert found[start]["rows_total"] == len(rows) and abs(found[start]["distinct_ticks"] - exact) <= 0.05 * exact


def test_late_rows_of_finished_windows(spark, data):
    want = Counter()
    for job, (config, plan) in data.jobs.items():
        if config["state_store"]["type"] != "ledger" or config["source"]["type"] != "jdbc":
            continue
        states, held = data.states(job), data.by_window(job)
        for w in plan:
            if w in states and states[w]["status"] == "DONE":
                events = [e for e in data.ledger if (e["job_id"], e["dataset"], e["range_start"], e["range_end"]) == (*job, *w)]
                done = max(e["seq"] for e in events if e["status"] == "DONE")
                claims = [e for e in events if e["status"] == "RUNNING" and e["seq"] < done]
                late = [r["ingested_at"] for r in held[w] if claims and r["ingested_at"] > claims[-1]["event_at"]]
                if late:
                    want[*job, *w, claims[-1]["event_at"], len(late), max(late)] += 1
    assert values(reports.late_rows_after_done(spark, data.folder), "job_id", "dataset", "range_start", "range_end", "read_at",
                  "late_row_count", "last_ingested_at") == want


def test_windows_without_rows(spark, data):
    lines = [r[0] for r in reports.normalize_exports(spark, data.folder).select("trade_timestamp").collect() if r[0]]
    want = Counter()
    for job, (config, plan) in data.jobs.items():
        if config["source"]["type"] == "jdbc":
            want.update((*job, *w) for w, rows in data.by_window(job).items() if not rows)
        else:
            want.update((*job, *w) for w in plan if not any(w[0] <= t < w[1] for t in lines))
    assert values(reports.empty_windows(spark, data.folder), "job_id", "dataset", "range_start", "range_end") == want


def test_control_windows_still_to_load(spark, data):
    control = {(r["job_id"], r["dataset"], r["range_start"], r["range_end"]): r["status"] for r in data.rows("load_control")}
    want = Counter((*job, *w, control.get((*job, *w))) for job, (config, plan) in data.jobs.items()
                   if config["state_store"]["type"] == "postgres" for w in plan if control.get((*job, *w)) != "DONE")
    assert values(reports.control_pending_windows(spark, data.folder), "job_id", "dataset", "range_start", "range_end",
                  "control_status") == want


def test_required_columns(spark, data):
    found = {r["config_path"]: r for r in reports.required_columns(spark, data.folder).collect()}
    assert found.keys() == {config["config_path"] for config, _ in data.jobs.values()}
    for config, _ in data.jobs.values():
        names = pq.read_schema(os.path.join(data.folder, f"{config['source']['relation']}.parquet")).names
        wanted = config["target"]["timestamp_column"] or "trade_timestamp"
        row = found[config["config_path"]]
        assert row["available"] == sorted(names)
        assert (row["missing"], row["ok"]) == (([], True) if wanted in names else ([wanted], False))


def test_months_shared_by_windows_of_an_overwriting_job(spark, data):
    want = Counter()
    for job, (config, plan) in data.jobs.items():
        if config["target"]["write_mode"] != "append":
            months = Counter(w[0].replace(day=1) for w in plan)
            want.update((*job, m, n) for m, n in months.items() if n > 1)
    assert values(reports.overwrite_partition_conflicts(spark, data.folder), "job_id", "dataset", "partition_start",
                  "window_count") == want


def test_finished_windows_with_another_fingerprint(spark, data):
    current = {tuple(r)[:4]: r["fingerprint"] for r in reports.extraction_fingerprint(spark, data.folder).collect()}
    control = {(r["job_id"], r["dataset"], r["range_start"], r["range_end"]): r for r in data.rows("load_control")}
    want = Counter()
    for key, fingerprint in current.items():
        if data.jobs[key[:2]][0]["state_store"]["type"] == "ledger":
            states = data.states(key[:2])
            if key[2:] not in states or states[key[2:]]["status"] != "DONE":
                continue
            recorded = states[key[2:]]["fingerprint"]
        elif key in control and control[key]["status"] == "DONE":
            recorded = control[key]["fingerprint"]
        else:
            continue
        if recorded != fingerprint:
            want[*key, recorded, fingerprint] += 1
    assert values(reports.fingerprint_drift(spark, data.folder), "job_id", "dataset", "range_start", "range_end",
                  "recorded_fingerprint", "current_fingerprint") == want


def test_rejected_ticks(spark, data):
    want = Counter()
    for r in data.ticks:
        if fits(r["price"], 18) is False:
            want[r["tick_id"], "price out of range"] += 1
        elif fits(r["volume"], 26) is False:
            want[r["tick_id"], "volume out of range"] += 1
    found = reports.normalize_quarantine(spark, data.folder).where("source = 'ticks'")
    assert values(found, "row_id", "reason") == want


def test_price_quantiles_have_their_rank(spark, data):
    prices = defaultdict(list)
    for r in data.ticks:
        if fits(r["price"], 18) and r["trade_timestamp"] is not None:
            month = r["trade_timestamp"].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
            prices[r["symbol"], month].append(r["price"].quantize(Decimal("1e-8"), ROUND_HALF_UP))
    found = {(r["symbol"], r["month_start"]): r for r in reports.approx_price_quantiles(spark, data.folder).collect()}
    assert found.keys() == prices.keys()
    for key, held in prices.items():
        held.sort()
        n = len(held)
        assert found[key]["n"] == n
        for name, percent in (("p50", 50), ("p99", 99)):
            ranks = [i for i, p in enumerate(held, 1) if p == found[key][name]]
            assert ranks and min(abs(i - -(-percent * n // 100)) for i in ranks) <= 0.01 * n


def test_export_files(spark, data):
    parsed = {r["line_id"]: r for r in reports.normalize_exports(spark, data.folder).collect()}
    files = defaultdict(list)
    for r in data.rows("tick_exports"):
        files[r["export_file"]].append(r)
    want = Counter()
    for name, lines in files.items():
        times = [t for r in lines if (t := parsed[r["line_id"]]["trade_timestamp"]) is not None]
        bad = [sum(parsed[r["line_id"]][c] is None for r in lines) for c in ("trade_timestamp", "price", "volume")]
        distinct = {tuple(v for k, v in r.items() if k != "line_id") for r in lines}
        want[name, len(lines), len(distinct), *bad, min(times, default=None), max(times, default=None)] += 1
    assert values(reports.export_file_quality(spark, data.folder), "export_file", "lines", "distinct_lines", "bad_time",
                  "bad_price", "bad_volume", "first_time", "last_time") == want
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    assert values(reports.file_window_scan(spark, data.folder), "line_id", "event_time") == Counter(
        (i, r["trade_timestamp"]) for i, r in parsed.items() if r["trade_timestamp"] and lo <= r["trade_timestamp"] < hi)


def test_months_of_the_source_that_can_go(spark, data):
    frozen = lambda v: tuple(map(frozen, v)) if isinstance(v, (list, tuple)) else v
    rows = lambda df: Counter(frozen(tuple(r)) for r in df.collect())
    source = rows(reports.normalize_trades(spark, data.folder))
    target = rows(reports.Tables(spark, data.folder).target_trades)
    month = lambda t: t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r, n in source.items():
        want[month(r[3])][0] += n
        want[month(r[3])][1] += max(0, n - target[r])
    for r in data.ticks:
        want[month(r["trade_timestamp"])][2] += fits(r["price"], 18) is False or fits(r["volume"], 26) is False
    control = {(r["job_id"], r["dataset"], r["range_start"], r["range_end"]): r["status"] for r in data.rows("load_control")}
    for job, (config, plan) in data.jobs.items():
        if [config["target"][k] for k in ("catalog", "database", "table")] != ["lake", "market", "trades"]:
            continue
        for w in plan:
            status = (data.states(job).get(w, {}).get("status") if config["state_store"]["type"] == "ledger"
                      else control.get((*job, *w)))
            if month(w[0]) in want:
                want[month(w[0])][3] += status != "DONE"
    found = {r["month_start"]: tuple(r)[1:] for r in reports.source_retirement_check(spark, data.folder).collect()}
    assert found == {m: (*c, not any(c[1:])) for m, c in want.items()}
