"""Conversation repair compared with a search over all edits.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from chunkwise.llm import conversations as C


def all_edits(rows: list[tuple], inserts: int) -> tuple:
    """The cheapest edits by trying every sequence, ties by ASCII order: cost, edits, repaired rows."""
    best = None

    def go(at: int, state: int, cost: int, audit: str, out: tuple, left: int) -> None:
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and state in (C.START, C.ANSWERED):
            best = min(best or (cost, audit, out), (cost, audit, out))
        role = C.NEXT_ROLE[state]
        if left:
            go(at, C.AFTER[state, role[0]], cost + 3, audit + "I", out + ((role, ""),), left - 1)
        if at < len(rows):
            given, text, fault = rows[at]
            go(at + 1, state, cost + 4, audit + "D", out, left)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                if (state, given[:1]) in C.AFTER:
                    go(at + 1, C.AFTER[state, given[:1]], cost + extra, audit + "K", out + ((given, text),), left)
                go(at + 1, C.AFTER[state, role[0]], cost + 3 + extra, audit + "R", out + ((role, text),), left)

    go(0, C.START, 0, "", (), inserts)
    return best


def repaired(rows: list[tuple]) -> tuple:
    out: list[tuple] = []
    repair = C.Repair(lambda edit, row: out.append((edit, row)))
    for row in rows:
        repair.add(*row)
    cost = repair.finish()
    return cost, "".join(e for e, _ in out), tuple(row for _, row in out if row is not None)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(4)
    for _ in range(700):
        rows = [(rng.choice(("user", "assistant", "user", "assistant", "system", " ")), f"t{i}",
                 rng.choice((None, None, None, "blank", "duplicate", "truncated"))) for i in range(rng.randint(1, 6))]
        assert repaired(rows) == all_edits(rows, 4), rows


def test_memory_follows_what_is_undecided():
    rng = random.Random(5)
    repair = C.Repair(lambda edit, row: None)
    most = 0
    for i in range(20_000):
        role = rng.choice(("user", "assistant")) if i % 9 == 0 else ("user", "assistant")[i % 2]
        repair.add(role, "x", "truncated" if rng.random() < 0.1 else None)
        most = max(most, repair.undecided)
    assert most < 50


SCHEMA = "conv_id long, turn long, role string, text string, edit string, place int, seen boolean"
ROWS = [
    (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."),
    (2, 0, "assistant", "Begins wrongly."), (2, 3, "user", "cut off"), (2, 3, "user", "cut off"), (2, 5, "assistant", " "),
    (None, None, None, "No role."), (None, 7, "assistant", "Fine."),
    (3, 0, "system", None),
    (4, 0, "user", "Again."), (4, 1, "assistant", "Word " * 30_000 + "."), (4, 2, "user", "Again."), (4, 3, "assistant", "End!"),
]


def by_id(rows: list) -> dict:
    found: dict = {}
    for r in rows:
        found.setdefault(r.conv_id, []).append(r)
    return found


def table(spark, rows):
    return spark.createDataFrame([r + ("x", 1, True) for r in rows], SCHEMA)


def test_report_and_repaired_rows_agree(spark):
    given = table(spark, ROWS).repartition(5)
    report = {r.conv_id: r for r in C.repair_report(given).collect()}
    edits = by_id(C.repair_conversations(given).collect())
    assert report.keys() == edits.keys() == {1, 2, 3, 4, None}
    for conv_id, r in report.items():
        found = sorted(edits[conv_id], key=lambda e: e.place)
        assert "".join(e.edit for e in found) == r.audit
        text = "\n".join(f"{e.role}:{e.text}" for e in found if e.role is not None)
        assert hashlib.sha256(text.encode()).hexdigest() == r.repaired_sha256


def test_faults_are_counted(spark):
    report = {r.conv_id: tuple(r)[1:8] for r in C.repair_report(table(spark, ROWS)).collect()}
    assert report[1] == (0, 0, 0, 0, 0, 0, "KK")
    # An answer to nothing, then a cut-off question twice, then a blank row.
    assert report[2] == (3, 1, 1, 1, 1, 15, "IKDDD")
    assert report[3] == (0, 1, 0, 0, 0, 4, "D")
    assert report[4] == (0, 0, 1, 0, 0, 7, "KKDIK")
    assert report[None] == (0, 0, 0, 0, 1, 3, "RK")


def test_repeated_rows_far_apart_are_found_once_each(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], "Same.") for t in range(40)]
    assert tuple(C.repair_report(table(spark, rows)).first())[2:5] == (0, 38, 0)


def test_empty_table(spark):
    assert C.repair_report(table(spark, [])).collect() == C.repair_conversations(table(spark, [])).collect() == []
