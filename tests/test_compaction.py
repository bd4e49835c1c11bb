"""The compacted ledger against the full one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chunkwise import reports
from chunkwise.operators.compaction import CompactedLedger, compact
from chunkwise.operators.ledger import ledger_current_state
from chunkwise.tables import LEDGER_SCHEMA, Tables

YEAR_2024 = 1_704_067_200_000_000


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("keep_from_us", [0, YEAR_2024, 4 * YEAR_2024])
def test_states_stay_and_a_second_compaction_changes_nothing(spark, sf001, scratch, keep_from_us):
    ledger = Tables(spark, sf001).load_ledger
    once = compact(ledger, keep_from_us, f"{scratch}/once")
    assert rows(once.current_state()) == rows(ledger_current_state(ledger))
    folded = once.snapshots().agg(F.sum("folded_events")).first()[0] or 0
    assert folded + once.events().count() == ledger.count()
    assert once.max_seq() == ledger.agg(F.max("seq")).first()[0]
    twice = compact(once.events(), keep_from_us, f"{scratch}/twice", once.snapshots())
    assert rows(twice.snapshots()) == rows(once.snapshots())
    assert rows(twice.events()) == rows(once.events())


def test_snapshots_are_the_state_of_the_old_events(spark, sf001, scratch):
    ledger = Tables(spark, sf001).load_ledger
    found = reports.ledger_compaction(spark, sf001, path=f"{scratch}/compacted")
    kept = CompactedLedger(spark, f"{scratch}/compacted").events()
    old = ledger.join(kept, "seq", "left_anti")
    assert kept.count() > 0 and old.count() > 0
    assert rows(found.drop("seq", "failures", "folded_events")) == rows(ledger_current_state(old))


def test_an_empty_ledger(spark, scratch):
    empty = compact(spark.createDataFrame([], LEDGER_SCHEMA), 0, f"{scratch}/empty")
    assert empty.current_state().count() == 0 and empty.max_seq() == 0
