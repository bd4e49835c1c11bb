"""Moving windows from a control table into the ledger.

A control row keeps values of earlier attempts, such as the error of a failed
load on a window that is DONE by now.  The ledger keeps events, and its state
takes each value from the last event of one kind.  Every row therefore becomes
a short history that folds back into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.operators.ledger import LedgerStore, ledger_current_state
from chunkwise.tables import DONE, FAILED, PENDING, RUNNING, WINDOW_KEY


def _event(status: Column | str, at: str, src: Column | None = None, dst: Column | None = None,
           error: Column | None = None) -> Column:
    status = F.lit(status) if isinstance(status, str) else status
    none = F.lit(None)
    return F.struct(status.alias("status"), F.col(at).alias("event_at"),
                    (none if src is None else src).cast("long").alias("src_row_count"),
                    (none if dst is None else dst).cast("long").alias("dst_row_count"),
                    (none if error is None else error).cast("string").alias("error"))


def control_history(control: DataFrame) -> DataFrame:
    """The events that give back each row of a control table, with their ``place`` in its history.

    Outcomes of earlier attempts come first: counts that a later state kept as
    a DONE event, an error as a FAILED one.  The row's own state comes last.
    Every outcome follows a claim, and every claim has the row's fingerprint.
    """
    status = F.col("status")
    claim = _event(RUNNING, "started_at")
    done = F.array(claim, _event(DONE, "finished_at", F.col("src_row_count"), F.col("dst_row_count")))
    failed = F.array(claim, _event(FAILED, "finished_at", error=F.col("last_error")))
    none = F.filter(failed, lambda e: F.lit(False))
    has_counts = F.col("src_row_count").isNotNull() | F.col("dst_row_count").isNotNull()
    earlier = F.concat(F.when(has_counts & (status != DONE), done).otherwise(none),
                       F.when(F.col("last_error").isNotNull() & (status != FAILED), failed).otherwise(none))
    # A window set back to PENDING is not claimed again, but its fingerprint needs a claim to stand on.
    bare = F.when(F.col("fingerprint").isNotNull() & (F.size(earlier) == 0), F.array(claim)).otherwise(none)
    own = (F.when(status == DONE, done).when(status == FAILED, failed).when(status == RUNNING, F.array(claim))
           .otherwise(F.concat(bare, F.array(_event(F.coalesce(status, F.lit(PENDING)), "finished_at")))))
    return (control.select(*WINDOW_KEY, "fingerprint", F.posexplode(F.concat(earlier, own)).alias("place", "event"))
            .select(*WINDOW_KEY, "place", "event.*",
                    F.when(F.col("event.status") != PENDING, F.col("fingerprint")).alias("fingerprint")))


def import_control_table(control: DataFrame, ledger: LedgerStore) -> DataFrame:
    """Add the windows of a control table that the ledger does not know; return the ledger's current state.

    Windows with ledger events keep their state.  Existing events stay as they
    are, new ones get higher ``seq`` values, and importing again adds nothing.
    """
    unknown = control.dropDuplicates(WINDOW_KEY).join(ledger.read().select(*WINDOW_KEY), WINDOW_KEY, "left_anti")
    # A control table has one row per window, so one task can number its events.
    order = Window.orderBy(*WINDOW_KEY, "place")
    events = control_history(unknown).withColumn("seq", F.row_number().over(order) + F.lit(ledger.max_seq()))
    ledger.append(events.withColumn("event_at", F.coalesce("event_at", F.current_timestamp())))
    return ledger_current_state(ledger.read())
