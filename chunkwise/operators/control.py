"""The control table: one mutable row per window, kept as versioned snapshots.

Jobs whose state store is a control table claim windows by upsert: a window
with no row is inserted RUNNING with its fingerprint; a PENDING or FAILED row
is set RUNNING with the new fingerprint and claim time; RUNNING rows are taken
again unchanged (a crashed run is recovered this way); DONE rows are skipped.
Outcomes update the row to DONE with both counts, or FAILED with the error,
keeping earlier counts and never clearing ``last_error``.

Parquet has no in-place update, so the table is a folder of immutable
snapshots ``v=<n>``; an upsert computes the next snapshot with a full outer
join on the four-part key and writes it under the next version.  A reader
always sees a whole snapshot.  The table holds one row per window, so it is
small next to the data it describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.session import list_children, pin_utc
from chunkwise.tables import CONTROL_COLUMNS, CONTROL_SCHEMA, DONE, FAILED, PENDING, RUNNING, WINDOW_KEY

CLAIMABLE = (PENDING, FAILED)


class ControlStore:
    """A control table kept as versioned Parquet snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = pin_utc(spark)
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        names = list_children(self.spark, self.path)
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], CONTROL_SCHEMA)
        return self.spark.read.schema(CONTROL_SCHEMA).parquet(f"{self.path}/v={versions[-1]:08d}")

    def write(self, table: DataFrame) -> DataFrame:
        """Write ``table`` as the next snapshot and return it as read back."""
        versions = self.versions()
        nxt = (versions[-1] + 1) if versions else 1
        out = f"{self.path}/v={nxt:08d}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in CONTROL_SCHEMA.fields]
        table.select(*cols).write.mode("errorifexists").parquet(out)
        return self.spark.read.schema(CONTROL_SCHEMA).parquet(out)


def _upsert(control: DataFrame, changes: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Merge ``changes`` (keyed by the window) into ``control``.

    ``values`` gives each control column's new value in terms of the old row
    (``o.<col>``, NULL for an insert) and the change (``c.<col>``); rows
    without a change keep their values.
    """
    joined = control.alias("o").join(
        changes.alias("c"), [F.col(f"o.{k}") == F.col(f"c.{k}") for k in WINDOW_KEY], "full_outer")
    has_change = F.col("c.job_id").isNotNull()
    out = []
    for name in CONTROL_COLUMNS:
        if name in WINDOW_KEY:
            out.append(F.coalesce(F.col(f"o.{name}"), F.col(f"c.{name}")).alias(name))
        else:
            new = values.get(name, F.col(f"o.{name}"))
            out.append(F.when(has_change, new).otherwise(F.col(f"o.{name}")).alias(name))
    extra = [F.when(has_change, v).alias(k) for k, v in values.items() if k not in CONTROL_COLUMNS]
    return joined.select(*out, *extra)


def claim(control: DataFrame, planned: DataFrame, claimed_at: Column | None = None) -> DataFrame:
    """The control table after claiming every planned window, with ``claimed``.

    ``planned`` holds ``job_id``, ``dataset``, ``range_start``, ``range_end``
    and ``fingerprint``.  ``claimed`` is true for rows of planned windows a
    run would load (inserted, or PENDING, FAILED or RUNNING before).
    """
    claimed_at = F.current_timestamp() if claimed_at is None else claimed_at
    changes = planned.select(*WINDOW_KEY, F.col("fingerprint").alias("new_fingerprint"))
    old = F.col("o.status")
    inserted = F.col("o.job_id").isNull()
    retake = old.isin(*CLAIMABLE)
    merged = _upsert(control, changes, {
        "status": F.when(inserted | retake, F.lit(RUNNING)).otherwise(old),
        "fingerprint": F.when(inserted | retake, F.col("c.new_fingerprint")).otherwise(F.col("o.fingerprint")),
        "started_at": F.when(inserted | retake, claimed_at).otherwise(F.col("o.started_at")),
        "claimed": inserted | retake | (old == RUNNING),
    })
    return merged.withColumn("claimed", F.coalesce(F.col("claimed"), F.lit(False)))


def record_outcomes(control: DataFrame, outcomes: DataFrame, finished_at: Column | None = None) -> DataFrame:
    """The control table after recording outcomes.

    ``outcomes`` holds the window key, ``status`` (DONE or FAILED),
    ``src_row_count``, ``dst_row_count`` and ``error``.  DONE sets both
    counts; FAILED sets ``last_error`` and keeps the counts as they were.
    """
    finished_at = F.current_timestamp() if finished_at is None else finished_at
    changes = outcomes.select(*WINDOW_KEY, F.col("status").alias("new_status"),
                              F.col("src_row_count").alias("new_src"),
                              F.col("dst_row_count").alias("new_dst"),
                              F.col("error").alias("new_error"))
    done = F.col("c.new_status") == DONE
    merged = _upsert(control, changes, {
        "status": F.col("c.new_status"),
        "finished_at": finished_at,
        "src_row_count": F.when(done, F.col("c.new_src")).otherwise(F.col("o.src_row_count")),
        "dst_row_count": F.when(done, F.col("c.new_dst")).otherwise(F.col("o.dst_row_count")),
        "last_error": F.when(done, F.col("o.last_error")).otherwise(F.col("c.new_error")),
    })
    return merged
