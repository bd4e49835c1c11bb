"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition is a run of digests.  In every round, neighbouring runs
meet: rows with equal digests are sorted together, merged into one row that
keeps the preferred identifier and the number of copies, and passed on as a
longer run, until one run is left.  A digest thus never has more rows in one
task than there are runs in a merge, however many copies the corpus holds.
The result goes back down to each run and from there to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.text import fold_ascii_case, keep_marked, row_key, whole, written

FAN_IN_BITS = 4
PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition above this bit
KEY = ["_digest", "_bytes", "_check"]


def with_digest(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the SHA-256 of the case-folded text, with length and a second hash to verify it."""
    folded = fold_ascii_case(whole(F.col(text_col)))
    return (docs.withColumn("_folded", folded)
            .withColumn("_digest", F.unhex(F.sha2("_folded", 256)))
            .withColumn("_bytes", F.octet_length("_folded"))
            .withColumn("_check", F.xxhash64("_folded")).drop("_folded"))


def merge_runs(runs: DataFrame, keep: str) -> DataFrame:
    """Merge rows of equal run and digest; a struct extreme makes Spark merge by sorting."""
    best = F.max if keep == "largest" else F.min
    return runs.groupBy("_run", *KEY).agg(best("_best").alias("_best"), F.sum("_copies").alias("_copies"))


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null equals the
    empty text.  The row with the smallest (or largest) id stays.  A row
    without an id stays only if no copy has one, and of repeated rows with
    the same id exactly one stays.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    rows = written(with_digest(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text")
                   .select("_id", *KEY, F.monotonically_increasing_id().alias("_row"))
                   .withColumn("_run", F.shiftright("_row", PARTITION_SHIFT)), "digests")
    absent = F.col("_id").isNull()
    order = F.struct((~absent if keep == "largest" else absent).alias("absent"), "_id", "_row")
    leaves = written(merge_runs(rows.select("_run", *KEY, order.alias("_best"), F.lit(1).alias("_copies")), keep),
                     "digest-runs")
    last_run = leaves.agg(F.max("_run")).first()[0] or 0
    merged = leaves
    for _ in range(0, last_run.bit_length(), FAN_IN_BITS):
        merged = merge_runs(merged.withColumn("_run", F.shiftright("_run", FAN_IN_BITS)), keep)
    groups = leaves.select("_run", *KEY).join(merged.drop("_run").where("_copies > 1"), KEY)
    found = rows.join(groups, ["_run", *KEY], "left")
    alone = F.col("_copies").isNull()
    return found.select(
        F.col("_id").alias(id_col),
        F.when(alone, F.col("_id")).otherwise(F.col("_best._id")).alias("keep_id"),
        F.coalesce("_copies", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("_best._row") == F.col("_row"))).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """The documents that stay, with all their columns."""
    copies = find_exact_copies(docs, id_col, text_col, keep).where("group_size > 1")
    marks = written(copies.groupBy(row_key(F.col(id_col), F.col("text_sha256")).alias("key"))
                    .agg(F.max("kept").alias("stays")), "copy-marks")
    return keep_marked(docs, row_key(F.col(id_col), F.sha2(fold_ascii_case(whole(F.col(text_col))), 256)), marks)
