"""A uniform shuffle of documents into shards of exact sizes.

Every order of the documents is equally likely, but no task orders them all.
How many documents of each input partition go to each shard is drawn first: a
communication matrix whose rows add up to the partitions' sizes and whose
columns add up to the shards' sizes, with the probabilities that a shuffle of
everything would give it.  Each partition then puts its own documents in
random order and hands them out by its row of the matrix, and each shard puts
what it receives in random order again.

The matrix is drawn with column functions alone.  A shard's part of a
partition follows the hypergeometric distribution of what is left to deal.
Runs of partitions are dealt first and the partitions of each run after them,
so no task deals more than a few thousand rows of the matrix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.llm.text import whole, written

PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition above this bit
RUN_BITS = 10  # partitions in a run: 2 to this power
CELL_BITS = 12  # a shard is put in order in so many cells: 2 to this power


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def uniform(seed: int, *what: Column) -> Column:
    """A number in [0, 1) that follows from a seed and columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *what), 11) / F.lit(float(1 << 53))


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` rows out of ``total`` are among the ``marked``, for a uniform number ``u``.

    The distribution is inverted by adding up its terms.  Each follows from
    the one before by a quotient, so their common factor is not needed.  Terms
    ten standard deviations from the mean are below the precision of a double
    and are left out.
    """
    rows = F.greatest(total, F.lit(1)).cast("double")
    mean = drawn.cast("double") * marked / rows
    spread = 10 * F.sqrt(F.greatest(mean * (1 - marked / rows) * (1 - drawn / rows), F.lit(0.0))) + 20
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(mean + spread)).cast("long")

    def invert(counts: Column) -> Column:
        def following(term: Column, k: Column) -> Column:
            return (term * (marked - k).cast("double") * (drawn - k).cast("double")
                    / ((k + 1).cast("double") * F.greatest(total - marked - drawn + k + 1, F.lit(1)).cast("double")))

        start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"), F.element_at(counts, 1).alias("count"))
        everything = F.aggregate(counts, start, lambda s, k: F.struct(
            following(s["term"], k).alias("term"), (s["sum"] + s["term"]).alias("sum"), s["count"].alias("count")))["sum"]
        return _with(everything * u, lambda level: F.aggregate(counts, start, lambda s, k: F.struct(
            following(s["term"], k).alias("term"), (s["sum"] + s["term"]).alias("sum"),
            F.when(s["sum"] <= level, k).otherwise(s["count"]).alias("count")))["count"])

    return _with(F.sequence(low, high), invert)


def deal(room: Column, size: Column, seed: int, *what: Column) -> Column:
    """How many of ``size`` rows go to each shard, when the shards have ``room`` for all rows left to deal."""
    rest = F.aggregate(room, F.lit(0).cast("long"), lambda a, b: a + b)
    start = F.struct(rest.alias("rest"), size.cast("long").alias("size"), F.array().cast("array<long>").alias("counts"))

    def one(s: Column, room: Column) -> Column:
        count = hypergeometric(s["rest"], room, s["size"], uniform(seed, F.size(s["counts"]), *what))
        return _with(count, lambda n: F.struct((s["rest"] - room).alias("rest"), (s["size"] - n).alias("size"),
                                               F.concat(s["counts"], F.array(n)).alias("counts")))

    return F.aggregate(room, start, one)["counts"]


def _deal_in_turn(groups: DataFrame, seed: int) -> DataFrame:
    """Deal the ``parts`` (``part``, ``size``) of each row one after the other into its ``room``."""
    start = F.struct(F.col("room"), F.array().cast("array<struct<part: long, counts: array<long>>>").alias("dealt"))

    def one(s: Column, p: Column) -> Column:
        return _with(deal(s["room"], p["size"], seed, p["part"]), lambda counts: F.struct(
            F.zip_with(s["room"], counts, lambda a, b: a - b).alias("room"),
            F.concat(s["dealt"], F.array(F.struct(p["part"].alias("part"), counts.alias("counts")))).alias("dealt")))

    return groups.select(F.explode(F.aggregate("parts", start, one)["dealt"]).alias("d")).select("d.part", "d.counts")


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """``counts``, the rows for each shard, of every partition in ``sizes`` (``part``, ``size``)."""
    listed = F.sort_array(F.collect_list(F.struct("part", "size"))).alias("parts")
    runs = sizes.groupBy(F.shiftright("part", RUN_BITS).alias("part")).agg(F.sum("size").alias("size"))
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["size"])
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.floor((total + k) / shards).cast("long"))
    by_run = _deal_in_turn(runs.agg(listed).withColumn("room", room), seed)
    inside = sizes.groupBy(F.shiftright("part", RUN_BITS).alias("run")).agg(listed)
    return _deal_in_turn(inside.join(by_run.select(F.col("part").alias("run"), F.col("counts").alias("room")), "run"),
                         seed + 1)


def _placed(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a unique ``_row``, written before so that it stays the same."""
    part = F.shiftright("_row", PARTITION_SHIFT)
    matrix = written(communication_matrix(rows.groupBy(part.alias("part")).agg(F.count("*").alias("size")), shards, seed),
                     "shard-matrix")
    # What a partition hands out by the end of each shard.
    until = F.transform("counts", lambda _, k: F.aggregate(F.slice("counts", F.lit(1), k + 1), F.lit(0).cast("long"),
                                                           lambda a, b: a + b))
    local = Window.partitionBy("_part").orderBy(F.xxhash64(F.lit(seed + 2), "_row"), "_row")
    dealt = (rows.withColumn("_part", part).withColumn("_place", F.row_number().over(local))
             .join(matrix.select(F.col("part").alias("_part"), until.alias("_until")), "_part")
             .withColumn("shard", F.size(F.filter("_until", lambda end: end < F.col("_place"))))
             .withColumn("_order", F.xxhash64(F.lit(seed + 3), "_row"))
             .withColumn("_cell", F.shiftright("_order", 64 - CELL_BITS)).drop("_part", "_place", "_until"))
    dealt = written(dealt, "dealt")
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (dealt.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
             .select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("shard", "_cell").orderBy("_order", "_row")
    return (dealt.withColumn("_inside", F.row_number().over(inside)).join(cells, ["shard", "_cell"])
            .withColumn("slot", F.col("_before") + F.col("_inside") - 1)
            .drop("_cell", "_order", "_inside", "_before"))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16,
                  seed: int = 29) -> DataFrame:
    """One row per document: id, ``size`` (bytes of text in UTF-8, plus 1), ``text_crc32``, ``shard`` and ``slot``.

    The shards' numbers of rows differ by one at most, and the slots of each
    run from 0 without gaps.  Repeated rows are dealt one by one, null texts
    are empty, and rows without an id are dealt like all others.  With fewer
    rows than shards, some shards stay empty.
    """
    text = whole(F.col(text_col))
    rows = written(docs.select(F.col(id_col).alias("_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("_row")), "rows")
    placed = _placed(rows, shards, seed)
    return placed.select(F.col("_id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int"), "slot")


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 29, rows_per_file: int = 100_000) -> None:
    """Write the documents in shuffled order to a new folder, as Parquet under ``shard=<k>``.

    Each file holds a run of slots in order.  Only row numbers go through the
    shuffle's steps; the documents themselves move once to meet their places
    and once to their files.
    """
    numbered = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_row")), "numbered")
    placed = _placed(numbered.select("_row"), shards, seed)
    run = F.floor(F.col("slot") / rows_per_file)
    files = max(1, -(-numbered.count() // rows_per_file))
    (numbered.join(placed, "_row").repartitionByRange(files, "shard", run).sortWithinPartitions("shard", "slot")
     .select("shard", "slot", "doc").write.partitionBy("shard").parquet(folder))
