"""Exact shard sizes and the distribution of a distributed shuffle."""

from __future__ import annotations

import zlib
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from chunkwise.llm import sharding


def test_hypergeometric_numbers_follow_their_distribution(spark):
    rows = 4000
    given = spark.range(rows).select(*[F.lit(v).cast("long").alias(c) for c, v in (("t", 40), ("m", 12), ("d", 9))],
                                     sharding.uniform(5, F.col("id")).alias("u"))
    seen = Counter(r[0] for r in given.select(sharding.hypergeometric(*map(F.col, "tmdu"))).collect())
    chance = [comb(12, k) * comb(28, 9 - k) / comb(40, 9) for k in range(10)]
    assert all(abs(seen[k] / rows - p) < 5 * (p / rows) ** 0.5 + 0.001 for k, p in enumerate(chance))


@pytest.mark.parametrize("total,marked,drawn,want", [(10, 10, 4, 4), (10, 0, 4, 0), (10, 3, 10, 3), (0, 0, 0, 0)])
def test_hypergeometric_numbers_without_choice(spark, total, marked, drawn, want):
    args = [F.lit(v).cast("long") for v in (total, marked, drawn)]
    assert spark.range(1).select(sharding.hypergeometric(*args, F.lit(0.5))).first()[0] == want


def test_large_numbers_have_the_right_mean_and_spread(spark):
    args = [F.lit(v).cast("long") for v in (10 ** 12, 10 ** 12 // 16, 10 ** 7)]
    found = [r[0] for r in spark.range(100).select(sharding.hypergeometric(*args, sharding.uniform(3, F.col("id")))).collect()]
    mean, deviation = 10 ** 7 / 16, (10 ** 7 / 16 * 15 / 16) ** 0.5
    assert abs(sum(found) / 100 - mean) < deviation / 2
    assert all(abs(x - mean) < 6 * deviation for x in found) and len(set(found)) > 50


def test_the_matrix_adds_up_to_partitions_and_shards(spark):
    sizes = {k: (k * 37) % 90 for k in range(0, 3000, 7)}  # over several runs of partitions
    matrix = {r.part: r.counts for r in sharding.communication_matrix(
        spark.createDataFrame(list(sizes.items()), "part long, size long"), 16, 1).collect()}
    assert {k: sum(c) for k, c in matrix.items()} == sizes
    columns = [sum(c) for c in zip(*matrix.values())]
    assert max(columns) - min(columns) <= 1


@pytest.mark.parametrize("rows,parts", [(1003, 7), (5, 3), (0, 1)])
def test_every_row_has_one_place(spark, rows, parts):
    docs = spark.range(rows).select(
        F.when(F.col("id") % 10 != 3, F.col("id") % 800).alias("doc_id"),  # with repeated and missing ids
        F.when(F.col("id") % 7 != 0, F.repeat(F.lit("é"), (F.col("id") % 9).cast("int"))).alias("text"),
        F.lit(1).alias("shard"), F.lit("x").alias("slot"), F.lit(2).alias("size")).repartition(parts)
    found = sharding.assign_shards(docs).collect()
    given = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == given
    counts = Counter(r.shard for r in found)
    assert all(sorted(r.slot for r in found if r.shard == k) == list(range(n)) for k, n in counts.items())
    assert max(counts.values(), default=0) - min((counts[k] for k in range(16)), default=0) <= 1


def test_neighbours_part_as_in_a_shuffle_of_everything(spark):
    """Rows that stood together meet again no more often than any two rows."""
    rows, shards = 6000, 8
    docs = spark.range(rows, numPartitions=5).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    at = {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, shards=shards).collect()}
    together = sum(at[k][0] == at[k + 1][0] for k in range(0, rows, 2)) / (rows / 2)
    assert abs(together - (rows / shards - 1) / (rows - 1)) < 0.03
    rising = sum(at[k][1] < at[k + 1][1] for k in range(0, rows, 2)) / (rows / 2)
    assert abs(rising - 0.5) < 0.05
    of_first_partition = Counter(at[k][0] for k in range(rows // 5))
    assert len(set(of_first_partition.values())) > 1  # drawn, not dealt out evenly


def test_written_shards_hold_every_document_in_order(spark, scratch):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(0).alias("slot")).repartition(4)
    sharding.write_shards(docs, f"{scratch}/shards", shards=3, rows_per_file=60)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(r.doc["doc_id"] for r in back.collect()) == list(range(500))
    assert back.groupBy("shard").agg(F.max("slot"), F.count("*")).where("max(slot) + 1 != count(1)").count() == 0
