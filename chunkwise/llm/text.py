"""Column expressions on whole texts, shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def whole(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """All words of a text in order."""
    return F.array_remove(F.split(whole(text), GAP), "")


def word_count(text: Column) -> Column:
    """Number of words, without building them."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    came before, and it tells Spark the table's true size, so a join
    broadcasts it only when it is small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")  # once the table is there, its shuffle files serve nobody
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_value: Column, content: Column) -> Column:
    """One text for an id and a digest, so that rows meet by both and no group of copies is one key."""
    return F.concat(F.coalesce(id_value.cast("string"), F.lit("")), F.lit("|"), content.cast("string"))


def keep_marked(docs: DataFrame, key: Column, marks: DataFrame) -> DataFrame:
    """The rows that ``marks`` (``key``, ``stays``) let stay, in one shuffle.

    Rows without a mark all stay; of repeated rows whose mark says stay, one does.
    """
    marked = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(marks, "key", "left")
    unmarked = F.when(F.col("stays").isNull(), F.monotonically_increasing_id())
    return (marked.where("stays IS NULL OR stays").withColumn("unmarked", unmarked)
            .dropDuplicates(["key", "unmarked"]).select("doc.*"))
