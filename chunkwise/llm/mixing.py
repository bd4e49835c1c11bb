"""Mixing sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.llm.text import whole, word_count, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3.0
DRAWS = 64


def plan_sources(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Targets of the sources in ``sizes`` (``_source``, ``source_size``), as ``target``.

    Sources in code point order, null last, take the weights in turn and share
    the total size by weight.  None gets more than ``most`` times its size;
    what it would exceed is shared again by weight.  That ends where each
    target is the smaller of its cap and weight times one common level.  With
    sources ordered by cap per weight, the level is the largest quotient of
    size left and weight left, which two running sums give.  The windows run
    over one row per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1, F.lit(len(weights)))
    ranked = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
              .withColumn("_cap", F.col("source_size") * F.lit(float(most))))
    from_here = (Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("_source").asc_nulls_last())
                 .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    capped_before = F.sum("_cap").over(everything) - F.sum("_cap").over(from_here)
    level = (F.sum("source_size").over(everything) - capped_before) / F.sum("_weight").over(from_here)
    return (ranked.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .select("_source", "source_size",
                    F.least("_cap", F.col("_weight") * F.col("_level")).alias("target")))


def _draw(seed: int | Column, text: Column) -> Column:
    """A number in [0, 1) for a seed and the hash of a document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, text), 11) / F.lit(float(1 << 53))


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Id, source, size and hash of every document, written so that texts are measured once."""
    text = F.col(text_col)
    return written(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_name"), word_count(text).alias("size"),
                               F.xxhash64(F.lit(seed), F.col(id_col), whole(text)).alias("_hash")), "sizes")


def _plan(measured: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Each source's target, its rate, and the draw that brings it nearest to its target.

    With few or uneven documents one draw can miss by far.  All draws are
    added up in one pass, and the best of each source counts.
    """
    sizes = measured.groupBy(F.col("_name").alias("_source")).agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = written(plan_sources(sizes, weights, most).withColumn("_rate", rate), "source-targets")
    joined = measured.join(plan, F.col("_name").eqNullSafe(F.col("_source")))
    more = F.col("_rate") - F.floor("_rate")
    totals = joined.groupBy("_source").agg(*[
        F.sum(F.when(_draw(k, F.col("_hash")) < more, F.col("size")).otherwise(0)).alias(f"_{k}") for k in range(DRAWS)])
    miss = lambda k: F.abs(F.col(f"_{k}") - more * F.col("source_size"))
    best = F.array_min(F.array(*[F.struct(miss(k).alias("miss"), F.lit(k).alias("draw")) for k in range(DRAWS)]))["draw"]
    chosen = totals.withColumnRenamed("_source", "_of").join(plan, F.col("_of").eqNullSafe(F.col("_source")))
    return written(chosen.select("_source", "source_size", "target", "_rate", best.alias("_best")), "source-plan")


def _copies() -> Column:
    """Copies of a document (``_hash``) under its source's plan."""
    more = F.col("_rate") - F.floor("_rate")
    return F.floor("_rate") + (_draw(F.col("_best"), F.col("_hash")) < more).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """One row per document: its id, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    A source's rate is its target over its size.  A document gets the whole
    part of the rate as copies, plus one more if a number drawn from a hash of
    id and text lies under the fraction.  Of ``DRAWS`` draws, each source uses
    the one that brings it nearest to its target.  Reruns thus agree, and
    repeated rows get the same copies.  Null texts have size 0, null sources
    form one source, and sources without words have target 0 and no copies.
    """
    measured = _measured(docs, id_col, text_col, source_col, seed)
    plan = _plan(measured, weights, most)
    return measured.join(plan, F.col("_name").eqNullSafe(F.col("_source"))).select(
        F.col("_id").alias(id_col), "size", "source_size", "target", _copies().alias("copies"))


def emit_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as it was given copies, with its own columns."""
    plan = _plan(_measured(docs, id_col, text_col, source_col, seed), weights, most)
    # The document is kept as a struct, so its columns clash with none.
    given = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("_name"),
                        F.xxhash64(F.lit(seed), F.col(id_col), whole(F.col(text_col))).alias("_hash"))
    mixed = given.join(plan, F.col("_name").eqNullSafe(F.col("_source"))).select("doc", _copies().alias("copies"))
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
