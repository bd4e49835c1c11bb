"""Places of pattern matches in whole texts, as column expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive),
``kind`` and ``rank``, the place of its kind in the order of kinds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: bigint, end: bigint, kind: string, rank: int, found: string>"


def find(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Leftmost non-overlapping matches for which ``keep(match)`` holds, in order.

    Splitting a text at the matches gives the stretches between them; their
    lengths and those of the matches add up to the places.  ``pattern`` must
    not match the empty text.
    """
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        found = pair["found"]
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(found)
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), F.lit(rank).alias("rank"),
                        found.alias("found"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(found.isNotNull() & keep(found), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(pairs, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(spans: Column, order: Sequence[str]) -> Column:
    """Spans as ``kind:start:end``, sorted by the given fields and joined by commas."""
    keyed = F.transform(spans, lambda s: F.struct(*[s[f].alias(f"by_{f}") for f in order], s["end"].alias("end"),
                                                  F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: s["text"]), ",")
