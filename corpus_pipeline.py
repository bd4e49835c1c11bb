"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes all documents that the one before it kept and returns the
ones it keeps, with the same columns; the last one adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chunkwise.llm import exact_dedup, mixing, near_dedup, queries, sentencepiece_codec, toxicity
from chunkwise.llm.text import written


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers accept."""
    return toxicity.drop_toxic(docs, queries.toxicity_chain(spark, docs, data_dir), queries.CATEGORIES)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources meet their target weights."""
    return mixing.emit_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return sentencepiece_codec.encode(docs, sentencepiece_codec.load_model()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again by the next."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
