"""Toxic documents by a chain of linear classifiers.

The categories are predicted one after the other.  Each has a logistic model
over the words of a text and over the probabilities of the categories before
it.  In training, those probabilities come from models fitted on other folds,
so a later model learns from predictions as good as those it will see.

Features are hashed words and hashed word beginnings, in lower case; a
feature counts once per text, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.text import WORD, whole
from chunkwise.llm.wordhash import batches, mix, word_hashes

BUCKETS = 1 << 18
BEGINNING = 4
MOST_TRAINING_ROWS = 12_000
FOLDS = 3
#: Probability from which a document is rejected.
THRESHOLD = 0.3


def features(texts: pa.Array, beginnings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, one text after another, and where each text's start."""
    found = []
    for column, kind in ((texts, 0), (beginnings, 1)):
        words, first = word_hashes(column, fold_case=True)
        place = mix(words + np.uint64(kind)) % np.uint64(BUCKETS)
        found.append(np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first)) * np.uint64(BUCKETS) + place)
    keys = np.unique(np.concatenate(found))
    rows = keys // np.uint64(BUCKETS)
    return (keys % np.uint64(BUCKETS)).astype(np.int32), np.searchsorted(rows, np.arange(len(texts) + 1, dtype=np.uint64))


@dataclass
class Link:
    """One model of the chain: word weights, weights of earlier categories, the intercept, and the number of examples."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float
    examples: int

    def score(self, places: np.ndarray, starts: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Probabilities for texts given by their features and earlier probabilities."""
        sums = np.concatenate(([0.0], np.cumsum(self.words[places], dtype=np.float64)))
        return _sigmoid(sums[starts[1:]] - sums[starts[:-1]] + before @ self.earlier + self.intercept)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_link(places: np.ndarray, starts: np.ndarray, before: np.ndarray, y: np.ndarray, rounds: int = 300,
             clear: float = 2.0, least: int = 3, decay: float = 1e-3) -> Link:
    """Logistic regression on the words that tell the classes apart.

    A word enters if ``least`` texts hold it and its log ratio of frequencies
    in the two classes is at least ``clear``; that ratio is also its value, so
    few examples suffice.  The weights follow from gradient steps with momentum.
    """
    n, ones = max(1, len(y)), float(y.sum())
    owner = np.repeat(np.arange(len(y)), np.diff(starts))
    held = np.bincount(places, minlength=BUCKETS)
    held_one = np.bincount(places, y[owner], BUCKETS)
    ratio = np.log((held_one + ones / n) / (ones + 1) + 1e-12) - np.log((held - held_one + 1 - ones / n) / (n - ones + 1) + 1e-12)
    ratio[(np.abs(ratio) < clear) | (held < least)] = 0
    used = ratio[places] != 0
    entered, places = np.unique(places[used], return_inverse=True)  # the rounds run over these words only
    owner, ratio = owner[used], ratio[entered]
    count = len(entered)
    step = 6 / max(1.0, float((ratio[places] ** 2).sum()) / n)
    weights, earlier = np.zeros(count), np.zeros(before.shape[1])
    intercept = float(np.log((ones + 0.5) / (n - ones + 0.5))) if len(y) else 0.0
    pace, pace_earlier, pace_one = np.zeros(count), np.zeros(before.shape[1]), 0.0
    for _ in range(rounds if len(y) else 0):
        sums = np.bincount(owner, (weights * ratio)[places], len(y)) + before @ earlier + intercept
        off = (_sigmoid(sums) - y) / n
        pace = 0.9 * pace + np.bincount(places, off[owner], count) * ratio + decay * weights / n
        pace_earlier = 0.9 * pace_earlier + before.T @ off
        pace_one = 0.9 * pace_one + off.sum()
        weights -= step * pace
        earlier -= min(step, 0.5) * pace_earlier
        intercept -= min(step, 0.5) * pace_one
    words = np.zeros(BUCKETS)
    words[entered] = weights * ratio
    return Link(words, earlier, intercept, len(y))


def fit_chain(places: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[Link]:
    """One link per label column, each fitted with out-of-fold probabilities of the earlier ones.

    A link learns from the rows that have its own label; a missing label is NaN.
    """
    fold = np.arange(len(labels)) % FOLDS
    before = np.empty((len(labels), 0))
    chain = []

    def fitted(rows: np.ndarray, k: int) -> Link:
        part = np.concatenate([np.arange(starts[r], starts[r + 1]) for r in rows]) if len(rows) else rows
        ends = np.concatenate(([0], np.cumsum(np.diff(starts)[rows])))
        return fit_link(places[part], ends, before[rows], labels[rows, k])

    for k in range(labels.shape[1]):
        labelled = ~np.isnan(labels[:, k])
        chain.append(fitted(np.flatnonzero(labelled), k))
        if k + 1 == labels.shape[1]:
            break
        held_out = np.empty(len(labels))
        for f in range(FOLDS):
            model = fitted(np.flatnonzero(labelled & (fold != f)), k)
            held_out[fold == f] = model.score(places, starts, before)[fold == f]
        before = np.column_stack([before, held_out])
    return chain


def _beginnings(text):
    """The first letters of every word of a text, as a text."""
    return F.regexp_replace(text, rf"({WORD[:-1]}{{{BEGINNING}}}){WORD[:-1]}*+", "$1")


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
          most_rows: int = MOST_TRAINING_ROWS) -> list[Link]:
    """Fit each category on at most ``most_rows`` documents that have its label, chosen by a hash of their id.

    A category without labelled documents gives every text the probability one half, and rejects none.
    """
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(f"y{k}") for k, c in enumerate(categories)])
    known = known.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    chosen = reduce(DataFrame.union, [known.where(f"y{k} IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(most_rows)
                                      for k in range(len(categories))]).distinct()
    text = whole(F.col(text_col))
    # At most ``most_rows`` short rows a category are broadcast, so the texts stay where they are.
    given = docs.select(F.col(id_col).alias("id"), text.alias("text")).join(F.broadcast(chosen), "id")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for a, b in batches(part.column("text")):
                rows = part.slice(a, b - a)
                places, starts = features(rows.column("text"), rows.column("beginnings"))
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(places))
                yield pa.RecordBatch.from_arrays([rows.column("id"), lists, *[rows.column(f"y{k}") for k in range(len(categories))]],
                                                 ["id", "places", *[f"y{k}" for k in range(len(categories))]])

    columns = ", ".join(f"y{k} double" for k in range(len(categories)))
    sample = (given.withColumn("beginnings", _beginnings(F.col("text")))
              .mapInArrow(run, f"id long, places array<int>, {columns}").toArrow().sort_by("id").combine_chunks())
    places = np.asarray(pc.list_flatten(sample["places"]).combine_chunks(), np.int32)
    starts = np.concatenate(([0], np.cumsum(pc.list_value_length(sample["places"]).to_numpy()))).astype(np.int64)
    return fit_chain(places, starts, np.column_stack([sample[f"y{k}"].to_numpy() for k in range(len(categories))]))


def score(docs: DataFrame, chain: Sequence[Link], categories: Sequence[str], text_col: str = "text") -> DataFrame:
    """Add ``scores``, a struct with one probability per category; null texts score as empty ones."""
    kind = "struct<" + ", ".join(f"`{c}`: double" for c in categories) + ">"
    small = [replace(m, words=m.words.astype(np.float32)) for m in chain]

    @F.pandas_udf(kind)
    def scores(texts: pd.Series, beginnings: pd.Series) -> pd.DataFrame:
        text, beginning = pa.array(texts, pa.large_string()), pa.array(beginnings, pa.large_string())
        found = []
        for a, b in batches(text):
            places, starts = features(text.slice(a, b - a), beginning.slice(a, b - a))
            before = np.empty((b - a, 0))
            for model in small:
                before = np.column_stack([before, model.score(places, starts, before)])
            found.append(before)
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, len(small))), columns=list(categories))

    text = whole(F.col(text_col))
    return docs.withColumn("scores", scores(text, _beginnings(text)))


def rejects(probability: Column, chain: Sequence[Link], categories: Sequence[str], category: str = "toxic",
            threshold: float = THRESHOLD) -> Column:
    """Whether a category's probability rejects a document; a category that had no examples rejects none."""
    return F.lit(chain[list(categories).index(category)].examples > 0) & (probability >= threshold)


def drop_toxic(docs: DataFrame, chain: Sequence[Link], categories: Sequence[str], category: str = "toxic",
               threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents that a category does not reject, with all their columns."""
    given = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    rejected = rejects(F.col(f"scores.`{category}`"), chain, categories, category, threshold)
    return score(given, chain, categories).where(~rejected).select("doc.*")
