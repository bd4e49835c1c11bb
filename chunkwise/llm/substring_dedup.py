"""Repeated passages by parsing documents against a reference of earlier ones.

The reference holds every repeated window of ``window`` words once, at its
first place in the document with the smallest id that has it.  Neighbouring
places form reference blocks.  Each document meets the blocks that share a
window with it and is parsed greedily: from the first known window, a factor
runs on for as long as the document follows its source word for word.  A
window that starts inside one factor and ends behind it is looked up as well,
so nothing is missed where two factors meet.  Words are compared with the
source text; hashes only find the places.

Most windows occur once, and need no look-up.  Of the runs of ``ANCHOR`` words
in a window, the one with the smallest hash is its anchor; equal windows have
equal anchors, and neighbouring windows mostly share theirs.  Only windows
whose anchor occurs in several documents are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.text import whole, written
from chunkwise.llm.wordhash import batches, runs_of, word_hashes

ANCHOR = 5
BLOCK = 32  # windows in a reference block
FACTOR = pa.struct([("first", pa.int64()), ("words", pa.int64()), ("source", pa.int64()), ("source_first", pa.int64())])


def anchors_of(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window of the words."""
    size = min(ANCHOR, window)
    runs = runs_of(words, size)
    span = window - size + 1
    if len(runs) < span:
        return runs[:0]
    least = runs
    have = 1
    while have < span:  # minima over ever longer stretches
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def _anchors(window: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column("id").to_numpy(zero_copy_only=False)
            for a, b in batches(part.column("text")):
                words, first = word_hashes(part.column("text").slice(a, b - a))
                least = anchors_of(words, window)
                owner = np.repeat(np.arange(a, b), np.diff(first))[:len(least)]
                fits = np.arange(len(least)) + window <= first[owner - a + 1]
                fits[1:] &= (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~fits[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(least[fits].view(np.int64)), pa.array(ids[owner[fits]])],
                                                 ["anchor", "id"])
    return run


def _windows(window: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(len(part)):
                words, _ = word_hashes(part.column("text").slice(i, 1))
                known = np.asarray(part.column("anchors").slice(i, 1).flatten()).view(np.uint64)
                found = np.unique(runs_of(words, window)[np.isin(anchors_of(words, window), known)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), part.column("id")[i].as_py()))],
                    ["passage", "id"])
    return run


def _blocks(window: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(len(part)):
                text = part.column("text").slice(i, 1)
                own = np.asarray(part.column("passages").slice(i, 1).flatten()).view(np.uint64)
                runs, places = np.unique(runs_of(word_hashes(text)[0], window), return_index=True)
                known = np.isin(runs, own)
                order = np.argsort(places[known])
                runs, places = runs[known][order].view(np.int64), places[known][order]
                begins = np.flatnonzero(np.diff(places, prepend=-2) != 1)
                within = np.arange(len(places)) - np.repeat(begins, np.diff(begins, append=len(places)))
                cuts = np.flatnonzero(within % BLOCK == 0)
                words = text[0].as_buffer().to_pybytes().split()
                last = places[np.append(cuts[1:], len(places))[:len(cuts)] - 1]
                texts = [b" ".join(words[a:b + window]) for a, b in zip(places[cuts], last)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), part.column("id")[i].as_py(), np.int64)), pa.array(runs[cuts]),
                     pa.array(places[cuts]), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.ListArray.from_arrays(pa.array(np.append(cuts, len(places)), pa.int32()), pa.array(runs))],
                    ["source", "block", "first", "words", "passages"])
    return run


def factors(words: list[bytes], runs: np.ndarray, blocks: pa.StructArray, window: int) -> list[dict[str, int]]:
    """The greedy parse of a document against reference blocks, without the words that no block holds.

    ``runs`` are the hashes of the document's windows.  Factors do not overlap:
    where two sources share words, the earlier factor has them.
    """
    source, first, texts = blocks.flatten()
    hashes, edges = word_hashes(texts)
    keys = runs_of(hashes, window)
    block = np.repeat(np.arange(len(texts)), np.diff(edges))[:len(keys)]
    inside = np.flatnonzero(np.arange(len(keys)) + window <= edges[block + 1])
    keys, which = np.unique(keys[inside], return_index=True)
    at = np.flatnonzero(np.isin(runs, keys))
    found = inside[which[np.searchsorted(keys, runs[at])]]
    block = block[found]
    offset = found - edges[block]
    # Compare words, a stretch within one block at a time.
    same = np.ones(len(at), bool)
    begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(found, prepend=-2) != 1) | (np.diff(block, prepend=-1) != 0))
    for a, b in zip(begins, np.append(begins[1:], len(at))):
        held = texts[int(block[a])].as_buffer().to_pybytes().split()
        if words[at[a]:at[b - 1] + window] != held[offset[a]:offset[b - 1] + window]:
            same[a:b] = [words[at[k]:at[k] + window] == held[offset[k]:offset[k] + window] for k in range(a, b)]
    at = at[same]
    owner = np.asarray(source)[block[same]]
    place = np.asarray(first)[block[same]] + offset[same]
    begins = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(place, prepend=-2) != 1)
                            | np.append(True, owner[1:] != owner[:-1])[:len(at)])
    parsed = []
    end = 0
    for a, b in zip(begins, np.append(begins[1:], len(at))):
        taken = max(end - int(at[a]), 0)
        start, end = int(at[a]) + taken, int(at[b - 1]) + window
        parsed.append({"first": start, "words": end - start, "source": int(owner[a]), "source_first": int(place[a]) + taken})
    return parsed


def _parse(window: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            total, removed, digests, spans = [], [], [], []
            for i in range(len(part)):
                words = part.column("text")[i].as_buffer().to_pybytes().split()
                found: list[dict[str, int]] = []
                total.append(len(words))
                if part.column("blocks")[i].is_valid:
                    runs = runs_of(word_hashes(part.column("text").slice(i, 1))[0], window)
                    found = factors(words, runs, part.column("blocks").slice(i, 1).flatten(), window)
                    ends = [0] + [f["first"] + f["words"] for f in found]
                    words = [w for a, b in zip(ends, [f["first"] for f in found] + [len(words)]) for w in words[a:b]]
                removed.append(total[-1] - len(words))
                spans.append(found)
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(spans, pa.list_(FACTOR))],
                ["id", "n_words", "n_removed", "kept_sha256", "factors"])
    return run


def find_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 13) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, ``kept_sha256`` and ``factors``.

    A word is removed if a window of ``window`` words that covers it also
    starts in a document with a smaller id.  ``factors`` lists the removed
    stretches: first word, number of words, and the document and first word
    that they repeat.  ``kept_sha256`` is taken over the other words, joined by
    one space.  Rows that repeat an id count as one document: they remove
    nothing from each other.  Rows without an id are kept whole and remove
    nothing.  Null texts have no words.  Nothing is removed unless its words
    equal those of the source; should two different windows share a 64-bit
    hash, only repeats of the one with the smaller id are found.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), whole(F.col(text_col)).alias("text"))
    known = given.where("id IS NOT NULL")
    anchors = written(known.mapInArrow(_anchors(window), "anchor long, id long"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    suspects = written(anchors.join(shared.select("anchor"), "anchor").groupBy("id").agg(
        F.collect_set("anchor").alias("anchors")), "shared-anchors")
    windows = written(known.join(suspects, "id").mapInArrow(_windows(window), "passage long, id long"), "passages")
    index = windows.groupBy("passage").agg(F.min("id").alias("id"), F.max("id").alias("high")).where("id < high")
    sources = written(index.groupBy("id").agg(F.collect_set("passage").alias("passages")), "first-passages")
    blocks = written(known.join(sources, "id").mapInArrow(
        _blocks(window), "source long, block long, first long, words string, passages array<long>"), "reference-blocks")
    places = blocks.select("source", "block", F.explode("passages").alias("passage"))
    met = written(windows.join(places, "passage").where("id > source").select("id", "source", "block").distinct(), "met-blocks")
    repeats = written(met.join(blocks.drop("passages"), ["source", "block"]).groupBy("id").agg(
        F.collect_list(F.struct("source", "first", "words")).alias("blocks")), "blocks-by-document")
    parsed = given.join(repeats, "id", "left").select("id", "text", "blocks").mapInArrow(
        _parse(window), "id long, n_words long, n_removed long, kept_sha256 string, "
                        "factors array<struct<first: long, words: long, source: long, source_first: long>>")
    return parsed.withColumnRenamed("id", id_col)
