"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Texts are compared by their sets of word shingles.

1. One pass over the texts gives each document its set's size and identity,
   512 minima packed to their low 4 bits, and band keys made of full minima.
2. Documents with equal sets form a class.  Classes that share a band key are
   joined, in a star per key, to candidate groups; every pair similar enough
   to be linked ends up in one group.
3. The packed signatures alone split the candidate groups: bit counts,
   corrected for minima that agree by chance, estimate the similarity of each
   pair, and only documents with a partner that may reach the threshold stay
   together.  Pages that merely share a template part here, before any text moves.
4. Links are confirmed on the full sets.  Each text is first compared with those
   of its own block of the group and with the group's first text, which connects
   most of a large group of copies.  Only documents that are still apart from
   one that their signature resembles are then compared over every pair of
   blocks, so a task holds a bounded number of texts and no pair is left out.
5. Confirmed links give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.components import components
from chunkwise.llm.text import keep_marked, row_key, whole, written
from chunkwise.llm.wordhash import batches, mix, runs_of, word_hashes

MINIMA = 512
#: How many of the minima the bands are made of.
BANDED = 128
LOW_BITS = 4
BANDS = 48
ROWS = 6
BLOCK_TEXTS = 1000
BLOCK_BYTES = 24 << 20
BLOCK_SIGNATURES = 4000
#: Text sketched at once, little enough for its shingles to stay in a core's cache.
SKETCH_BYTES = 512 << 10
#: Standard errors by which an estimate may fall short before a pair is ruled out.
SLACK = 5.0

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
#: Which minima each band is made of.
_BANDS = np.stack([_rng.permutation(BANDED)[:ROWS] for _ in range(BANDS)])
_LANES = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``n`` words, as sorted hashes.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words, first = word_hashes(texts, fold_case=True)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        own = np.sort(runs_of(words[a:b], min(n, int(b - a)))) if b > a else words[:0]
        sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return sets


def minima_of(sets: list[np.ndarray]) -> np.ndarray:
    """The minima of non-empty sets, one row each."""
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets[:-1]]))).astype(np.int64)
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * f, starts) for f in _FACTORS], axis=1)


def spread(minima: np.ndarray, first: int, last: int) -> np.ndarray:
    """Some of the minima, mixed so that low bits are as good as high ones."""
    return mix(minima[:, first:last].astype(np.uint64) ^ (_FACTORS[first:last].astype(np.uint64) << np.uint64(32)))


def pack(minima: np.ndarray) -> np.ndarray:
    """The low 4 bits of all minima, 16 to a 64-bit word."""
    lanes = 64 // LOW_BITS
    shifts = np.arange(lanes, dtype=np.uint64) * np.uint64(LOW_BITS)
    low = np.uint64((1 << LOW_BITS) - 1)
    return np.stack([np.bitwise_or.reduce((spread(minima, k, k + lanes) & low) << shifts, axis=1)
                     for k in range(0, MINIMA, lanes)], axis=1)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for chance agreement."""
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    agree = 1 - np.bitwise_count(differ & _LANES).sum(axis=-1) * LOW_BITS / (64 * len(one))
    chance = 0.5 ** LOW_BITS
    return (agree - chance) / (1 - chance)


def may_reach(level: float, one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Places of the signatures whose similarity to one may be ``level``: first by a quarter of the minima, then by all."""
    places = np.arange(len(many))
    chance = 0.5 ** LOW_BITS
    agree = level + (1 - level) * chance
    for width in (len(one) // 4, len(one)):
        error = np.sqrt(agree * (1 - agree) * LOW_BITS / (64 * width)) / (1 - chance)
        places = places[estimate(one[:width], many[places, :width]) >= level - SLACK * error]
    return places


def _sketch(n: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for a, b in batches(part.column("text"), SKETCH_BYTES):
                sets = shingle_sets(part.column("text").slice(a, b - a), n)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                signatures: list = [None] * len(sets)
                if full:
                    minima = minima_of([sets[i] for i in full])
                    banded = spread(minima, 0, BANDED)
                    bands = mix(sum(banded[:, _BANDS[:, r]] * _FACTORS[r].astype(np.uint64) for r in range(ROWS)))
                    for i, k, s in zip(full, bands.view(np.int64), pack(minima)):
                        keys[i], signatures[i] = k, s.tobytes()
                sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").slice(a, b - a), part.column("text_hash").slice(a, b - a),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0].view(np.int64)),
                     pa.array(sums[:, 1].view(np.int64)), pa.array(signatures, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "text_hash", "n_shingles", "set_a", "set_b", "signature", "bands"])
    return run


def _joined(table: pa.Table, sizes: np.ndarray, percent: int, confirm=None) -> pa.Table:
    """Join the rows of one block, or pair of blocks, that may be linked, as (node, root).

    Rows with one ``label`` are known to be connected and not compared.
    ``confirm(i, others)`` gives those of the others that are really linked with row ``i``.
    """
    nodes, labels = table.column("node").to_numpy(), table.column("label").to_numpy()
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(nodes), -1)
    root = np.arange(len(nodes))
    for i in range(len(nodes) - 1):
        later = slice(i + 1, None)
        # Sizes alone rule out most: the smaller set must hold enough of the larger.
        fit = i + 1 + np.flatnonzero(
            (root[later] != root[i]) & (labels[later] != labels[i])
            & (100 * np.minimum(sizes[later], sizes[i]) >= percent * np.maximum(sizes[later], sizes[i])))
        if len(fit):
            fit = fit[may_reach(percent / 100, signatures[i], signatures[fit])]
        if len(fit) and confirm:
            fit = confirm(i, fit)
        if len(fit):
            together = np.unique(np.append(root[fit], root[i]))
            root[np.isin(root, together)] = together[0]
    linked = root != np.arange(len(nodes))
    return pa.table({"node": nodes[linked], "root": nodes[root[linked]]})


def _alike(percent: int):
    """Join rows by their signatures alone."""
    def run(table: pa.Table) -> pa.Table:
        return _joined(table, table.column("n_shingles").to_numpy(), percent)
    return run


def _links(n: int, percent: int):
    """Join rows by their full shingle sets."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        _, keep = np.unique(table.column("node").to_numpy(), return_index=True)
        table = table.take(keep)
        text = table.column("text").combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        sets = [s for a, b in batches(text) for s in shingle_sets(text.slice(a, b - a), n)]
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        vocabulary, words = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(vocabulary), bool)

        def confirm(i: int, others: np.ndarray) -> np.ndarray:
            own = words[ends[i] - sizes[i]:ends[i]]
            marked[own] = True
            common = np.array([np.count_nonzero(marked[words[ends[j] - sizes[j]:ends[j]]]) for j in others])
            marked[own] = False
            return others[100 * common >= percent * (sizes[i] + sizes[others] - common)]

        return _joined(table, sizes, percent, confirm)
    return run


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Deal each group's rows to blocks; ``blocks`` says how many a group needs."""
    needed = members.groupBy("component").agg(F.ceil(blocks).alias("blocks"))
    return members.join(needed, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def _every_pair(dealt: DataFrame) -> DataFrame:
    """Rows of two blocks meet once for each pair of blocks ``i`` and ``j``."""
    return (dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))


def _own_block(dealt: DataFrame) -> DataFrame:
    """Rows meet those of their own block and the group's first row, which is in every block."""
    mine = F.when(F.col("node") == F.col("component"), F.expr("sequence(0L, blocks - 1)")).otherwise(F.array("block"))
    return dealt.withColumn("i", F.explode(mine)).withColumn("j", F.col("i"))


def alike_groups(members: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of rows that resemble, by signature, one of their group with another ``label``."""
    pairs = _every_pair(_in_blocks(members, F.count(F.lit(1)) / BLOCK_SIGNATURES))
    return components(pairs.select("component", "i", "j", "node", "label", "signature", "n_shingles")
                      .groupBy("component", "i", "j").applyInArrow(_alike(percent), "node long, root long"))


def candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Rows of sketches that share a band key and a like signature with another, with their group as ``component``."""
    keyed = classes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("band", "key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    stars = keyed.join(shared, ["band", "key"]).select("node", "first").where("node > first").distinct()
    slim = classes.drop("bands").withColumn("label", F.col("node"))
    banded = written(components(stars).join(slim, "node"), "candidate-groups")
    return written(alike_groups(banded, percent).join(slim, "node"), "alike-groups")


def sketches(texts: DataFrame, shingle: int) -> DataFrame:
    """Size, identity, signature and band keys of each text's shingle set, beside its ``id`` and the hash of its ``text``."""
    return texts.select("id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sketch(shingle), "id long, text_hash long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int) -> DataFrame:
    """One row per document with its group's best row as ``best`` (null where it is alone)."""
    given = docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text"))
    hashed = given.withColumn("text_hash", F.xxhash64("text"))
    rows = written(sketches(given, shingle).withColumn("row", F.monotonically_increasing_id()), "sketches")
    filled = rows.where("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    classes = written(filled.groupBy(*same).agg(F.min("row").alias("node")), "shingle-classes")
    one_each = filled.join(classes.select(F.col("node").alias("row")), "row", "left_semi").select(
        F.col("row").alias("node"), "id", "text_hash", "n_shingles", "signature", "bands")

    texts = hashed.withColumnRenamed("id", "of").withColumnRenamed("text_hash", "as")
    of_text = F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("as"))
    confirmed = lambda met: (met.join(texts, of_text).select("component", "i", "j", "node", "label", "signature", "text")
                             .groupBy("component", "i", "j").applyInArrow(_links(shingle, percent), "node long, root long"))
    needed = F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_shingles") * 8 / BLOCK_BYTES)
    dealt = written(_in_blocks(candidates(one_each, percent), needed), "group-members")
    near = written(confirmed(_own_block(dealt)), "links-in-blocks")
    # Groups of several blocks: what is still apart, although signatures are alike, meets over all blocks.
    labelled = (dealt.where("blocks > 1").drop("label", "blocks", "block")
                .join(components(near).withColumnRenamed("component", "label"), "node", "left")
                .withColumn("label", F.coalesce("label", "node")))
    apart = written(labelled, "labelled-members")
    rest = alike_groups(apart, percent).join(apart.drop("component"), "node")
    far = confirmed(_every_pair(_in_blocks(rest, needed)))
    linked = components(near.union(far))

    named = classes.join(linked, "node", "left").select(*same, F.coalesce("component", "node").alias("group"))
    placed = written(rows.select("id", "text_hash", "row", *same).join(named, same, "left")
                     .withColumn("group", F.coalesce("group", F.col("row"))), "near-copies")
    best = placed.groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull().alias("absent"), "id", "row")).alias("best"), F.count(F.lit(1)).alias("n"))
    return placed.join(best.where("n > 1").drop("n"), "group", "left")


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                     percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the shingles they share are at least
    ``percent`` of all shingles of the two.  Words are compared after
    lower-casing A-Z.  ``component_id`` is the smallest id reachable over
    links.  One row of each component stays, that with the smallest id; of
    repeated rows with that id, one.  Documents without words are linked with
    nothing.  Rows without an id can link others but never name a component;
    where all lack one, ``component_id`` is null.
    """
    grouped = _grouped(docs, id_col, text_col, shingle, percent)
    alone = F.col("best").isNull()
    return grouped.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("component_id"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                     percent: int = 80) -> DataFrame:
    """The documents that stay, one of each group, with all their columns."""
    near = _grouped(docs, id_col, text_col, shingle, percent).where("best IS NOT NULL")
    marks = written(near.groupBy(row_key(F.col("id"), F.col("text_hash")).alias("key"))
                    .agg(F.max(F.col("best.row") == F.col("row")).alias("stays")), "near-marks")
    return keep_marked(docs, row_key(F.col(id_col), F.xxhash64(whole(F.col(text_col)))), marks)
