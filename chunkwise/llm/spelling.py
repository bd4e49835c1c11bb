"""Grouping the spelling variants of a corpus's vocabulary.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's form is its most frequent near word, if that is much more
frequent; following forms to the last gives the root of a group.

Near words are found with a bit-sliced position index: for every position and
letter a bitset says which words of a block have that letter there.  A word is
looked up letter by letter with a few bit operations, each on all words of the
block at once.  One set holds the words that agree so far, others those with
one error so far, which go on one position further after an added letter.

Blocks keep the work in proportion to the vocabulary.  A word is cut into
pieces of about three letters.  One error leaves all pieces but one as they
are, so near words meet where they agree on the rest, and a block holds only
words that differ inside one short piece.  An error counts where the words
first differ, so each pair meets once.  Words stand in a block by falling
frequency: the lowest bit found is the best form and the number of bits the
number of near words, and no table of pairs is ever made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.text import fold_ascii_case, whole, written

LETTERS = r"[A-Za-zÀ-ÿ]"
PIECE = 3
MOST_PIECES = 8
SLICE = 512  # words that share an index, unless one block holds more; and words looked up at a time
LETTERS_AT_ONCE = 1 << 17  # so that very long words share an index with few others
NEAR = "word string, n_near long, form string, form_n long"


def words_of(docs: DataFrame, text_col: str = "text", min_length: int = 7) -> DataFrame:
    """Every run of at least ``min_length`` letters in the texts, as ``word``, with the document's columns as ``doc``.

    A to Z are lower-cased.  Null texts have no words.
    """
    runs = F.regexp_extract_all(fold_ascii_case(whole(F.col(text_col))), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("doc"), F.explode(runs).alias("word"))


def cuts(length: int) -> list[int]:
    """Where the pieces of a word of this length begin, and its end."""
    pieces = min(max(-(-length // PIECE), 1), MOST_PIECES)
    return [k * length // pieces for k in range(pieces + 1)]


def _in_blocks(vocabulary: DataFrame) -> DataFrame:
    """Each word (``word``, ``n``) once per block it stands in.

    Blocks for words of ``length`` letters also hold those with one more.
    ``piece`` is where an error may begin, and ``rest`` a hash of the other
    letters.  Words whose hashes meet by accident share a block to no effect.
    """
    length, piece = F.col("length"), F.col("piece")
    pieces = F.least(F.greatest(F.ceil(length / PIECE), F.lit(1)), F.lit(MOST_PIECES)).cast("int")
    cut: Column = lambda k: F.floor(k * length / F.col("pieces")).cast("int")
    longer = F.length("word") - length
    rest = F.xxhash64(length, piece, F.substring("word", F.lit(1), cut(piece)),
                      F.substring("word", cut(piece + 1) + longer + 1, F.length("word")))
    return (vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length"))
            .withColumn("pieces", pieces)
            .select("*", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
            .select("length", "piece", rest.alias("rest"), "word", "n"))


def _bits(rows: np.ndarray) -> np.ndarray:
    """Booleans as a bitset."""
    return np.packbits(np.pad(rows, (0, -len(rows) % 64)), bitorder="little").view(np.uint64)


class PositionIndex:
    """Bitsets of the words of ``length`` letters, or one more, that have a given letter at a given position."""

    def __init__(self, letters: np.ndarray, longer: np.ndarray, length: int):
        self.length = length
        self.longer, self.same = _bits(longer), _bits(~longer)
        self.at = np.zeros((length + 1, int(letters.max()) + 1, len(self.same)), np.uint64)
        word = np.arange(len(letters))[:, None]
        bit = np.uint64(1) << (word % 64).astype(np.uint64)
        np.bitwise_or.at(self.at, (np.arange(length + 1), letters, word // 64), bit)

    def near(self, ask: np.ndarray, longer: bool, first: int, last: int) -> np.ndarray:
        """For each word asked for, the set of words one error away that first differ in ``[first, last)``."""
        exact = np.broadcast_to(self.same | self.longer, (len(ask), len(self.same)))
        replaced = shifted = np.zeros_like(exact)
        for place in range(self.length):
            here = self.at[place, ask[:, place]]
            # After an added letter, one word is a position ahead of the other.
            ahead = self.at[place, ask[:, place + 1]] if longer else self.at[place + 1, ask[:, place]]
            differs = exact & ~here if first <= place < last else np.uint64(0)
            replaced = replaced & here | differs
            shifted = (shifted | differs) & ahead
            exact = exact & here
        if last == self.length:
            shifted = shifted | exact  # the added letter is the last
        return shifted & self.same if longer else replaced & self.same | shifted & self.longer


def _look_up(length: int, piece: int, words: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Near words within one index; words of a block stand together, the most frequent first."""
    text = np.array(words.to_pylist(), dtype=f"U{length + 1}")
    _, letters = np.unique(text.view(np.uint32), return_inverse=True)
    letters = letters.reshape(len(text), length + 1)
    longer = np.char.str_len(text) > length
    index = PositionIndex(letters, longer, length)
    first, last = cuts(length)[piece:piece + 2]
    found, numbers, best = [], [], []
    for kind in (False, True):
        asked = np.flatnonzero(longer == kind)
        for at in range(0, len(asked), SLICE):
            part = asked[at:at + SLICE]
            near = index.near(letters[part], kind, first, last)
            number = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
            some = number > 0
            near = near[some]
            column = (near != 0).argmax(axis=1)
            lowest = near[np.arange(len(near)), column]
            lowest &= ~lowest + np.uint64(1)
            found.append(part[some])
            numbers.append(number[some])
            best.append(column * 64 + np.bitwise_count(lowest - np.uint64(1)))
    best = np.concatenate(best)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(numbers)), words.take(pa.array(best)),
         pa.array(counts[best])], ["word", "n_near", "form", "form_n"])


def _near_in_blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look words up in indexes of whole blocks; the rows come sorted by block."""
    held = None
    for part in parts:
        held = pa.Table.from_batches([part]) if held is None else pa.concat_tables([held, pa.Table.from_batches([part])])
        if len(held) >= SLICE:
            done = yield from _whole_blocks(held.combine_chunks(), False)
            held = held.slice(done)
    if held is not None and len(held):
        yield from _whole_blocks(held.combine_chunks(), True)


def _whole_blocks(rows: pa.Table, all_here: bool) -> Iterator[pa.RecordBatch]:
    """Look up the blocks that are complete, and return how many rows they had."""
    length, piece, rest = (rows.column(c).to_numpy() for c in ("length", "piece", "rest"))
    new_kind = (length[1:] != length[:-1]) | (piece[1:] != piece[:-1])
    ends = np.flatnonzero(new_kind | (rest[1:] != rest[:-1])) + 1
    kinds = np.flatnonzero(new_kind) + 1
    if all_here:
        ends = np.append(ends, len(rows))
    words, counts = rows.column("word").combine_chunks(), rows.column("n").to_numpy()
    if isinstance(words, pa.ChunkedArray):
        words = words.chunk(0)
    at = 0
    while at < (ends[-1] if len(ends) else 0):
        kind = np.searchsorted(kinds, at, side="right")
        together = min(SLICE, LETTERS_AT_ONCE // int(length[at]) + 1)
        limit = min(at + together, kinds[kind] if kind < len(kinds) else len(rows))
        fits = np.searchsorted(ends, limit, side="right") - 1
        end = int(ends[fits]) if fits >= 0 and ends[fits] > at else int(ends[np.searchsorted(ends, at, side="right")])
        if end - at > 1:
            yield _look_up(int(length[at]), int(piece[at]), words.slice(at, end - at), counts[at:end])
        at = end
    return at


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For every word (``word``, ``n``) with near words: how many, and the most frequent of them with its ``n``.

    Of near words with equal ``n``, the smallest in code point order counts.
    """
    blocks = (_in_blocks(vocabulary).repartition("rest")
              .sortWithinPartitions("length", "piece", "rest", F.desc("n"), "word"))
    found = blocks.mapInArrow(_near_in_blocks, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")))


def _roots(forms: DataFrame, ratio: float) -> DataFrame:
    """The end of each chain of forms, as ``word`` and ``root``.

    Every step goes to a word ``ratio`` times as frequent, so a chain has few
    steps; each join doubles how many are taken.
    """
    steps = 63 / math.log2(ratio)
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 2)))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            break
        reached = written(reached.join(further, "root", "left")
                          .select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return reached


def group_spellings(words: DataFrame, word_col: str = "word", min_length: int = 7, min_count: int = 2,
                    ratio: float = 10.0) -> DataFrame:
    """One row per distinct word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row per occurrence.  Words with fewer letters than
    ``min_length`` or fewer occurrences than ``min_count`` are left out, and
    so are nulls.  ``form`` is the most frequent near word if it occurs at
    least ``ratio`` times as often, else null; ``root`` is the word itself
    where there is no form.  An empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could go round in circles")
    vocabulary = written(words.select(F.col(word_col).alias("word")).where(F.length("word") >= max(min_length, 2))
                         .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    much = F.col("form_n") >= ratio * F.col("n")
    judged = written(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, F.col("form")).alias("form"),
        F.when(much, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = _roots(judged.where("form IS NOT NULL"), ratio)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
