"""Spelling variants compared with a plain search over all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chunkwise.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def grouped(counts: dict[str, int], ratio: float = 10) -> set[tuple]:
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= ratio * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}


def occurrences(seed: int, letters: str) -> list[str]:
    rng = random.Random(seed)
    bases = ["".join(rng.choices(letters, k=rng.choice((7, 8, 9, 12, 13, 30)))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa"]
    found = []
    for w in bases:
        found += [w] * rng.choice((2, 3, 40, 400))
        for _ in range(6):
            k = rng.randrange(len(w) + 1)
            v = rng.choice((w[:k] + rng.choice(letters) + w[k:], w[:k] + w[k + 1:], w[:k] + rng.choice(letters) + w[k + 1:]))
            found += [v] * rng.choice((1, 2, 20))
    return found


@pytest.mark.parametrize("seed,letters", [(1, "abcé"), (2, "ab"), (3, "abcdefghijklmnopqrstuvwxyzßàÿ")])
def test_equals_a_search_over_all_pairs(spark, seed, letters):
    words = occurrences(seed, letters)
    rng = random.Random(seed)
    rng.shuffle(words)
    given = spark.createDataFrame([(w, 1, "x") for w in words] + [(None, 2, "y"), ("short", 3, "z")], "word string, n int, form string")
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    assert {tuple(r) for r in spelling.group_spellings(given).collect()} == grouped(counts)


def test_very_long_words_and_blocks_larger_than_a_slice(spark):
    many = [f"abcd{x}{y}{z}efgh" for x in "abcdefghijk" for y in "abcdefghijk" for z in "abcdefghijk"]  # all in one block
    long = ["ab" * 4000, "ab" * 4000 + "a", "ab" * 2000 + "b" + "ab" * 2000]
    words = many * 2 + long * 2 + [long[0]] * 30
    found = {r.word: r for r in spelling.group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert all(found[w].n_near == 30 for w in many)
    assert found[long[1]].form == found[long[2]].root == long[0]


def test_words_are_whole_runs_of_letters_with_only_a_to_z_folded(spark):
    docs = spark.createDataFrame([(1, "GRÖSSERE Fälle, x123abcdefgh naïveté_s"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(r.word for r in spelling.words_of(docs).collect()) == ["abcdefgh", "grÖssere", "naïveté"]


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "word string")
    assert spelling.group_spellings(nothing).collect() == []


def test_ratio_must_rise(spark):
    with pytest.raises(ValueError):
        spelling.group_spellings(spark.createDataFrame([("abcdefgh",)], "word string"), ratio=1)


def test_chains_of_forms_end_at_the_last(spark):
    steps = ["baaaaaaa", "bbaaaaaa", "bbbaaaaa", "bbbbaaaa"]
    rows = spark.createDataFrame([(w, 2 * 10 ** k) for k, w in enumerate(steps)], "word string, n int")
    given = rows.select("word", F.explode(F.sequence(F.lit(1), "n"))).select("word")
    assert {r.word: r.root for r in spelling.group_spellings(given).collect()} == dict.fromkeys(steps, steps[-1])
