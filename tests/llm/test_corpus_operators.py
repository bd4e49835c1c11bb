"""The corpus operators on small texts, compared with plain Python versions.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkwise.llm import (exact_dedup, mixing, near_dedup, pii, quality, secret_scan, sentencepiece_codec,
                           substring_dedup, toxicity, warc)
from chunkwise.llm.wordhash import runs_of, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = ("doc_id long, text string, source string, size int, target int, digest string, tokens string, "
          "node int, component int, id int, known int, kept int")


def texts(seed: int = 3) -> list[str | None]:
    """Random word sequences with copies, near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "naïve", "日本"]
    found = [" ".join(rng.choices(vocabulary, k=rng.choice((3, 20, 60, 200)))) for _ in range(25)]
    passage = " ".join(rng.choices(vocabulary, k=15))
    near = found[3].split()
    found += [found[3].upper(), found[3], found[4] + " " + passage, passage + "\n" + found[5], " ".join(near[:-1] + ["end"])]
    found += [found[7] + " more", "a b", "A  b", "", None, None, " \n\t", "one", "w1 " * 3000, passage + " " + passage]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """Texts under ids in no order, with columns whose names the operators use themselves."""
    rows = [((i * 7) % 101, t, None if i % 9 == 0 else f"s{i % 4}") + (1, 2, "x", "y", 3, 4, 5, 6, 7) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def given(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, given, keep, best):
    groups: dict[str, list[int]] = {}
    for i, t in given.items():
        groups.setdefault(fold(t), []).append(i)
    rows = exact_dedup.find_exact_copies(docs, keep=keep).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == {
        (i, best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    stay = exact_dedup.drop_exact_copies(docs, keep=keep)
    assert stay.columns == docs.columns and sorted(r.doc_id for r in stay.collect()) == sorted(map(best, groups.values()))


def test_repeated_rows_and_missing_ids_leave_one_copy(spark):
    rows = [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_dedup.find_exact_copies(docs)
    assert found.where("kept").count() == 2 and found.where("kept AND keep_id = 1").count() == 1
    assert exact_dedup.drop_exact_copies(docs).count() == 2
    near = near_dedup.find_near_copies(docs)
    assert near.where("kept").count() == 2 and near_dedup.drop_near_copies(docs).count() == 2


def shingles(text: str, n: int) -> set:
    words = WORD.findall(fold(text))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_copies(docs, given):
    sets = {i: shingles(t, 4) for i, t in given.items()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = near_dedup.find_near_copies(docs, shingle=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert any(g != i for i, g in group.items())
    assert near_dedup.drop_near_copies(docs, shingle=4).columns == docs.columns


def test_groups_cut_into_blocks_keep_their_links(docs, monkeypatch):
    whole = near_dedup.find_near_copies(docs, shingle=4).collect()
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 1)
    assert sorted(near_dedup.find_near_copies(docs, shingle=4).collect()) == sorted(whole)


def test_large_groups_keep_links_that_cross_blocks(spark, monkeypatch):
    """Two chains of near copies whose first texts are far apart, and pages of one template that are not linked."""
    rng = random.Random(4)
    vocabulary = [f"v{i}" for i in range(5000)]
    text, rows = rng.choices(vocabulary, k=120), []
    for i in range(60):  # each differs from the one before by a few words at one place
        text = text[:2 * i] + rng.choices(vocabulary, k=4) + text[2 * i + 4:]
        rows.append((i, " ".join(text)))
    template = rng.choices(vocabulary, k=100)
    rows += [(i, " ".join(template + rng.choices(vocabulary, k=50))) for i in range(100, 200)]
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 8)
    found = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shingle=4).collect()
    sets = {i: shingles(t, 4) for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {r.doc_id: r.component_id for r in found} == group
    assert group[59] == 0 and group[199] == 199


def test_pages_of_one_template_part_before_texts_are_compared(spark):
    rng = random.Random(9)
    vocabulary = [f"v{i}" for i in range(50000)]
    template = rng.choices(vocabulary, k=200)
    pages = [" ".join(template + rng.choices(vocabulary, k=100)) for _ in range(600)]
    pages.append(pages[0] + " end")
    sketch = near_dedup.sketches(spark.createDataFrame(list(enumerate(pages)), "id long, text string"), 5)
    alike = near_dedup.candidates(sketch.withColumnRenamed("id", "node"), 80)
    assert {r.node for r in alike.collect()} == {0, 600}


def test_repeated_passages(docs, given):
    words = {i: t.encode().split() for i, t in given.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    want = set()
    for i, w in words.items():
        gone = {p for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for p in range(k, k + 13)}
        left = b" ".join(x for p, x in enumerate(w) if p not in gone)
        want.add((i, len(w), len(gone), hashlib.sha256(left).hexdigest()))
    rows = substring_dedup.find_repeated_passages(docs).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want
    assert all(sum(f.words for f in r.factors) == r.n_removed for r in rows) and any(r.n_removed for r in rows)
    for r in rows:
        for f in r.factors:
            assert f.source < r.doc_id
            assert words[r.doc_id][f.first:f.first + f.words] == words[f.source][f.source_first:f.source_first + f.words]


def test_factors_run_as_long_as_their_source_and_meet_without_gaps(spark):
    first, second = [f"a{i}" for i in range(100)], [f"b{i}" for i in range(50)]
    joined = first[10:90] + second[:20]
    rows = [(1, " ".join(first)), (2, " ".join(second)), (3, " ".join(["x", *joined, "y"])),
            (4, " ".join(joined[70:90])), (5, " ".join(first[:12]))]
    found = substring_dedup.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    parsed = {r.doc_id: [tuple(f) for f in r.factors] for r in found.collect()}
    assert parsed == {1: [], 2: [], 3: [(1, 80, 1, 10), (81, 20, 2, 0)], 4: [(0, 20, 3, 71)], 5: []}


def test_words_with_the_hash_of_others_stay():
    held = [f"w{i}" for i in range(40)]
    blocks = pa.array([{"source": 1, "first": 0, "words": " ".join(held)}])
    runs = runs_of(word_hashes(pa.array([" ".join(held)]))[0], 13)
    other = [w.encode() for w in held[:20] + ["else"] + held[21:]]  # with the hashes of the block's own words
    assert [(f["first"], f["words"]) for f in substring_dedup.factors(other, runs, blocks, 13)] == [(0, 20), (21, 19)]


def test_source_targets_and_copies(docs, given):
    rows = mixing.mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes: Counter = Counter()
    for i, t in given.items():
        sizes[source[i]] += len(WORD.findall(t))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, open_sources = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-6:  # share what is left until nobody exceeds three times its size
        share = left / sum(weight[s] for s in open_sources)
        left = 0.0
        for s in sorted(open_sources, key=str):
            target[s] += share * weight[s]
            if target[s] > 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_sources.discard(s)
    for r in rows:
        assert r.target == pytest.approx(target[source[r.doc_id]], rel=1e-6)
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate) <= r.copies <= int(rate) + 1 and r.copies <= 3
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    emitted = mixing.emit_mix(docs)
    assert emitted.columns == docs.columns and emitted.count() == sum(r.copies for r in rows)


@pytest.mark.parametrize("count,gap", [(10, 0.1), (50, 0.02)])
def test_sources_of_few_uneven_documents_come_near_their_targets(spark, count, gap):
    rng = random.Random(count)
    rows = [(k * 1000 + i, "w " * rng.choice((5, 40, 300, 900)), f"s{k}") for k in range(6) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken: Counter = Counter()
    for r in (found := mixing.mix_sources(docs).collect()):
        taken[r.target, r.doc_id // 1000] += r.size * r.copies
    sizes = {r.doc_id // 1000: r.source_size for r in found}
    assert all(abs(total - target) <= gap * sizes[k] for (target, k), total in taken.items())
    emitted = Counter(r.doc_id for r in mixing.emit_mix(docs).collect())
    assert emitted == Counter({r.doc_id: r.copies for r in found if r.copies})


def test_quality_measures_and_ablation(docs, given):
    ledger = quality.rule_ledger(docs)
    for r in ledger.collect():
        words = WORD.findall(given[r.doc_id])
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in given[r.doc_id].split("\n") if WORD.search(line)]
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall("[#*$%&|<>]", given[r.doc_id])))
        assert bool(r.failed & quality.BIT["few_words"]) == (len(words) < 10)
    effect = {(r.policy, r.rule): r.failing for r in quality.ablation(ledger).collect()}
    assert effect["base", "few_words"] == sum(len(WORD.findall(t)) < 10 for t in given.values())


#: Made-up texts, each with the rules it fails among those for texts of at least ten words.
FAULTY = {
    "The cat and the dog sat near that old tree with their many friends.": set(),
    "Le chat noir dort toujours devant la vieille maison pendant que nous mangeons.": {"few_stop_words"},
    "to be a b c d e f g to be i j k": {"short_words"},
    "the 10 20 30 40 and 50000 60000 70000 80000 90000 100000": {"few_letter_words"},
    "- the first line of the list\n  * another line of that\n\u2022 third one with words": {"bullet_lines"},
    "the start of that story...\nand then it goes on\u2026 \nto the very end of it": {"ellipsis_lines"},
    "the same long line of words\nand one more\nthe same long line of words": {"repeated_windows", "repeated_line_chars"},
    "the words$ of that& text| carry< more> signs* than% others# should have": {"symbols"},
    "THE CAT AND THE DOG sat NEAR THAT old TREE WITH friends": {"capital_words"},
    "the cat! and! the! dog! sat! near that old tree with friends": {"exclamations"},
    "of the " + "x" * 400 + " and that one with some more words here": {"word_length"},
    "the curious cat and the friendly dog rested near that ancient tree\nok\nok\nok\nok": {"repeated_lines"},
}


def test_every_quality_rule_and_what_it_alone_rejects(spark):
    docs = spark.createDataFrame(list(enumerate(FAULTY)), "doc_id int, text string")
    ledger = quality.rule_ledger(docs)
    failed = {r.doc_id: {rule for rule, bit in quality.BIT.items() if r.failed & bit} for r in ledger.collect()}
    assert failed == dict(enumerate(FAULTY.values()))
    effect = {r.rule: (r.failing, r.rejected_only_by_rule) for r in quality.ablation(ledger).where("policy = 'english'").collect()}
    for rule in quality.RULES:
        assert effect[rule] == (sum(rule in f for f in FAULTY.values()), sum({rule} == f for f in FAULTY.values()))
    assert quality.judge(ledger, quality.POLICIES["v2"]).where("kept").count() == 2


def spans_of(df, column, kind):
    return {r.doc_id: [(s.start, s.end) for s in r[column] if s.kind == kind] for r in df.collect()}


def test_secrets(spark):
    key = "AKIA" + "ABCD1234EFGH5678"
    rows = [(1, f"é {key} x"), (2, 'Password = "hunter2hunter2" ok'), (3, "secret: short"), (4, "0123456789abcdef" * 2),
            (5, None)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert spans_of(found, "known", "access")[1] == [(2, 22)]
    assert spans_of(found, "known", "assign") == {1: [], 2: [(0, 26)], 3: [], 4: [], 5: []}
    assert spans_of(found, "known", "hex")[4] == [(0, 32)]


def test_random_tokens_stand_out_from_names(spark):
    rng = random.Random(1)
    alphabet = secret_scan.ENCODINGS["base64"][1]
    words = ["north", "river", "station", "cache", "server", "release", "index", "worker", "build", "garden", "paper"]
    prose = [(i, " ".join(rng.choices(words + ["the", "of", "and", "under", "17", "2024"], k=80))) for i in range(1000, 1200)]
    tokens = {i: "".join(rng.choices(alphabet, k=40)) for i in range(200)}
    tokens |= {i: "-".join(rng.sample(words, 3)) + f"-{rng.randint(1, 9999)}" for i in range(200, 500)}
    tokens |= {i: "".join(w.title() for w in rng.sample(words, 4)) + str(rng.randint(10, 99)) for i in range(500, 800)}
    rows = [(i, f"see {token} there") for i, token in tokens.items()]
    found = spans_of(secret_scan.find_secrets(spark.createDataFrame(prose + rows, "doc_id long, text string")), "random", "random")
    assert sum(found[i] == [(4, 44)] for i in range(200)) >= 190
    assert sum(bool(found[i]) for i in range(200, 500)) < 15 and sum(bool(found[i]) for i in range(500, 800)) < 15


def test_personal_data(spark):
    rows = [(1, "write to jo.doe@mail.example.org+x@y.example now"), (2, "from 10.0.0.255 not 10.0.0.256"),
            (3, "card 4539 1488 0343 6467 not 4539 1488 0343 6468"), (4, "call +1 (555) 010-9999."), (5, None), (6, "9" * 50_000)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert spans_of(found, "known", "email")[1] == [(9, 32), (32, 44)]
    assert spans_of(found, "known", "ip")[2] == [(5, 15)]
    assert spans_of(found, "known", "card")[3] == [(5, 24)]
    assert spans_of(found, "known", "phone")[4] == [(5, 22)]


def card_numbers(count: int, seed: int) -> list[str]:
    """Made-up numbers of 16 digits with a right check digit."""
    rng = random.Random(seed)
    bodies = ["4" + "".join(rng.choices("0123456789", k=14)) for _ in range(count)]
    doubled = lambda body: sum(int("0246813579"[int(d)] if i % 2 == 0 else d) for i, d in enumerate(body))
    return [body + str(-doubled(body) % 10) for body in bodies]


def mistyped(number: str) -> str:
    return number[:-1] + str((int(number[-1]) + 1) % 10)


def test_rare_personal_data_sets_the_score_over_all_stretches(spark):
    cards = card_numbers(101, 1)
    rows = [(i, f"paid {n} then") for i, n in enumerate([mistyped(cards[0]), *cards[1:]])]
    rows += [(i, f"row {i} then") for i in range(1000, 5000)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), most_examples=60)
    likely = spans_of(found, "likely", "likely")
    assert {i: s for i, s in likely.items() if s} == {0: [(5, 21)]}


def test_words_around_numbers_of_one_format_tell_them_apart(spark):
    cards = card_numbers(800, 2)
    spaced = lambda i, n: " ".join(n[k:k + 4] for k in range(0, 16, 4)) if i % 2 else n
    rows = [(i, f"my card {spaced(i, n)} expired") for i, n in enumerate(cards[:400])]
    rows += [(i, f"your order {spaced(i, mistyped(n))} shipped") for i, n in enumerate(cards[400:], 400)]
    rows += [(i, f"my card {spaced(i, mistyped(cards[i - 1000]))} expired") for i in (1000, 1001)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    likely = spans_of(found, "likely", "likely")
    assert {i: s for i, s in likely.items() if s} == {1000: [(8, 24)], 1001: [(8, 27)]}


def test_likely_personal_data_does_not_depend_on_partitions(spark):
    rng = random.Random(8)
    cards = card_numbers(300, 3)
    rows = [(i, f"my card {n if i % 40 else mistyped(n)} and {rng.randint(0, 9)} of {rng.randint(0, 10 ** 9)}") for i, n in enumerate(cards)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, other = (pii.find_personal_data(d, most_examples=200) for d in (docs.coalesce(1), docs.repartition(7)))
    found = spans_of(one, "likely", "likely")
    assert found == spans_of(other, "likely", "likely") and any(found.values())
    assert all(end - start >= 7 for spans in found.values() for start, end in spans)


def test_archive_gives_every_page_back(spark, scratch):
    page = "<p>ü</p>" * 200
    rows = [(1, "http://a/ b", page), (5, "http://b", page), (3, None, "short"), (4, "http://c", "short"), (6, "http://d", None)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive")
    records = warc.read_archive(spark, f"{scratch}/archive")
    found = {r.page_id: r for r in records.withColumn("record", warc.record_bytes(records)).collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items()} == {i: html or "" for i, _, html in rows}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {1: ("revisit", 5)}
    for r in found.values():  # a record is a version, named fields with a date, an empty line and its content
        head, _, content = bytes(r.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert int(fields["Content-Length"]) == len(content) - 4 and fields["WARC-Type"] == r.record_type
    assert found[5].payload_digest == hashlib.sha1(page.encode()).hexdigest()
    assert bytes(found[5].record).endswith(page.encode() + b"\r\n\r\n") and b"http://a/%20b" in bytes(found[1].record)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    plain, bad = [f"word{i}" for i in range(300)], ["nasty", "vile", "awful"]
    rows = [(i, " ".join(rng.choices(plain, k=40) + (rng.choices(bad, k=3) if i % 4 == 0 else []))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("even"),
                         (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 250")
    chain = toxicity.train(docs, labels, ["even", "toxic"])
    held_out = toxicity.drop_toxic(docs.where("doc_id >= 250"), chain, ["even", "toxic"])
    assert {r.doc_id for r in held_out.collect()} == {i for i in range(250, 400) if i % 4}
    blank = toxicity.train(docs, labels.where("doc_id < 0"), ["even", "toxic"])
    assert toxicity.score(docs, blank, ["even", "toxic"]).where("scores.toxic != 0.5").count() == 0


def test_categories_without_labels_reject_nothing(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices([f"word{i}" for i in range(300)], k=40) + ["nasty"] * (i % 4 == 0))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    elsewhere = labels.withColumn("doc_id", F.col("doc_id") + 1000)
    for given, kept in ((labels, 150), (elsewhere, 200), (labels.where("false"), 200), (labels.withColumn("toxic", F.col("quality")), 200)):
        chain = toxicity.train(docs, given, ["quality", "toxic"])
        assert toxicity.drop_toxic(docs, chain, ["quality", "toxic"]).count() == kept
    among_others = toxicity.train(docs, elsewhere.union(labels), ["quality", "toxic"], most_rows=200)
    assert among_others[1].examples == 200


def test_token_ids_round_trip_and_do_not_depend_on_parts(docs, given):
    model = sentencepiece_codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentencepiece_codec.encode(docs, model)
    assert {r.doc_id: r.decoded for r in sentencepiece_codec.decode(encoded, model).collect()} == given
    prose = docs.select("doc_id", F.regexp_replace("text", "[0-9]", "e").alias("text"))
    cut = {r.doc_id: r.tokens for r in sentencepiece_codec.encode(prose, model, part=20).collect()}
    assert cut == {r.doc_id: r.tokens for r in sentencepiece_codec.encode(prose, model).collect()}


def test_empty_tables(docs, scratch):
    none = docs.where("doc_id < 0")
    for operator in (exact_dedup.find_exact_copies, near_dedup.find_near_copies, substring_dedup.find_repeated_passages,
                     mixing.mix_sources, mixing.emit_mix, quality.rule_ledger, secret_scan.find_secrets, pii.find_personal_data):
        assert operator(none).count() == 0
