"""Quality rules as a ledger of bits: evaluate once, then judge by any policy.

Each document is measured once.  Every rule sets one bit of ``failed`` when
its measure is out of range.  A policy is a mask of the bits that reject a
document, so changing a policy, or asking what each rule costs, needs the
ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.text import whole, words

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
#: Words that running English text can hardly do without, counted where they stand alone.
STOP_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with")

#: Measures that count matches in the text: name and pattern.
PATTERNS = {
    "n_symbols": SYMBOLS,
    "n_exclamations": r"!(?=[\x20\x09-\x0D]|$)",
    "n_capital_words": r"(?<![\p{L}])\p{Lu}{2,}+(?![\p{L}])",
    "n_bullet_lines": r"(?<![^\n])[\x20\t]*+[-*\u2022\u2023\u25AA\u25CF](?=[\x20\t])",
    "n_ellipsis_lines": r"(?:\.\.\.|\u2026)[\x20\t\r]*+(?=\n|\z)",
}

#: Rules in the order of their bits: name and the SQL condition under which a document fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capital_words": "2 * n_capital_words > n_words",
    "exclamations": "4 * n_exclamations > n_words",
    "word_length": "word_chars > 30 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "few_letter_words": "10 * n_letter_words < 7 * n_words",
    "few_stop_words": "n_stop_words < 2",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
    "ellipsis_lines": "10 * n_ellipsis_lines > 3 * n_lines",
    "repeated_line_chars": "5 * dup_line_chars > line_chars",
}
BIT = {rule: 1 << i for i, rule in enumerate(RULES)}


def mask(*rules: str) -> int:
    """The policy mask that rejects documents failing any of these rules."""
    return sum(BIT[r] for r in set(rules))


#: Policies by name.  Stop words tell only English text apart, so no policy for all languages asks for them.
POLICIES = {
    "base": mask("few_words", "repeated_windows"),
    "v1": mask("few_words", "repeated_windows", "symbols", "capital_words", "exclamations"),
    "v2": mask(*(RULES.keys() - {"few_stop_words"})),
    "english": mask(*RULES),
}


def repeated_words(tokens: str, window: int = WINDOW) -> Column:
    """Words in windows that occur at least twice in the same text, the first time included.

    Windows are compared by 64-bit hash.  Equal ones become neighbours when
    hashes and positions are sorted; each repeated window then adds the words
    up to the next one's start, at most its own length.  Texts whose windows
    all differ skip the sort.
    """
    parts = ", ".join(f"{tokens}[i + {k}]" for k in range(window))
    hashes = f"transform(sequence(0, size({tokens}) - {window}), i -> xxhash64({parts}))"
    return F.expr(f"CASE WHEN size({tokens}) >= {window} THEN {hashes} END")


def characters(texts: str) -> Column:
    """Code points in all texts of an array."""
    return F.length(F.array_join(texts, "")).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the measures that the rules read.

    Null texts measure 0 throughout.
    """
    text = whole(F.col("_text"))
    lines = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).select(
        "_id", words(F.col("_text")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        *[F.regexp_count(text, F.lit(pattern)).cast("long").alias(name) for name, pattern in PATTERNS.items()])
    hashed = lines.select(
        "_id", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), *PATTERNS,
        F.size(F.filter("_words", lambda word: word.rlike(r"\p{L}"))).cast("long").alias("n_letter_words"),
        F.size(F.filter("_words", lambda word: F.lower(word).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("_lines").cast("long").alias("n_lines"), F.array_distinct("_lines").alias("_distinct"), "_lines",
        repeated_words("_words").alias("_windows")).select(
        "*", (F.col("n_lines") - F.size("_distinct")).alias("n_dup_lines"), characters("_lines").alias("line_chars"),
        (characters("_lines") - characters("_distinct")).alias("dup_line_chars")).drop("_lines", "_distinct")
    # Sorted (hash, position) pairs, only where some window repeats.
    paired = hashed.withColumn("_pairs", F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows) "
        "THEN sort_array(transform(_windows, (h, i) -> struct(h, i))) END")).drop("_windows")
    starts = paired.withColumn("_starts", F.expr(
        "CASE WHEN _pairs IS NOT NULL THEN sort_array(transform(filter(_pairs, (p, k) -> "
        "(k > 0 AND get(_pairs, k - 1).h = p.h) OR (k < size(_pairs) - 1 AND get(_pairs, k + 1).h = p.h)), "
        "p -> p.i)) END")).drop("_pairs")
    # The last start has no next one; least() then gives the whole window.
    covered = F.expr(
        f"coalesce(aggregate(zip_with(_starts, slice(_starts, 2, size(_starts)), "
        f"(a, b) -> least(b - a, {WINDOW})), 0L, (s, x) -> s + x), 0L)")
    return starts.withColumn("n_repeat_words", covered).drop("_starts").withColumnRenamed("_id", id_col)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of every document with ``failed``, one bit per rule of :data:`RULES`."""
    bits = [F.when(F.expr(condition), F.lit(BIT[rule])).otherwise(0) for rule, condition in RULES.items()]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failed", total)


def judge(ledger: DataFrame, policy: int) -> DataFrame:
    """Add ``kept``: whether a document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(policy) == 0)


def ablation(ledger: DataFrame, policies: Mapping[str, int] = POLICIES) -> DataFrame:
    """What each rule of each policy does: documents failing it, and those only it rejects.

    The ledger is folded to one row per combination of bits first, so the
    comparison costs the same however many policies there are.
    """
    folded = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    cases = [F.struct(F.lit(name).alias("policy"), F.lit(rule).alias("rule"), F.lit(policy).alias("mask"),
                      F.lit(BIT[rule]).alias("bit"))
             for name, policy in policies.items() for rule in RULES if BIT[rule] & policy]
    each = folded.select("failed", "n", F.explode(F.array(*cases)).alias("case")).select("failed", "n", "case.*")
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return each.groupBy("policy", "rule").agg(
        F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(hit == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_only_by_rule"))
