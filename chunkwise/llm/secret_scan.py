"""Secrets in texts: known forms, and tokens that look random.

Known forms are found by pattern.  Any other long token of letters and digits
is put to two questions.

- Could it be ordinary?  The pairs of neighbouring characters in all texts tell
  how likely a token is as ordinary writing.  Divided by how likely it is as
  random characters, that is a p-value: ordinary writing seldom gets a small one.
- Is it random?  In the encoding it seems to be written in (hex, lower-case
  letters and digits, base32 or base64), are its characters spread evenly over
  the alphabet, does it switch between the halves of the alphabet as often as
  chance would, and does each character leave the next one open?

Testing many tokens makes some ordinary ones look unlikely by accident.  The
share of such accidents among all tokens reported is held below a level by the
Benjamini-Hochberg procedure, run for each encoding and length class on its
own, as short tokens give weaker evidence than long ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.llm import spans as S
from chunkwise.llm.text import whole, written

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]++"""
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
ORDER = ("start", "rank")

#: Encodings: pattern of a whole token, and alphabet.
ENCODINGS = {
    "hex": (r"^[0-9a-f]+$|^[0-9A-F]+$", "0123456789abcdef"),
    "base36": (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    "base32": (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
BINS_PER_DECADE = 20
LEVEL = 0.05
#: Random tokens fail the three tests of randomness this often.
IRREGULAR = 0.001
#: Characters as the pair counts see them: letters without case, any digit as 0, anything else as -.
FOLDED = "abcdefghijklmnopqrstuvwxyz0-"


def _two_sided(z: Column) -> Column:
    """Chance of a normal value at least this far from 0, to about 0.003."""
    return F.exp(-0.717 * F.abs(z) - 0.416 * z * z)


def _p_value(token: Column, alphabet: str) -> Column:
    """Chance that a random token of the alphabet is at least as irregular in one of the three tests."""
    k = len(alphabet)
    n = F.length(token).cast("double")
    squares = sum(F.pow(F.length(token) - F.length(F.replace(token, F.lit(c))), 2) for c in alphabet)
    cubic = F.pow((squares * k / n - n) / (k - 1), 1 / 3)
    even = (cubic - (1 - 2 / (9 * (k - 1)))) / (2 / (9 * (k - 1))) ** 0.5
    halves = F.translate(token, alphabet, "0" * (k // 2) + "1" * (k // 2))
    ones = F.length(F.replace(halves, F.lit("0"))).cast("double")
    expected = 2 * ones * (n - ones) / n + 1
    spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9))
    runs = (F.regexp_count(halves, F.lit("(?<=0)1|(?<=1)0")) + 1 - expected) / F.sqrt(spread)
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - F.lit((k + 1) / 2))
    products = F.zip_with(places, F.slice(places, 2, F.length(token)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda s, x: s + x)
    serial = total(products) / ((k * k - 1) / 12) / F.sqrt(n)
    one_sided = F.when(even > 0, _two_sided(even) / 2).otherwise(0.5)
    return F.least(F.lit(1.0), 3 * F.least(one_sided, _two_sided(runs), _two_sided(serial)))


def pair_scores(texts: DataFrame) -> list[float]:
    """For each pair of folded characters, how much likelier it is in the given texts than at random, as a logarithm.

    ``texts`` has one column, ``text``.  Distinct words are counted first, so a
    frequent word is one row; the result has one number per pair of characters.
    """
    words = (texts.select(F.explode(F.split(F.lower("text"), "[^a-z0-9]+")).alias("word")).groupBy("word")
             .agg(F.count(F.lit(1)).alias("n")).where("word != ''"))
    shown = F.concat(F.lit("-"), F.regexp_replace("word", "[0-9]", "0"), F.lit("-"))
    pairs = (words.select("n", shown.alias("shown"))
             .select("n", F.explode(F.expr("transform(sequence(1, length(shown) - 1), i -> substring(shown, i, 2))")).alias("pair"))
             .groupBy("pair").agg(F.sum("n").alias("n")))
    counts = {r.pair: r.n for r in pairs.collect()}  # at most one row per pair of the folded alphabet
    by_chance = {c: 10 / 64 if c == "0" else 2 / 64 for c in FOLDED}
    scores = []
    for a in FOLDED:
        total = sum(counts.get(a + c, 0) for c in FOLDED)
        # Pairs never seen count as one occurrence, spread as by chance.
        scores += [math.log((counts.get(a + c, 0) + by_chance[c]) / (total + 1) / by_chance[c]) for c in FOLDED]
    return scores


def _ordinary(token: Column, scores: list[float]) -> Column:
    """A bound on the chance that ordinary writing looks as random as this token.

    Among ordinary tokens, those that are c times less likely as such than as
    random characters have a share of at most 1 / c.
    """
    folded = F.concat(F.lit("-"), F.translate(F.lower(token), "123456789+/_", "000000000---"))
    places = F.transform(F.split(folded, ""), lambda c: F.instr(F.lit(FOLDED), c) - 1)
    pairs = F.zip_with(F.slice(places, 1, F.length(folded) - 1), F.slice(places, 2, F.length(folded) - 1),
                       lambda a, b: F.get(F.lit(scores), a * len(FOLDED) + b))
    return F.least(F.lit(1.0), F.exp(F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)))


def _tested(span: Column, scores: list[float]) -> Column:
    """A token's span with its encoding, length class and p-value as ordinary writing, 1 where it is not random."""
    token = span["found"]
    name, p = F.lit("base64"), _p_value(F.translate(token, "-_", "+/"), ENCODINGS["base64"][1])
    for encoding in ("base36", "base32", "hex"):
        pattern, alphabet = ENCODINGS[encoding]
        folded = F.lower(token) if encoding == "hex" else token
        name = F.when(token.rlike(pattern), encoding).otherwise(name)
        p = F.when(token.rlike(pattern), _p_value(folded, alphabet)).otherwise(p)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit("random").alias("kind"),
                    F.lit(3).alias("rank"), F.lit("").alias("found"), name.alias("encoding"),
                    F.floor(F.log2(F.length(token))).alias("length_class"), F.when(p >= IRREGULAR, F.greatest(_ordinary(token, scores), F.lit(1e-30))).otherwise(1.0).alias("p"))


def report_levels(tests: DataFrame, level: float = LEVEL) -> DataFrame:
    """Per ``encoding`` and ``length_class``, the p-value up to which tokens are reported.

    P-values are counted in bins, twenty to a factor of ten, so the procedure
    runs over a few hundred rows whatever the number of tokens; a bin counts
    by its largest p-value, which errs towards leaving a token out.
    """
    group = ["encoding", "length_class"]
    bins = (tests.withColumn("bin", F.floor(-F.log10("p") * BINS_PER_DECADE)).groupBy(*group, "bin")
            .agg(F.count(F.lit(1)).alias("n")))
    smaller = Window.partitionBy(*group).orderBy(F.desc("bin"))
    ranked = (bins.withColumn("upto", F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE))
              .withColumn("rank", F.sum("n").over(smaller)).withColumn("all", F.sum("n").over(Window.partitionBy(*group))))
    return ranked.where(F.col("upto") * F.col("all") <= level * F.col("rank")).groupBy(*group).agg(F.max("upto").alias("upto"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", level: float = LEVEL) -> DataFrame:
    """One row per document: id, ``known`` spans and ``random`` spans.

    Known kinds are ``assign`` (a value of 8 or more characters given to a
    name like password), ``access`` (access key ids) and ``hex`` (32 or more
    hex digits).  Random tokens are reported beside them unless they lie in a
    known span; they need 20 characters, a letter and a digit, and at most
    ``level`` of those reported are ordinary writing.  A null text has no spans.
    """
    scores = pair_scores(docs.select(whole(F.col(text_col)).alias("text")))
    text = F.col("text")
    mixed = lambda token: token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    found = docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text")).select(
        "id", F.concat(S.find(text, ASSIGN, "assign", 0, lambda m: m.rlike(ASSIGNED)),
                       S.find(text, ACCESS, "access", 1, lambda m: F.length(m) >= 16),
                       S.find(text, HEX, "hex", 2, lambda m: F.lit(True))).alias("known"),
        S.find(text, TOKEN, "random", 3, mixed).alias("tokens"))
    outside = F.filter("tokens", lambda t: ~F.exists("known", lambda s: (s["start"] <= t["start"]) & (t["end"] <= s["end"])))
    tested = written(found.withColumn("tokens", outside).withColumn("tokens", F.transform("tokens", lambda t: _tested(t, scores))), "secret-tests")
    levels = report_levels(tested.select(F.explode("tokens").alias("t")).select("t.encoding", "t.length_class", "t.p"), level)
    # One number for each encoding and power of two of the length.
    limits = {f"{r.encoding}{r.length_class}": r.upto for r in levels.collect()}
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None
    upto = lambda t: F.coalesce(limit[F.concat(t["encoding"], t["length_class"])], F.lit(0.0)) if limits else F.lit(0.0)
    random = F.filter("tokens", lambda t: t["p"] <= upto(t))
    return tested.select(F.col("id").alias(id_col), "known", F.transform(random, lambda t: t.dropFields(
        "encoding", "length_class", "p")).alias("random"))
