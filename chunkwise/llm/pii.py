"""Personal data in texts: checked patterns, and boosted trees over wider candidates.

Four patterns with checks (ranges, check digits, number of digits) find what
is surely personal data.  Two more generators propose every token that holds
a digit or an @ sign, and every run of digit groups, which may lie inside a
token or span several.  Boosted trees judge those by their format and by the
words before and after them.  They learn from the data itself: a stretch that holds a
checked span is an example of personal data, any other is not; the checks are
not among the features, so the trees also accept what a check misses, such as
a card number with a typing error.  The score from which a stretch is taken is
set on all stretches that the trees did not learn from, where at least the
wanted share must be right.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.llm import spans as S
from chunkwise.llm.text import whole, written

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN = r"(?<![^\x20\x09-\x0D])[^0-9@\x20\x09-\x0D]*+[0-9@][^\x20\x09-\x0D]*+"
GROUPS = r"[+(]{0,2}+[0-9]++(?:[\x20().+-]++[0-9]++)*+"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
ORDER = ("rank", "start")
MOST_EXAMPLES = 20_000
PRECISION = 0.95
#: Characters looked at on each side of a stretch, words taken from them, and places for hashed words.
AROUND = 48
WORDS_AROUND = 3
WORD_PLACES = 256

#: What the trees see of a stretch.
FEATURES = {
    "length": lambda t: F.length(t),
    "digits": lambda t: F.length(F.regexp_replace(t, "[^0-9]", "")),
    "letters": lambda t: F.length(F.regexp_replace(t, r"[^\p{L}]", "")),
    "groups": lambda t: F.regexp_count(t, F.lit("[0-9]++")),
    "at_signs": lambda t: F.regexp_count(t, F.lit("@")),
    "dots": lambda t: F.regexp_count(t, F.lit(r"\.")),
    "separators": lambda t: F.regexp_count(t, F.lit(r"[\x20()-]")),
    "starts_with_plus": lambda t: t.startswith("+").cast("int"),
    "assigned": lambda t: t.rlike("[:=\"']").cast("int"),
}


#: What a stretch needs at least to be added, whatever stands around it: an @ sign, the dots of an address, or seven digits.
PLAUSIBLE = lambda t: t.contains("@") | t.rlike(r"[0-9](?:\.[0-9]+){3}") | (F.length(_digits(t)) >= 7)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether 13 to 19 digits end in the right check digit."""
    padded = F.lpad(_digits(match), 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum(F.substring(padded if i % 2 == 0 else doubled, i, 1).cast("int") for i in range(1, 21))
    return F.length(_digits(match)).between(13, 19) & (total % 10 == 0)


def _known(text: Column) -> Column:
    return F.concat(
        S.find(text, EMAIL, "email", 0, lambda m: F.lit(True)),
        S.find(text, IP, "ip", 1, lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
        S.find(text, CARD, "card", 2, _luhn),
        S.find(text, PHONE, "phone", 3, lambda m: F.length(_digits(m)).between(9, 15)))


def _stretches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, each with the text shortly before and after it, up to the next match."""
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(S.find(text, pattern, "likely", 4, lambda m: F.lit(True)).alias("span"),
                         F.transform(gaps, lambda g: F.right(g, F.lit(AROUND))).alias("before"),
                         F.transform(F.slice(gaps, 2, F.size(gaps)), lambda g: F.left(g, F.lit(AROUND))).alias("after"))
    return F.filter(pairs, lambda p: p["span"].isNotNull())


def _context(before: Column, after: Column) -> Column:
    """The nearest words on both sides in lower case, marked by their side."""
    words = lambda side: F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}++"), F.lit(0))
    return F.concat(F.transform(F.slice(F.reverse(words(before)), 1, WORDS_AROUND), lambda w: F.concat(F.lit("<"), w)),
                    F.transform(F.slice(words(after), 1, WORDS_AROUND), lambda w: F.concat(F.lit(">"), w)))


def _accepted(candidates: DataFrame, most_examples: int, precision: float, seed: int) -> DataFrame | None:
    """Candidates that the trees accept; None where there are not two of each class, to learn from and to judge by."""
    around = HashingTF(numFeatures=WORD_PLACES, binary=True, inputCol="context", outputCol="around")
    features = VectorAssembler(inputCols=[*FEATURES, "around"], outputCol="features")
    ready = features.transform(around.transform(candidates)).select(
        "row", "start", "end", "checked", "plausible", "features", F.col("checked").cast("double").alias("label"),
        F.xxhash64(F.lit(seed), "origin", "start", "end").alias("draw"))
    size = {r["checked"]: r["n"] for r in candidates.groupBy("checked").agg(F.count(F.lit(1)).alias("n")).collect()}
    if min(size.get(True, 0), size.get(False, 0)) < 2:
        return None
    personal, other = (ready.where(F.col("checked") == c).orderBy("draw").limit(max(1, min(most_examples // 2, size[c] * 3 // 4)))
                       for c in (True, False))
    # One sorted file: the trees depend on the order of the examples, whose number is bounded.
    chosen = written(personal.union(other).coalesce(1).sortWithinPartitions("draw", "start", "end"), "pii-examples")
    last = {r["checked"]: r["last"] for r in chosen.groupBy("checked").agg(F.max("draw").alias("last")).collect()}
    trees = GBTClassifier(maxDepth=3, maxIter=8, stepSize=0.3, seed=seed).fit(chosen)
    scored = written(trees.transform(ready).select(
        "row", "start", "end", "checked", "plausible", F.round(vector_to_array("probability")[1], 3).alias("score"),
        (F.col("draw") <= F.when(F.col("checked"), last[True]).otherwise(last[False])).alias("learnt")), "pii-scores")
    graded = scored.where("NOT learnt").groupBy("score").agg(
        F.count_if("checked").alias("right"), F.count_if(~F.col("checked")).alias("wrong")).collect()  # at most 1,001 scores
    # The trees took another share of each class, so what is left of a class stands for all of it.
    each_right, each_wrong = size[True] / sum(r.right for r in graded), size[False] / sum(r.wrong for r in graded)
    right = wrong = 0.0
    cut = None
    for r in sorted(graded, key=lambda r: -r.score):
        right, wrong = right + r.right * each_right, wrong + r.wrong * each_wrong
        if right >= precision * (right + wrong):
            cut = r.score
    return scored.where(F.col("score") >= cut) if cut is not None else None


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       most_examples: int = MOST_EXAMPLES, precision: float = PRECISION, seed: int = 5) -> DataFrame:
    """One row per document: id, ``known`` spans and ``likely`` spans.

    Known kinds are ``email``, ``ip``, ``card`` and ``phone``.  Likely spans
    are stretches that the trees accept, that hold no known span and that lie
    in no other such stretch.  They follow from ids and texts alone, however
    the rows are partitioned.  The trees are fitted on at most ``most_examples`` stretches, half of them
    personal data where there is enough.  Where fewer than two stretches are
    of one class, or no score gives the wanted ``precision`` over all
    stretches, nothing is added.  A null text has no spans.
    """
    text = F.col("text")
    found = docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text")).select(
        "id", F.xxhash64("id", "text").alias("origin"), _known(text).alias("known"), _stretches(text, TOKEN).alias("tokens"), _stretches(text, GROUPS).alias("groups"))
    rows = written(found.withColumn("row", F.monotonically_increasing_id()), "pii-spans")
    inside = F.exists("known", lambda k: (k["start"] < F.col("span.end")) & (F.col("span.start") < k["end"]))
    # Digit groups that are a whole token are among the tokens already.
    whole_token = (~F.contains("near.span.found", F.lit(" ")) & ~F.col("near.before").rlike(r"[^\x20\x09-\x0D]\z")
                   & ~F.col("near.after").rlike(r"\A[^\x20\x09-\x0D]"))
    near = rows.select("row", "origin", "known", F.explode("tokens").alias("near")).union(
        rows.select("row", "origin", "known", F.explode("groups").alias("near")).where(~whole_token))
    candidates = near.select("row", "origin", "known", "near.*").select(
        "row", "origin", "span.start", "span.end", inside.alias("checked"), PLAUSIBLE(F.col("span.found")).alias("plausible"), _context(F.col("before"), F.col("after")).alias("context"),
        *[f(F.col("span.found")).cast("double").alias(name) for name, f in FEATURES.items()])
    candidates = written(candidates, "pii-candidates")
    accepted = _accepted(candidates, most_examples, precision, seed)
    if accepted is None:
        return rows.select(F.col("id").alias(id_col), "known", F.array().cast(f"array<{S.SPAN}>").alias("likely"))
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    outermost = (accepted.where("NOT checked AND plausible").withColumn("reached", F.max("end").over(earlier))
                 .where("reached IS NULL OR reached < end"))
    likely = outermost.groupBy("row").agg(F.collect_list(F.struct(
        "start", "end", F.lit("likely").alias("kind"), F.lit(4).alias("rank"), F.lit("").alias("found"))).alias("likely"))
    return rows.join(likely, "row", "left").select(
        F.col("id").alias(id_col), "known", F.coalesce("likely", F.array().cast(f"array<{S.SPAN}>")).alias("likely"))
