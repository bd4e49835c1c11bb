"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm import exact_dedup, mixing, near_dedup, pii, quality, secret_scan, sentencepiece_codec, sharding, spans, substring_dedup, toxicity, warc
from chunkwise.session import data_path, scratch_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the largest id among equal texts, and whether it is that one."""
    return exact_dedup.find_exact_copies(documents(spark, data_dir), keep="largest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its source's target and the words the mix takes from it."""
    return (mixing.mix_sources(documents(spark, data_dir))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its measures, failed rules and verdict under the current policy."""
    judged = quality.judge(quality.rule_ledger(documents(spark, data_dir)), quality.POLICIES["v2"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(quality.POLICIES["base"]) != 0).alias("base_failed"), "kept", "failed",
        "n_lines", "n_capital_words", "n_exclamations", "n_letter_words", "n_stop_words", "n_bullet_lines",
        "n_ellipsis_lines", "line_chars", "dup_line_chars")


def quality_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every policy and rule, the documents that fail the rule, and those that only it rejects."""
    return quality.ablation(quality.rule_ledger(documents(spark, data_dir)))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    folder = scratch_path(spark, "archive")
    warc.write_archive(spark.read.parquet(data_path(data_dir, "pages")), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, where it holds secrets."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    return _span_report(found, ("assign", "access", "hex"), "random", secret_scan.ORDER)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, where it holds personal data."""
    found = pii.find_personal_data(documents(spark, data_dir))
    return _span_report(found, ("email", "ip", "card", "phone"), "likely", pii.ORDER)


def _span_report(found: DataFrame, kinds: tuple[str, ...], added: str, order: tuple[str, ...]) -> DataFrame:
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in kinds], F.sha2(spans.listed(F.col("known"), order), 256).alias("base_sha256"),
                        spans.listed(F.concat("known", added), order).alias("spans"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies it is in, over shingles of four words."""
    return near_dedup.find_near_copies(documents(spark, data_dir), shingle=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, what stays without passages of 13 words that earlier documents hold."""
    return substring_dedup.find_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", "kept_sha256", "factors")


#: Label columns in the order in which the chain predicts them.
CATEGORIES = ("quality", "toxic")


def toxicity_chain(spark: SparkSession, docs: DataFrame, data_dir: str) -> list[toxicity.Link]:
    """The classifier chain, fitted on labelled documents."""
    return toxicity.train(docs, spark.read.parquet(data_path(data_dir, "labels")), CATEGORIES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the probability of each category and whether it is rejected as toxic."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    chain = toxicity_chain(spark, docs, data_dir)
    scored = toxicity.score(docs, chain, CATEGORIES)
    return scored.select("doc_id", "scores.*").withColumn("rejected", toxicity.rejects(F.col("toxic"), chain, CATEGORIES))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its token ids, and whether they decode to the same text."""
    model = sentencepiece_codec.load_model()
    encoded = sentencepiece_codec.encode(documents(spark, data_dir).select("doc_id", "text"), model)
    decoded = sentencepiece_codec.decode(encoded, model)
    return decoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its place in a uniform shuffle into 16 shards whose row counts differ by one at most."""
    return sharding.assign_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
