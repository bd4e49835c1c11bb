"""Web archive records in a content-addressed store.

An archive is a folder of two tables.  ``payloads`` holds every distinct
payload once, under its SHA-256.  ``headers`` holds the exact header block of
every record and the digest of its payload.  Joining them gives the records
back, byte for byte.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.text import whole

REVISIT_FROM = 1000
CONTENT = ["digest", "sha1", "payload_bytes"]
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def header_block(fields: dict[str, Column]) -> Column:
    """Header lines in order, without those whose value is null, ending in an empty line."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), F.lit("\r\n"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header field, null if it is absent."""
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", revisit_from: int = REVISIT_FROM, date: str | None = None) -> None:
    """Write one record per page into a new archive folder.

    The payload is the page's HTML in UTF-8; null is an empty payload.  Of
    records with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest id is the response, and the others revisit it; repeated
    rows of that page are responses too.  If no such page has an id, all are
    responses.  Shorter payloads are always responses.  White space in a URL
    is written as %20; a null URL has no header line.  All records carry one
    ``date`` (like 2024-01-31T12:00:00Z, by default now).
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.encode(whole(F.col(html_col)), "UTF-8").alias("payload"))
            .withColumn("digest", F.unhex(F.sha2("payload", 256))).withColumn("sha1", F.sha1("payload"))
            .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    # Equality of both digests and the length is the check that payloads are the same.
    stored = rows.groupBy(*CONTENT).agg(F.max("id").alias("response_id"), F.first("payload").alias("payload"))
    stored.write.parquet(f"{folder}/payloads")
    groups = pages.sparkSession.read.parquet(f"{folder}/payloads").drop("payload")
    revisit = ((F.col("payload_bytes") >= revisit_from) & F.col("response_id").isNotNull()
               & ~F.col("id").eqNullSafe(F.col("response_id")))
    refers_to = F.when(revisit, F.concat(F.lit(f"<{RECORD_ID}"), F.col("response_id"), F.lit(">")))
    header = header_block({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit(f"<{RECORD_ID}"), F.col("id"), F.lit(">")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]+", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("text/html; charset=UTF-8"),
        "Content-Length": F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string")),
    })
    rows.drop("payload").join(groups, CONTENT).select("digest", header.alias("header")).write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """The archive's records: page id, type, reference, exact header and full payload.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are computed from the
    stored bytes, once for each distinct payload.  A payload whose bytes no
    longer match its address stops the read.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    checked = payloads.select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(intact, F.sha1("payload")).otherwise(
            F.raise_error(F.concat(F.lit("payload does not match its address "), F.hex("digest"))))
        .alias("payload_digest"))
    header = F.col("header")
    page = lambda field: F.regexp_extract(header_field(header, field), f"^<{RECORD_ID}(.*)>$", 1).cast(id_type)
    return (spark.read.parquet(f"{folder}/headers").join(checked, "digest")
            .select(page("WARC-Record-ID").alias("page_id"), header_field(header, "WARC-Type").alias("record_type"),
                    page("WARC-Refers-To").alias("refers_to"), "payload_bytes", "payload_digest", "header", "payload"))


def record_bytes(records: DataFrame) -> Column:
    """A record as it stands in a WARC file; a revisit has no content block of its own."""
    content = F.when(records["record_type"] == "revisit", F.lit(b"")).otherwise(records["payload"])
    return F.concat(F.encode(records["header"], "UTF-8"), content, F.lit(b"\r\n\r\n"))
