"""Extraction fingerprints: a hash of how a window was read.

The fingerprint is the lower-case hex SHA-256 of the UTF-8 text
``url=U;user=V;driver=D;fetch_size=F;template=T;start=S;end=E``.  An unset
driver or fetch size is empty text (never its default), the password is left
out, and the bounds are written as in window keys.  Changing the connection,
the template or the bounds changes the fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chunkwise.functions.buckets import iso_utc


def fingerprint(url: Column, user: Column, driver: Column, fetch_size: Column,
                template: Column, start: Column, end: Column) -> Column:
    """SHA-256 fingerprint column of a window's extraction settings."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    payload = F.concat(
        F.lit("url="), text(url), F.lit(";user="), text(user),
        F.lit(";driver="), text(driver), F.lit(";fetch_size="), text(fetch_size),
        F.lit(";template="), text(template),
        F.lit(";start="), iso_utc(start), F.lit(";end="), iso_utc(end),
    )
    return F.sha2(payload, 256)


def source_fingerprint(source: str = "source", start: str = "range_start",
                       end: str = "range_end") -> Column:
    """Fingerprint from a job's ``source`` struct and a window's bounds."""
    s = F.col(source)
    return fingerprint(s["jdbc_url"], s["user"], s["driver"], s["fetch_size"],
                       s["query_template"], F.col(start), F.col(end))
