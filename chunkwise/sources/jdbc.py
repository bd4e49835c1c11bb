"""Reading a job's windows from a database over JDBC.

The source is a table, or a SQL template that holds ``{start}`` and ``{end}``,
replaced by the bounds as ISO text ending in ``Z``.  Pending windows are first
coalesced into contiguous ranges, and each range is then cut into pieces of at
most ``max_range_days`` (the window length by default).  All pieces belong to
one read: Spark asks the database for the columns once, and each piece is a
condition on the timestamp that one task sends with its query.  A long
backfill thus reads its pieces in parallel over several connections, and the
database sees bounded queries.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DRIVER = "org.postgresql.Driver"
DEFAULT_FETCH_SIZE = 10_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def iso_z(micros: int) -> str:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]Z`` for epoch microseconds."""
    text = (_EPOCH + timedelta(microseconds=micros)).isoformat()
    return text.replace("+00:00", "Z")


def fill_template(template: str, start_us: int, end_us: int) -> str:
    """Replace exactly ``{start}`` and ``{end}``; other text is left as it is."""
    if "{start}" not in template or "{end}" not in template:
        raise ValueError("query_template must hold both {start} and {end}")
    return template.replace("{start}", iso_z(start_us)).replace("{end}", iso_z(end_us))


def resolve_secret(reference: str | None) -> str | None:
    """The value of the environment variable that ``${NAME}`` refers to; other text is not a reference."""
    if reference is None:
        return None
    named = re.fullmatch(r"\$\{(\w+)\}", reference)
    if named is None:
        raise ValueError("a password must be a reference to an environment variable, ${NAME}")
    return os.environ[named[1]]


@dataclass(frozen=True)
class JdbcSource:
    """A database relation: a SQL template over a time range, or a plain ``table``."""

    url: str
    template: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    fetch_size: int | None = None
    max_range_days: int | None = 7
    table: str | None = None

    @classmethod
    def from_config(cls, source: dict, password: str | None = None,
                    max_range_days: int | None = 7) -> "JdbcSource":
        """A job's source; its password is ``password``, or what the configuration refers to."""
        return cls(url=source["jdbc_url"], template=source["query_template"],
                   user=source.get("user"), password=password or resolve_secret(source.get("password")),
                   driver=source.get("driver"), fetch_size=source.get("fetch_size"),
                   max_range_days=max_range_days)

    def properties(self) -> dict[str, str]:
        """The connection settings that Spark's reader takes."""
        found = {"driver": self.driver or DEFAULT_DRIVER, "fetchsize": str(self.fetch_size or DEFAULT_FETCH_SIZE),
                 "user": self.user, "password": self.password}
        return {k: v for k, v in found.items() if v is not None}

    def pieces(self, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Ranges cut into pieces of at most ``max_range_days``."""
        if not self.max_range_days:
            return list(ranges)
        step = self.max_range_days * 86_400_000_000
        out = []
        for lo, hi in ranges:
            while lo < hi:
                out.append((lo, min(lo + step, hi)))
                lo += step
        return out

    def read_ranges(self, spark: SparkSession, ranges: list[tuple[int, int]], timestamp_column: str) -> DataFrame:
        """The rows of the ranges, one task per piece."""
        if not ranges:
            raise ValueError("no range to read")
        source = self.table or f"({fill_template(self.template, min(ranges)[0], max(hi for _, hi in ranges))}) pending"
        predicates = [f"{timestamp_column} >= '{iso_z(lo)}' AND {timestamp_column} < '{iso_z(hi)}'"
                      for lo, hi in self.pieces(ranges)]
        return spark.read.jdbc(self.url, source, predicates=predicates, properties=self.properties())
