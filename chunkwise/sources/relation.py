"""Resolving a job's source into raw rows for a set of time ranges.

A ``jdbc`` job reads its relation through its SQL template
(``chunkwise.sources.jdbc``), unless the caller supplies the relation as a
DataFrame (a replica, a snapshot, a lake copy), in which case the template's
semantics are applied as filters: the exact symbol when the job sets one and
the half-open time ranges.  A ``files`` job reads its export lines as text;
its rows are placed by the parsed trade time after normalization.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions.timetext import parse_timestamp_text
from chunkwise.operators.windows import in_ranges, symbol_filter
from chunkwise.sources.files import as_text, read_exports
from chunkwise.sources.jdbc import JdbcSource

JDBC, FILES = "jdbc", "files"
#: A table that stands for a relation, or a function that reads its rows for time ranges.
Relation = DataFrame | Callable[[list[tuple[int, int]]], DataFrame]


def read_job_source(spark: SparkSession, job: dict, ranges: list[tuple[int, int]] | None,
                    relations: Mapping[str, Relation] | None = None,
                    password: str | None = None) -> DataFrame:
    """Raw source rows of ``job`` inside ``ranges`` (all rows of the plan when None).

    ``relations`` maps relation names (``source.relation``) to what stands for
    them: a DataFrame, which is filtered here, or a function of the ranges,
    whose rows are taken as they come.  Without one, a jdbc job reads the
    database and a files job reads ``source.path``.  Lines of files whose time
    does not parse are only returned when no ranges are given.
    """
    source = job["source"]
    kind = source["type"]
    relation = (relations or {}).get(source.get("relation"))
    if callable(relation):
        return relation([(job["plan_start_us"], job["plan_end_us"])] if ranges is None else ranges)
    whole_file = kind == FILES and ranges is None
    if ranges is None:
        ranges = [(job["plan_start_us"], job["plan_end_us"])]
    if kind == JDBC:
        if relation is None:
            if not ranges:
                raise ValueError("no range to read")
            reader = JdbcSource.from_config(source, password, max_range_days=job.get("chunk_days"))
            return reader.read_ranges(spark, ranges, job["timestamp_column"])
        rows = symbol_filter(relation, job.get("symbol"))
        return rows.where(in_ranges(F.col(job["timestamp_column"]), ranges))
    if kind == FILES:
        if relation is None:
            relation = read_exports(spark, source["path"], source.get("format") or "csv")
        lines = symbol_filter(as_text(relation), job.get("symbol"))
        return lines if whole_file else lines.where(in_ranges(parse_timestamp_text(job["timestamp_column"]), ranges))
    raise ValueError(f"unsupported source type {kind!r}")
