"""Target tables partitioned by UTC day of their timestamp column.

Two write modes:

* ``append`` adds rows and never removes any; writing the same rows twice
  duplicates them.
* ``overwrite_partitions`` replaces each day partition that receives at least
  one row and keeps every other day, including days of the window that
  received none.  Writing the same rows twice gives the same table.

Because windows start on UTC midnights, one window maps to whole day
partitions, so replacing a window's days can never erase another window's
rows (see ``overwrite_partition_conflicts`` for plans where it could).

A path table stores Parquet under ``<path>/ts_day=<yyyy-mm-dd>/``.  Before
the write the rows are range-partitioned on the day and a hash of the row, so
each task writes a contiguous run of days and a hot day is split across
tasks.  Timestamps are stored as
INT64 microseconds so that range filters can use file statistics.  A stream
adds each micro-batch in folders of its own inside the day folders, so a
replayed batch replaces its rows, and a later overwrite of a day replaces the
streamed rows with all others.  A catalog
table (Iceberg and other v2 tables) is written through ``writeTo``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.buckets import DAY_MICROS, utc_day
from chunkwise.operators.windows import in_ranges
from chunkwise.session import exists, list_children, pin_utc, remove_own, scratch_path

APPEND, OVERWRITE_PARTITIONS = "append", "overwrite_partitions"

WRITE_MODES = (APPEND, OVERWRITE_PARTITIONS)
DAY_COLUMN = "ts_day"
BATCH_COLUMN = "stream_batch"
# Spark's folder name for rows without a day; no window holds them.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_date(micros: int) -> date:
    """UTC calendar day of an epoch-microsecond instant."""
    return (_EPOCH + timedelta(microseconds=micros)).date()


def day_micros(day: date) -> int:
    """Epoch microseconds of a UTC day's first instant."""
    return (day - _EPOCH.date()).days * DAY_MICROS


def check_write_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"Unsupported write_mode: {mode!r}; expected one of {WRITE_MODES}")
    return mode


class DayPartitionedTable:
    """A Parquet table at ``path`` partitioned by UTC day of ``ts_col``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 ts_col: str = "trade_timestamp"):
        self.spark = pin_utc(spark)
        self.path = path.rstrip("/")
        self.schema = schema
        self.ts_col = ts_col
        self.columns = [f.name for f in schema.fields]

    def read(self, ranges: list[tuple[int, int]] | None = None) -> DataFrame:
        """The table's rows (declared columns only); empty when it has no data files.

        With ``ranges`` (epoch-µs half-open bounds) only the day folders the
        ranges touch are listed and read, then rows are filtered to the
        ranges; the rest of the table is never listed.
        """
        days = self.days()
        if ranges is not None:
            wanted = set()
            for lo, hi in ranges:
                first, last = utc_date(lo), utc_date(hi - 1)
                wanted |= {d for d in days if first <= d <= last}
            days = sorted(wanted)
        if not days:
            return self.spark.createDataFrame([], self.schema)
        # Day folders hold files and folders of streamed batches alike.
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        if ranges is None:
            # A row without a time in a day's folder marks an emptied day.
            df = reader.parquet(self.path).where(
                F.col(self.ts_col).isNotNull() | F.input_file_name().contains(NO_DAY))
        else:
            df = reader.parquet(*[f"{self.path}/{DAY_COLUMN}={d.isoformat()}" for d in days])
            df = df.where(in_ranges(F.col(self.ts_col), ranges))
        return df

    def read_without_day(self) -> DataFrame:
        """The rows without a time."""
        folder = f"{self.path}/{DAY_COLUMN}={NO_DAY}"
        if not exists(self.spark, folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(folder)

    def days(self) -> list[date]:
        """Day partitions present, from one listing of the table folder."""
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith(f"{DAY_COLUMN}=") and not name.endswith(NO_DAY):
                out.append(date.fromisoformat(name.split("=", 1)[1]))
        return sorted(out)

    def write(self, df: DataFrame, mode: str, num_partitions: int | None = None) -> None:
        """Write rows by day partition: append, or replace the days receiving rows.

        Rows are range-partitioned on (day, hash of the row) into
        ``num_partitions`` tasks (default: the session's shuffle partitions):
        each task writes a contiguous run of days, and a hot day is split
        across several tasks by the hash, which is deterministic so a retried
        task writes the same rows.
        """
        check_write_mode(mode)
        writer = self._by_day(df, num_partitions).write.partitionBy(DAY_COLUMN)
        if mode == APPEND:
            writer.mode("append").parquet(self.path)
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def replace_times(self, df: DataFrame, ranges: list[tuple[int, int]], num_partitions: int | None = None) -> None:
        """Replace exactly the rows in the given times (epoch-µs half-open ranges) by ``df``.

        The days that the ranges touch are written anew from ``df`` and their
        rows at other times.  A day that ends empty keeps one row without a
        time, which reads leave out, because a write replaces only days that
        receive rows.
        """
        touched = {d for lo, hi in ranges for d in self.days() if utc_date(lo) <= d <= utc_date(hi - 1)}
        folder = scratch_path(self.spark, "kept-rows")
        whole_days = [(day_micros(d), day_micros(d + timedelta(days=1))) for d in sorted(touched)]
        kept = self.read(whole_days).where(~in_ranges(F.col(self.ts_col), ranges))
        kept.write.parquet(folder)  # what is replaced cannot be read during the write
        kept = self.spark.read.schema(self.schema).parquet(folder)
        rows = self._by_day(kept.unionByName(df.select(*self.columns)), num_partitions)
        filled = {r[0] for r in rows.select(DAY_COLUMN).distinct().collect()}
        if emptied := sorted(touched - filled):
            marks = self.spark.createDataFrame([(d,) for d in emptied], f"{DAY_COLUMN} date")
            rows = rows.unionByName(marks, allowMissingColumns=True)
        (rows.write.partitionBy(DAY_COLUMN).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.path))
        remove_own(self.spark, folder)

    def write_batch(self, df: DataFrame, stream: str, batch_id: int) -> None:
        """Add one micro-batch of the named stream; writing it again replaces only its own rows.

        Streams that feed the same table need different names.
        """
        rows = self._by_day(df).withColumn(BATCH_COLUMN, F.lit(f"{stream}-{batch_id:010d}"))
        (rows.write.partitionBy(DAY_COLUMN, BATCH_COLUMN).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def _by_day(self, df: DataFrame, num_partitions: int | None = None) -> DataFrame:
        conf = df.sparkSession.conf  # a micro-batch has a session of its own
        conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        n = num_partitions or int(conf.get("spark.sql.shuffle.partitions"))
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        rows = df.select(*cols).withColumn(DAY_COLUMN, utc_day(F.col(self.ts_col)))
        if n == 1:
            return rows.coalesce(1)
        return rows.repartitionByRange(n, F.col(DAY_COLUMN), F.xxhash64(*[F.col(c) for c in self.columns]))


class CatalogTable:
    """A catalog table (for example Iceberg) written with the v2 writer API.

    The table must exist and be partitioned by day of its timestamp column;
    ``overwrite_partitions`` then replaces exactly the days receiving rows.
    """

    def __init__(self, spark: SparkSession, name: str, ts_col: str = "trade_timestamp"):
        self.spark = pin_utc(spark)
        self.name = name
        self.ts_col = ts_col

    def read(self, ranges: list[tuple[int, int]] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return df if ranges is None else df.where(in_ranges(F.col(self.ts_col), ranges))

    def write(self, df: DataFrame, mode: str, num_partitions: int | None = None) -> None:
        """Write rows; the catalog's table decides how they are spread over tasks."""
        check_write_mode(mode)
        writer = df.writeTo(self.name)
        if mode == APPEND:
            writer.append()
        else:
            writer.overwritePartitions()

    def replace_times(self, df: DataFrame, ranges: list[tuple[int, int]], num_partitions: int | None = None) -> None:
        """Replace exactly the rows in the given times by ``df``."""
        df.writeTo(self.name).overwrite(in_ranges(F.col(self.ts_col), ranges))


class TargetCatalog:
    """Path tables named ``catalog.database.table`` under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def table(self, name: str, ts_col: str = "trade_timestamp",
              schema: T.StructType | None = None) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.root}/{name}", schema or self.schema, ts_col)


class CatalogTargets:
    """Targets that are tables of the session's catalogs (for example Iceberg)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, name: str, ts_col: str = "trade_timestamp",
              schema: T.StructType | None = None) -> CatalogTable:
        return CatalogTable(self.spark, name, ts_col)


def target_name(target: dict) -> str:
    """``catalog.database.table`` of a job's target settings."""
    return ".".join(str(target[k]) for k in ("catalog", "database", "table"))
