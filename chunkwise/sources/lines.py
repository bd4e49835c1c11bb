"""Export lines split by day, so that each window reads only its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.timetext import parse_timestamp_text
from chunkwise.operators.sinks import DayPartitionedTable
from chunkwise.operators.windows import in_ranges

LINE_TIME = "line_time"


class SplitLines:
    """Text lines by the day of their parsed time, written once when the first range is read.

    Called with time ranges it returns their lines, as a source relation does.
    Lines whose time lies outside ``ranges`` are left out; lines without a
    usable time are kept apart.
    """

    def __init__(self, lines: DataFrame, time_col: str, folder: str, ranges: list[tuple[int, int]]):
        time = F.col(LINE_TIME)
        self.lines = lines.withColumn(LINE_TIME, parse_timestamp_text(time_col)).where(
            time.isNull() | in_ranges(time, ranges))
        self.table = DayPartitionedTable(lines.sparkSession, folder, self.lines.schema, LINE_TIME)
        self.split = False

    def __call__(self, ranges: list[tuple[int, int]]) -> DataFrame:
        if not self.split:
            self.table.write(self.lines, "overwrite_partitions")
            self.split = True
        return self.table.read(ranges).drop(LINE_TIME)

    def without_time(self) -> DataFrame:
        """The lines that belong to no window because their time does not parse."""
        return self.table.read_without_day().drop(LINE_TIME)
