"""Runs of events in quick succession, per key, without a hot key.

Time is cut into cells as long as the gap that ends a run. Events of one cell are never further apart than that, so
a cell is part of one run, and its first and last event say all about it. They are plain minimums and maximums,
combined before any shuffle; what is left for each key grows with the time it covers, not with its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def micros(time: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's time zone."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, F.col(time) if isinstance(time, str) else time)


def cell(time: str | Column, gap_micros: int) -> Column:
    """Number of the cell that a time lies in."""
    return F.floor((micros(time) - F.pmod(micros(time), F.lit(gap_micros))) / gap_micros).cast("long")


def joined_cells(cells: DataFrame, key: str, gap_micros: int, including: bool) -> DataFrame:
    """Cells with the start of the run that each belongs to.

    ``cells`` has ``key``, ``first`` and ``last``, one row per cell. A run goes on when the next event comes less than the
    gap after the last one, or, with ``including``, exactly the gap after it.
    """
    in_time = Window.partitionBy(key).orderBy("first")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_time), F.col("first"))
    new = pause.isNull() | (pause > gap_micros if including else pause >= gap_micros)
    started = cells.withColumn("__new", F.when(new, F.col("first")))
    return started.withColumn("run_start", F.last("__new", ignorenulls=True).over(in_time)).drop("__new")
