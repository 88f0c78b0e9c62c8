"""Joins against dimension tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is shipped to every task instead of shuffling the fact side.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when it is proven small.

    The dimension's rows are counted first. Up to ``max_broadcast_rows`` it is broadcast, so a
    hot key on the fact side (one product on a tenth of all lines) never meets a single task.
    Beyond that the join is a shuffle join and adaptive execution splits skewed partitions.
    """
    rows = dimension.count()
    if rows <= max_broadcast_rows:
        return fact.join(F.broadcast(dimension), on, how)
    return fact.join(dimension, on, how)
