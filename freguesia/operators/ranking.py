"""Exact global ranking and equal-count tiles without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task. Here the rows are
range-partitioned on the full sort key instead, so ties spread over many tasks, then:

1. each partition is sorted and every row gets its partition number and position in it;
2. that result is checkpointed, because range bounds come from a sample and a recomputation
   could move rows between partitions;
3. the per-partition row counts (one row per partition, so bounded by the partition count) give
   each partition its offset, and the global rank is offset + position.

The sort key must order rows totally (end it with a unique id); rows equal in every key column
may swap places, which never changes any result computed from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.session import checkpoint_root

_PART, _POS, _OFFSET, _TOTAL = "__part", "__pos", "__offset", "__total"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(
    df: DataFrame,
    order_by: list[Column],
    rank_col: str = "rank",
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in the order ``order_by`` (and optionally the row total)."""
    checkpoint_root(df.sparkSession)
    placed = (
        df.repartitionByRange(_partitions(df, num_partitions), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        # The low 33 bits of the generated id count rows within the partition, in sorted order.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("__size"))
    by_part = Window.orderBy(_PART)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("__size").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET),
        F.sum("__size").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(_TOTAL),
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    ranked = placed.join(F.broadcast(offsets), _PART).withColumn(rank_col, F.col(_OFFSET) + F.col(_POS) + 1)
    if total_col:
        ranked = ranked.withColumn(total_col, F.col(_TOTAL))
    return ranked.drop(_PART, _POS, _OFFSET, _TOTAL)


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile 1..tiles of a 1-based rank among ``total`` rows.

    With q = total div tiles and r = total mod tiles, the first r tiles hold q + 1 rows and the
    rest q, as SQL ``NTILE`` assigns them.
    """
    q = F.floor(total / F.lit(tiles)).cast("long")
    r = (total % F.lit(tiles)).cast("long")
    big = r * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = r + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def add_tile(
    df: DataFrame,
    order_by: list[Column],
    tiles: int,
    tile_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add an equal-count tile number over the whole frame in the given order (``NTILE``)."""
    ranked = global_rank(df, order_by, "__rank", "__n", num_partitions)
    return ranked.withColumn(tile_col, tile_of_rank(F.col("__rank"), F.col("__n"), tiles)).drop("__rank", "__n")


def add_tiles(df: DataFrame, tiles: int, metrics: dict[str, Column], key: str, num_partitions: int | None = None) -> DataFrame:
    """Add one equal-count tile number (``NTILE``) for each of several numeric ``metrics``.

    ``metrics`` maps the new columns to the values to rank: ascending, NULLs last, ties by the unique
    ``key``. All metrics are ranked in one shuffle of (metric, value, key) rows. Only the last row of each
    tile reaches the driver, and the full rows are compared with those bounds where they are. ``df`` is
    evaluated again for that, so it must give the same rows each time.
    """
    values = [value.cast("double") for value in metrics.values()]
    narrow = df.select(F.col(key).alias("__key"), F.posexplode(F.array(*values)).alias("__metric", "__value"))
    order = [F.col("__metric").asc(), F.col("__value").asc_nulls_last(), F.col("__key").asc()]
    ranked = global_rank(narrow, order, "__rank", "__all", num_partitions)
    n = (F.col("__all") / len(metrics)).cast("long")
    rank = F.col("__rank") - F.col("__metric") * n
    last_of_tile = (rank < n) & (tile_of_rank(rank, n, tiles) < tile_of_rank(rank + 1, n, tiles))
    bounds = ranked.where(last_of_tile).select("__metric", "__value", "__key").collect()

    def beyond(value: Column, bound) -> Column:
        later_key = F.col(key) > F.lit(bound["__key"])
        if bound["__value"] is None:
            return value.isNull() & later_key
        limit = F.lit(bound["__value"])
        return value.isNull() | (value > limit) | ((value == limit) & later_key)

    def tile(metric: int, value: Column) -> Column:
        return sum((beyond(value, b).cast("int") for b in bounds if b["__metric"] == metric), F.lit(1))

    return df.select("*", *[tile(i, value).alias(name) for i, (name, value) in enumerate(zip(metrics, values))])
