"""Sharding by Hilbert curve, so that files can be skipped by any of several columns.

Each document is a point: its metadata columns, each quantised to a few bits. Numbers are cut at approximate
quantiles; strings at whole values that part the distinct ones evenly, so sources that begin alike are told apart.
The Hilbert curve visits all cells of that space such that neighbours on the curve are neighbours
in every dimension. Documents are sorted by their place on the curve and the order is cut into shards of
equal row counts, so each shard spans a narrow range of every column, and a filter on any of them can
skip most shards by their minimum and maximum.

Everything is DataFrame functions. The order is a range-partitioned sort on the curve's index and the
document id, so a source with a third of all documents spreads over many tasks.

Defined results for odd input: a null value comes first in its dimension, a null text has size 1;
repeated rows get slots of their own; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm.tables import read_documents
from freguesia.operators.ranking import global_rank, tile_of_rank


def string_bounds(points: DataFrame, name: str, cells: int) -> list[str]:
    """The least string of each cell but the first, where cells hold equally many distinct values."""
    ranked = global_rank(points.where(F.col(name).isNotNull()).select(name).distinct(), [F.col(name)], "_rank", "_total")
    least = ranked.groupBy(tile_of_rank(F.col("_rank"), F.col("_total"), cells).alias("_cell")).agg(F.min(name).alias("least"))
    # One row per cell reaches the driver. The first cell also takes nulls.
    return [r["least"] for r in least.where("_cell > 1").collect()]


def hilbert_index(cells: str, n: int, bits: int) -> Column:
    """Place on the Hilbert curve of a point; column ``cells`` is an array of ``n`` numbers of ``bits`` bits.

    From the highest bit down, each coordinate's bit decides whether the lower bits of the first
    coordinate are mirrored or exchanged with those of the coordinate. A Gray code then orders the cells.
    """
    q = f"shiftleft(1, {bits - 1} - step div {n})"
    turn = f"""CASE WHEN (x[step % {n}] & {q}) <> 0 THEN transform(x, (v, j) -> IF(j = 0, v ^ ({q} - 1), v))
                    ELSE transform(x, (v, j) -> IF(step % {n} > 0 AND (j = 0 OR j = step % {n}),
                                                   v ^ ((x[0] ^ x[step % {n}]) & ({q} - 1)), v)) END"""
    turned = f"aggregate(slice(sequence(0, {n * bits}), 1, {n * (bits - 1)}), {cells}, (x, step) -> {turn})"
    gray = "transform(x, (v, j) -> aggregate(slice(x, 1, j + 1), 0, (a, b) -> a ^ b))"
    flip = f"""aggregate(slice(sequence(0, {bits}), 2, {bits - 1}), 0,
                 (t, k) -> IF((g[{n - 1}] & shiftleft(1, k)) <> 0, t ^ (shiftleft(1, k) - 1), t))"""
    woven = f"""aggregate(sequence(0, {n * bits - 1}), 0L,
                  (h, k) -> h * 2 + (shiftright(g[k % {n}] ^ flip, {bits - 1} - k div {n}) & 1))"""
    flipped = f"transform(array({flip}), flip -> {woven})[0]"
    return F.expr(f"transform(array({turned}), x -> transform(array({gray}), g -> {flipped})[0])[0]")


def hilbert_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int = 16, bits: int = 4) -> DataFrame:
    """Shard (from 0) and slot (from 0, without gaps) of each document, in the order of the curve.

    ``dimensions`` names columns to make, of numbers or strings; they are returned as dim_<name> beside doc_id,
    size, text_crc32, hilbert, shard and slot. Row counts of any two shards differ by one at most.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    points = docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"), *[e.alias(f"dim_{k}") for k, e in dimensions.items()])
    names = [f"dim_{k}" for k in dimensions]
    strings = [c for c, kind in points.dtypes if c in names and kind == "string"]
    steps = [k / 2**bits for k in range(1, 2**bits)]
    # At most 2 ** bits - 1 bounds for each dimension reach the driver.
    quantiles = points.agg(F.count(F.lit(1)), *[F.percentile_approx(c, steps, 10_000).alias(c) for c in names if c not in strings]).first()
    above = {c: [F.col(c) >= b for b in string_bounds(points, c, 2**bits)] if c in strings else [F.col(c) > b for b in quantiles[c] or []] for c in names}
    cells = [sum((F.when(higher, 1).otherwise(0) for higher in above[c]), F.lit(0)) for c in names]
    placed = points.withColumn("_cells", F.array(*cells)).withColumn("hilbert", hilbert_index("_cells", len(names), bits)).drop("_cells")
    ranked = global_rank(placed, [F.col("hilbert"), F.col("doc_id"), F.col("text_crc32")], "_rank", "_total")
    shard = tile_of_rank(F.col("_rank"), F.col("_total"), shards) - 1
    first = F.col("shard") * F.floor(F.col("_total") / shards) + F.least(F.col("shard"), F.col("_total") % shards)
    return ranked.withColumn("shard", shard).withColumn("slot", (F.col("_rank") - 1 - first).cast("long")).drop("_rank", "_total")


def shard_ranges(sharded: DataFrame) -> DataFrame:
    """Rows, bytes and the range of each dimension per shard: what a reader needs to skip files."""
    dims = [c for c in sharded.columns if c.startswith("dim_")]
    ranges = [f(c).alias(f"{name}_{c[4:]}") for c in dims for name, f in (("min", F.min), ("max", F.max))]
    return sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), *ranges)


def run_hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards by language, source and length; counts differ by one at most."""
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "length": F.octet_length("text")}
    placed = hilbert_shards(read_documents(spark, folder), dimensions)
    columns = ["doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "hilbert"]
    return placed.select(*columns)
