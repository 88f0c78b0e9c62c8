"""Distributed ranking and tiles against Spark's built-in single-partition ``ntile``."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freguesia.operators.ranking import add_tile, add_tiles, global_rank


def tiles_of(spark, n, k):
    df = spark.createDataFrame([(i,) for i in range(n)], "id long")
    return [r["t"] for r in add_tile(df, [F.col("id")], k, "t").orderBy("id").collect()]


def test_small_tile_cases(spark):
    assert tiles_of(spark, 7, 5) == [1, 1, 2, 2, 3, 4, 5]
    assert tiles_of(spark, 3, 5) == [1, 2, 3]


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long")
    assert add_tile(df, [F.col("id")], 5, "t").count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_matches_builtin_ntile_with_ties_and_nulls(spark, partitions):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1, 2, 2, 3, 5, 8]), rng.random()) for i in range(503)]
    df = spark.createDataFrame(rows, "id long, metric long, noise double").repartition(partitions)
    order = [F.col("metric").asc_nulls_last(), F.col("id").asc()]
    ours = add_tile(df, order, 5, "t", num_partitions=partitions).select("id", "t")
    builtin = df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("t"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 101)
    ranked = global_rank(df, [F.col("k"), F.col("id")], "r", "n", num_partitions=6)
    got = ranked.agg(F.min("r"), F.max("r"), F.countDistinct("r"), F.max("n")).first()
    assert tuple(got) == (1, 1000, 1000, 1000)


@pytest.mark.parametrize("n", [0, 1, 3, 7, 503])
def test_several_tiles_at_once_match_builtin_ntile(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.choice([None, 1, 2, 2, 3]), rng.choice([None, 0.1, 0.2, 0.30000000000000004])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, a long, b double")
    ours = add_tiles(df, 5, {"ta": -F.col("a"), "tb": F.col("b")}, "id").select("id", "ta", "tb")
    by = lambda c: F.ntile(5).over(Window.orderBy(c, "id"))
    builtin = df.select("id", by(F.col("a").desc_nulls_last()), by(F.col("b").asc_nulls_last()))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))
