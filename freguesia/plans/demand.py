"""Units that each product category will sell per day, with a backtest on the last weeks.

A category's level is the median day of its last four weeks: single bulk orders of hundreds of units would pull a mean far
from an ordinary day. The week's pattern is learned from all categories together over half a year, from each day's
ratio to its own week's median, so a rising or falling level doesn't disturb it.

Only the daily sums are modelled, whose number is bounded by categories and days, not by orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freguesia.functions.dates import as_of_lit, day_start
from freguesia.plans.common import staged_tables
from freguesia.plans.orders import sales_facts
from freguesia.session import DEFAULT_AS_OF, checkpoint_root
from freguesia.sources.raw import read_raw

HORIZON, LEVEL_DAYS, PATTERN_DAYS = 28, 28, 182


def daily_demand(facts: DataFrame) -> DataFrame:
    """Units per category and day with a sale; the category may be NULL."""
    dated = facts.where(F.col("order_date").isNotNull())
    return dated.groupBy("categoria", day_start("order_date").alias("day")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def forecast_from(daily: DataFrame, first_day, days_back: int, as_of, tested: bool) -> DataFrame:
    """The forecast made ``days_back`` days before the day of ``as_of``, from earlier days only."""
    at = day_start(as_of_lit(as_of)) - F.make_dt_interval(F.lit(days_back))
    known = daily.where(F.col("day") < at).select("categoria").distinct()
    grid = known.withColumn("ago", F.explode(F.sequence(F.lit(1 - HORIZON), F.lit(PATTERN_DAYS))))
    grid = grid.withColumn("day", at - F.make_dt_interval(F.col("ago"))).alias("g")
    sold = daily.alias("d")
    same = F.col("g.categoria").eqNullSafe(F.col("d.categoria")) & (F.col("g.day") == F.col("d.day"))
    days = grid.join(sold, same, "left").select("g.*", F.coalesce("units", F.lit(0)).alias("units"))
    past = days.where((F.col("ago") > 0) & (F.col("day") >= F.lit(first_day)))
    level = past.where(F.col("ago") <= LEVEL_DAYS).groupBy("categoria").agg(F.median("units").alias("level"))
    week = Window.partitionBy(F.expr("(ago - 1) div 7"))
    totals = past.groupBy("ago").agg(F.sum("units").alias("units"))
    share = totals.withColumn("share", F.try_divide("units", F.median("units").over(week))).withColumn("full", F.count(F.lit(1)).over(week) == 7)
    pattern = share.where("full").groupBy(F.expr("pmod(ago, 7)").alias("place")).agg(F.median("share").alias("share"))
    ahead = days.where("ago <= 0").withColumn("place", F.expr("pmod(ago, 7)")).join(pattern, "place", "left").alias("a")
    return ahead.join(level.alias("l"), F.col("a.categoria").eqNullSafe(F.col("l.categoria"))).select(
        at.alias("forecast_at"),
        F.col("a.categoria").alias("categoria"),
        "day",
        (F.col("a.units") if tested else F.lit(None)).cast("long").alias("units"),
        (F.col("level") * F.coalesce("share", F.lit(1.0))).alias("predicted_units"),
    )


def category_demand_forecast(facts: DataFrame, as_of) -> DataFrame:
    """A backtest of the last four weeks and the forecast of the next four."""
    checkpoint_root(facts.sparkSession)
    daily = daily_demand(facts).checkpoint()
    first = daily.agg(F.min("day")).first()[0]
    return forecast_from(daily, first, HORIZON, as_of, True).unionByName(forecast_from(daily, first, 0, as_of, False))


def run_category_demand_forecast(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    facts = sales_facts(*staged_tables(spark, tables_dir), read_raw(spark, tables_dir, "raw_products"))
    return category_demand_forecast(facts, as_of)
