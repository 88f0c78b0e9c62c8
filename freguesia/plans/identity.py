"""The customer dimension: its history, and customers who probably registered twice."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from freguesia.plans.common import staged_customers
from freguesia.sources.sinks import overwrite_table

DETAILS = ["customer_name", "email", "city", "state", "is_active"]


def customer_history(stg_customers: DataFrame) -> DataFrame:
    """One row per customer and registration time, valid until the next registration.

    Rows of one customer and time are one version; its details come from one of them, the first by state, city, email,
    name and active flag.
    """
    order = [x for c in ("state", "city", "email", "customer_name", "is_active") for x in (F.col(c).isNull(), F.col(c))]
    order = F.struct(*[x.alias(f"o{i}") for i, x in enumerate(order)])
    versions = stg_customers.groupBy("customer_id", F.col("signup_date").alias("valid_from")).agg(F.min_by(F.struct(*DETAILS), order).alias("row"))
    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    return versions.select("customer_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *[F.col(f"row.{c}").alias(c) for c in DETAILS])


@F.pandas_udf(StringType())
def plain_text(values: pd.Series) -> pd.Series:
    """Lower case without accents, and single spaces only; Spark has no Unicode decomposition of its own."""

    def plain(value: str | None) -> str | None:
        marked = unicodedata.normalize("NFD", value or "")
        return " ".join("".join(c for c in marked if not unicodedata.category(c).startswith("M")).lower().split()) or None

    return values.map(plain)


def _without_each(name: Column, mark: str) -> Column:
    """The name with each of its characters replaced by ``mark`` in turn."""
    return F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(name.substr(F.lit(1), i - 1), F.lit(mark), name.substr(i + 1, F.char_length(name))))


def probable_same_customer(stg_customers: DataFrame) -> DataFrame:
    """Pairs of customers of one town whose names are equal or one typing error apart.

    Names are compared once for each town, not once for each customer. Two names with one character replaced are equal
    once that place is masked; if one has a character more, it equals the other without it. So names meet by such
    variants, and no two names of a town are compared without reason.

    Each name has as many variants as characters, which Spark's size estimates leave out. The joins are therefore told to
    shuffle, or variants of a mid-sized table would be gathered in the driver to be broadcast.
    """
    plain = stg_customers.select("customer_id", *[plain_text(c).alias(c) for c in ("customer_name", "city", "state")])
    people = plain.dropna().select("customer_id", F.struct("city", "state").alias("town"), F.col("customer_name").alias("name")).distinct()
    names = people.select("town", "name").distinct()
    key = lambda text: F.xxhash64("town", text)
    masked = names.select("town", "name", F.explode(F.array_distinct(_without_each(F.col("name"), "\0"))).alias("variant")).select("town", "name", key("variant").alias("key"))
    shorter = names.select("town", "name", F.explode(F.array_distinct(_without_each(F.col("name"), ""))).alias("variant")).select("town", "name", key("variant").alias("key"))
    whole = names.select("town", "name", key("name").alias("key"))

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        # The distance is measured as well, for the rare case of equal hashes.
        near = (F.col("a.town") == F.col("b.town")) & (F.levenshtein(F.col("a.name"), F.col("b.name"), 1) == 1)
        return left.alias("a").join(right.alias("b").hint("merge"), (F.col("a.key") == F.col("b.key")) & near).select("a.town", F.col("a.name").alias("name"), F.col("b.name").alias("other"))

    typos = met(masked, masked).unionByName(met(shorter, whole)).where("name <> other").distinct()
    one = people.withColumnRenamed("customer_id", "one")
    two = people.select(F.col("customer_id").alias("two"), "town", F.col("name").alias("other"))
    equal = one.join(two.withColumnRenamed("other", "name").hint("merge"), ["town", "name"]).select("one", "two", F.lit(0).alias("edits"))
    close = typos.join(one.hint("merge"), ["town", "name"]).join(two.hint("merge"), ["town", "other"]).select("one", "two", F.lit(1).alias("edits"))
    pairs = equal.where("one < two").unionByName(close.where("one <> two"))
    return pairs.groupBy(F.least("one", "two").alias("customer_a"), F.greatest("one", "two").alias("customer_b")).agg(F.min("edits").alias("name_edits"))


def run_customer_history(spark: SparkSession, tables_dir: str, table: str = "customer_history") -> DataFrame:
    """Build the history and overwrite table ``customer_history``."""
    return overwrite_table(customer_history(staged_customers(spark, tables_dir)), table)


def run_probable_same_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return probable_same_customer(staged_customers(spark, tables_dir))
