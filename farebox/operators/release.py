"""Purchase figures that may be published: every combination of details stands for enough customers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import nan_to_null

MIN_CUSTOMERS = 5
# From the finest to the coarsest: the calendar period and the places that are shown.
LEVELS = [("month", ["origin", "destination"]), ("year", ["origin", "destination"]), ("year", ["origin"])]


def released_figures(clean: DataFrame, keep: Callable[[DataFrame, str], DataFrame], min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Purchases, customers and sales per period and places, as fine as ``min_customers`` allows.

    A purchase whose combination has too few customers moves on to the next coarser
    level and counts there among others like it. What is left after the last level is
    withheld. ``keep`` stores a table under a name and reads it back.
    """
    gmv = F.coalesce(nan_to_null("gmv").cast("decimal(28,6)"), F.lit(0))
    rest = clean.select("customer_id", "purchase_date", "origin", "destination", F.lit(1).alias("purchases"), gmv.alias("gmv"))
    published = []
    for level, (unit, places) in enumerate(LEVELS, 1):
        # One row for each customer of a combination, with what the next level needs.
        details = ["period", "origin", "destination", "customer_id"]
        rest = rest.withColumn("period", F.trunc("purchase_date", unit))
        people = keep(rest.groupBy(*details).agg(F.sum("purchases").alias("purchases"), F.sum("gmv").cast("decimal(38,6)").alias("gmv")), f"level_{level}")
        one = people.groupBy("period", *places, "customer_id").agg(F.sum("purchases").alias("purchases"), F.sum("gmv").alias("gmv"))
        groups = one.groupBy("period", *places).agg(F.count("*").alias("customers"), F.sum("purchases").alias("purchases"), F.sum("gmv").cast("double").alias("gmv_total"))
        enough = groups.where(F.col("customers") >= min_customers)
        shown = [F.col(c) if c in places else F.lit(None).cast("string").alias(c) for c in ("origin", "destination")]
        published.append(enough.select(F.lit(level).alias("level"), "period", *shown, "customers", "purchases", "gmv_total"))
        rest = people.join(enough.select("period", *places), ["period", *places], "left_anti").withColumnRenamed("period", "purchase_date")
    return reduce(DataFrame.unionByName, published)
