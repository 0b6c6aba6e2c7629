"""How many different customers bought in any span of days, from small daily summaries.

A summary is a HyperLogLog sketch of the customers of one day and route. Sketches merge
without counting anybody twice, so a span is answered without the purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.journeys import NO_CONTACT

# 2 ** 14 registers: a standard error of 0.8 percent; small numbers are exact.
PRECISION = 14
ALL_ROUTES = "all"


def daily_summaries(purchases: DataFrame) -> DataFrame:
    """purchase_date, route and the sketch of the customers who bought."""
    known = purchases.where(F.col("customer_id") != NO_CONTACT)
    return known.groupBy("purchase_date", "route").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))


def calendar_spans(summaries: DataFrame) -> DataFrame:
    """Every month and every year that holds a summary, in full: from_date, to_date."""
    days = summaries.select("purchase_date").distinct()
    start = lambda unit: F.trunc("purchase_date", unit)
    months = days.select(start("month").alias("from_date"), F.last_day("purchase_date").alias("to_date"))
    years = days.select(start("year").alias("from_date"), F.date_sub(F.add_months(start("year"), 12), 1).alias("to_date"))
    return months.unionByName(years).distinct()


def reach(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Different customers of each span (both days included) by route, and on all routes together."""
    days = spans.select("from_date", "to_date").distinct().withColumn("purchase_date", F.explode(F.sequence("from_date", "to_date")))
    parts = summaries.join(days, "purchase_date").groupBy("from_date", "to_date", "route").agg(F.hll_union_agg("customers").alias("customers"))
    together = parts.groupBy("from_date", "to_date").agg(F.hll_union_agg("customers").alias("customers")).withColumn("route", F.lit(ALL_ROUTES))
    return parts.unionByName(together).select("from_date", "to_date", "route", F.hll_sketch_estimate("customers").alias("customers"))
