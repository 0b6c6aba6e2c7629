"""Whom to write to ahead of a holiday, and how many contacts pay for themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.journeys import NO_CONTACT

# Days before a holiday between which a campaign is sent, and on which early trips are bought.
SEND_DAYS = (45, 30)
BUYING_DAYS = 5
HORIZON_DAYS = 365
PROFIT = "decimal(38,12)"


def long_weekend_holidays(calendar: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Holidays on a Monday or Friday for which a campaign can still be sent, within a year of the cutoff."""
    days = F.datediff("holiday_date", "cutoff")
    ahead = calendar.crossJoin(F.broadcast(cutoff)).where((days > SEND_DAYS[0]) & (days <= HORIZON_DAYS))
    return ahead.where(F.weekday("holiday_date").isin(0, 4)).select("holiday_date", "holiday_name")


def holiday_campaign(train: DataFrame, calendar: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Customers who bought just before earlier dates of a coming holiday, with the days on which to write to them.

    Buying periods of one holiday may overlap; a purchase in several of them counts once.
    """
    coming = long_weekend_holidays(calendar, cutoff)
    earlier = calendar.select(F.col("holiday_date").alias("earlier"), "holiday_name")
    before = coming.join(earlier, "holiday_name").where("earlier < holiday_date")
    days = F.sequence(F.date_sub("earlier", BUYING_DAYS), "earlier")
    # Every day once for each coming holiday: a handful of days for each year of the calendar.
    buying = before.select("holiday_date", "holiday_name", F.explode(days).alias("purchase_date")).distinct()
    bought = train.where(F.col("customer_id") != NO_CONTACT).join(F.broadcast(buying), "purchase_date")
    found = bought.groupBy("holiday_date", "holiday_name", "customer_id").agg(F.count("*").alias("past_purchases"), F.max("purchase_date").alias("last_purchase"))
    send = [F.date_sub("holiday_date", d).alias(name) for d, name in zip(SEND_DAYS, ("send_from", "send_to"))]
    return found.select("holiday_date", "customer_id", "holiday_name", *send, "past_purchases", "last_purchase")


def by_expected_value(customers: DataFrame, contact_cost: float = 1.0) -> DataFrame:
    """``customers`` (customer_id, gmv_mean, score) by expected value, each with ``part``, the range of values it lies in.

    Store the result before adding up profits, since both steps there must see the same ranges.
    """
    value = F.col("score") * F.col("gmv_mean")
    valued = customers.select("customer_id", "gmv_mean", "score", value.alias("expected_value"))
    order = [F.desc("expected_value"), F.asc("customer_id")]
    ranged = valued.withColumn("_profit", (F.col("expected_value") - F.lit(float(contact_cost))).cast(PROFIT))
    return ranged.repartitionByRange(*order).withColumns({"part": F.spark_partition_id(), "is_target": (F.col("expected_value") > contact_cost).cast("int")})


def cumulative_profit(ranged: DataFrame) -> DataFrame:
    """The stored rows of ``by_expected_value`` with ``rank`` and ``cumulative_profit``.

    Only the sums of the ranges are added up in one place. Profits are decimals, so
    the sum does not depend on how the customers are spread.
    """
    sums = ranged.groupBy("part").agg(F.count("*").alias("n"), F.sum("_profit").alias("profit"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    offsets = sums.select("part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "profit")))
    within = Window.partitionBy("part").orderBy(F.desc("expected_value"), "customer_id")
    running = F.sum("_profit").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranged.withColumns({"_rank": F.row_number().over(within), "_running": running}).join(F.broadcast(offsets), "part")
    return placed.select(
        "customer_id",
        "gmv_mean",
        "score",
        "expected_value",
        (F.col("_rank") + F.col("n_before")).cast("bigint").alias("rank"),
        "is_target",
        (F.col("_running") + F.col("profit_before")).cast("double").alias("cumulative_profit"),
    )
