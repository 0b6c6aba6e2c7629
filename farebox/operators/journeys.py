"""What customers do after a purchase: their next route, and how long a month's new customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import columns as C

# The id that purchases without a contact share; they are no one person's.
NO_CONTACT = "Cliente_-1"


def route_transitions(train: DataFrame) -> DataFrame:
    """How often each route is followed by another one, and the share of that among all that follow it.

    A booking that was delivered more than once counts once, where it comes first.
    Purchases move once, to their customer; those without a contact, which are many, do not.
    """
    known = train.where(F.col("customer_id") != NO_CONTACT).select("customer_id", "order_id", "row_number", "route").repartition("customer_id")
    trips = known.groupBy("customer_id", "order_id").agg(F.min(F.struct("row_number", "route")).alias("trip"))
    order = Window.partitionBy("customer_id").orderBy("trip.row_number")
    pairs = trips.select(F.col("trip.route").alias("route"), F.lead("trip.row_number").over(order).alias("_next"), F.lead("trip.route").over(order).alias("next_route"))
    counts = pairs.where("_next is not null").groupBy("route", "next_route").agg(F.count("*").alias("transitions"))
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("route")))


def cohort_retention(train: DataFrame) -> DataFrame:
    """For the customers who first bought in a month: how many buy in each later month, and for how much."""
    month = F.trunc("purchase_date", "month")
    gmv = F.sum(F.coalesce(C.nan_to_null("gmv").cast("decimal(28,6)"), F.lit(0)))
    months = train.where(F.col("customer_id") != NO_CONTACT).groupBy("customer_id", month.alias("_month")).agg(gmv.alias("_gmv"))
    first = months.groupBy("customer_id").agg(F.min("_month").alias("cohort"))
    joined = months.join(first, "customer_id")
    since = F.months_between("_month", "cohort").cast("int").alias("months_since")
    active = joined.groupBy("cohort", since).agg(F.count("*").alias("active_customers"), F.sum("_gmv").cast("double").alias("gmv_total"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort").select("cohort", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "gmv_total")


def time_to_repurchase(train: DataFrame, cutoff: DataFrame) -> DataFrame:
    """How many customers are still away a number of days after their first booking, by the regime of that booking.

    A customer who has not returned by the cutoff counts as at risk up to then and not
    as one who stays away for good (the Kaplan-Meier estimate). A booking that was
    delivered more than once counts once, where it comes first.
    """
    known = train.where(F.col("customer_id") != NO_CONTACT)
    bookings = known.groupBy("customer_id", "order_id").agg(F.min(F.struct("row_number", "purchase_date", "regime")).alias("booking"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("booking.row_number"))
    two = bookings.withColumn("place", place).where("place <= 2").groupBy("customer_id").agg(F.min("booking").alias("first"), F.max("booking").alias("last"), F.count("*").alias("n"))
    until = F.when(F.col("n") > 1, F.col("last.purchase_date")).otherwise(F.col("cutoff"))
    times = two.crossJoin(F.broadcast(cutoff)).select(F.col("first.regime").alias("regime"), F.datediff(until, "first.purchase_date").alias("days"), (F.col("n") > 1).alias("back"))
    # From here on there is at most one row for each regime and day.
    counts = times.groupBy("regime", "days").agg(F.count("*").alias("ended"), F.count_if("back").alias("returned"))
    days = Window.partitionBy("regime").orderBy("days")
    at_risk = F.sum("ended").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    events = counts.withColumn("at_risk", at_risk).where("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return events.select("regime", "days", "at_risk", "returned", away.alias("away_share"))
