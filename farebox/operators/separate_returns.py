"""Trips whose way back was bought as a ticket of its own."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import SENTINEL, nan_to_null
from farebox.operators.journeys import NO_CONTACT

MAX_DAYS = 30
_PAIR = "customer_id string, order_id string, return_order_id string, origin string, destination string, days_between int, gmv_total double"


def _matched(max_days: int):
    """Pair up rows that arrive ordered by customer, cities and time.

    The open trips of a customer between two cities all run the same way, since one
    that runs the other way closes the earliest of them. Only those of the last
    ``max_days`` are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting = None, deque()
        names = ["customer_id", "order_id", "return_order_id", "origin", "destination", "days_between", "gmv_total"]
        for batch in batches:
            found = []
            columns = (batch.column(c).to_pylist() for c in ("customer_id", "low", "high", "order_id", "origin", "destination", "day", "gmv"))
            for customer, low, high, order, origin, destination, day, gmv in zip(*columns):
                if group != (customer, low, high):
                    group = (customer, low, high)
                    waiting.clear()
                while waiting and day - waiting[0][2] > max_days:
                    waiting.popleft()
                if waiting and waiting[0][1] == destination:
                    first, start, since, paid = waiting.popleft()
                    found.append((customer, first, order, start, origin, day - since, paid + gmv))
                else:
                    waiting.append((order, origin, day, gmv))
            types = [pa.string()] * 5 + [pa.int32(), pa.float64()]
            values = zip(*found) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

    return run


def separate_returns(train: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """One-way trips paired with a later one-way trip back within ``max_days``, the earliest open trip first.

    A booking that was delivered more than once counts once, where it comes first. Each
    trip is used in one pair at most. Trips are spread by customer and pair of cities,
    and those of customers who only ever went one way are left out before.
    """
    booked = F.min(F.struct("row_number", "purchase_date", "origin", "destination", "return_destination", "gmv"))
    trips = train.where(F.col("customer_id") != NO_CONTACT).groupBy("customer_id", "order_id").agg(booked.alias("t")).select("customer_id", "order_id", "t.*")
    one_way = trips.where((F.col("return_destination") == SENTINEL) & (F.col("origin") != SENTINEL) & (F.col("destination") != SENTINEL))
    keyed = one_way.select(
        "customer_id",
        F.least("origin", "destination").alias("low"),
        F.greatest("origin", "destination").alias("high"),
        "row_number",
        "order_id",
        "origin",
        "destination",
        F.unix_date("purchase_date").alias("day"),
        F.coalesce(nan_to_null("gmv"), F.lit(0.0)).alias("gmv"),
    )
    group = ["customer_id", "low", "high"]
    cities = Window.partitionBy(*group)
    both_ways = keyed.withColumn("_both", F.min("origin").over(cities) != F.max("origin").over(cities)).where("_both").drop("_both")
    return both_ways.repartition(*group).sortWithinPartitions(*group, "row_number").mapInArrow(_matched(max_days), _PAIR)
