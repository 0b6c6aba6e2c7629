"""Booking versions, net revenue and score deciles on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt
from farebox.plans import jobs
from farebox.plans.workspace import new_folder

NAN = float("nan")


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 5, day, 12)


def delivery(order: str, day: int, gmv: float | None, tickets: int = 1, destination: str = "p2"):
    return (order, "c1", "2024-05-01", "10:00:00", "p1", destination, "0", "0", "b1", "0", gmv, tickets, at(day))


DELIVERIES = [
    delivery("o1", 1, 10.0),
    delivery("o1", 2, 10.0),
    delivery("o1", 3, 8.0),
    delivery("o1", 3, 7.0),
    delivery("o1", 4, 10.0),
    delivery("o2", 1, NAN),
    delivery("o2", 2, NAN),
    delivery("o2", 3, None),
    delivery("o3", 1, 5.0, destination="p1"),
]


def test_net_revenue_of_a_folder(spark, data_root):
    out = new_folder(spark, "net_revenue_case")
    rows = jobs.net_revenue_job(spark, f"{data_root}/odd", out)
    totals = {tuple(round(x, 2) for x in r[1:]) for r in rows.groupBy("dimension").sum("bookings", "gmv_total", "refunded").collect()}
    assert len(totals) == 1
    assert not spark.read.parquet(f"{out}/refunds_set_aside").where("valid").count()
