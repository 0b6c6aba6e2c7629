"""The refund status is the same however its two streams arrive; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.sources.tables import PURCHASE_SCHEMA, REFUND_SCHEMA
from farebox.streaming.refunds import run_refund_status

NAN = float("nan")


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def sale(order: str, day: int, gmv: float | None, tickets: int = 1):
    return (order, "c", "2024-03-01", None, "a", "b", "0", "0", "x", "0", gmv, tickets, at(day))


SALES = [
    [sale("o1", 1, 90.0), sale("o2", 1, 50.0), sale("never refunded", 1, 5.0)],
    [sale("o1", 2, 80.0), sale("o3", 2, 10.0), sale("o3", 2, NAN)],
    [sale("o4", 3, 7.0), sale("o4", 3, 7.0, 2), sale("o2", 3, None)],
]
REFUNDS = [
    [(1, "o1", "refund", 10.25, at(1, 1)), (2, "o1", "refund", 0.1, at(1, 2)), (3, "unknown", "cancellation", 5.0, at(1, 3))],
    [(1, "o1", "refund", 10.25, at(1, 1)), (4, "o3", "refund", NAN, at(2)), (5, "o2", "refund", -3.0, at(2, 1))],
    [(6, "o4", "cancellation", None, at(4)), (7, "o1", "refund", 0.2, at(5)), (7, "o1", "refund", 0.2, at(5))],
]
EXPECTED = {
    "o1": (3, 10.55, at(5), 1, 80.0),
    "o2": (1, 0.0, at(2, 1), 1, None),
    "o3": (1, 0.0, at(2), 1, None),
    "o4": (1, 0.0, at(4), 1, 7.0),
    "unknown": (1, 5.0, at(1, 3), 0, None),
}


@pytest.mark.parametrize(
    "arrivals",
    [
        [("s", 0), ("s", 1), ("s", 2), None, ("r", 0), ("r", 1), ("r", 2)],
        [("r", 0), ("r", 1), ("r", 2), None, ("s", 0), ("s", 1), ("s", 2)],
        [("r", 0), ("s", 0), None, ("s", 1), None, ("r", 1), ("r", 2), None, ("s", 2)],
    ],
    ids=["sales first", "refunds first", "three restarts"],
)
def test_the_status_does_not_depend_on_the_order_of_arrival(spark, scratch, arrivals):
    places = {"s": (f"{scratch}/sales", PURCHASE_SCHEMA, SALES), "r": (f"{scratch}/refunds", REFUND_SCHEMA, REFUNDS)}
    for path, schema, _ in places.values():
        spark.createDataFrame([], schema).write.parquet(path)
    for step in [*arrivals, None]:
        if step:
            path, schema, batches = places[step[0]]
            spark.createDataFrame(batches[step[1]], schema).coalesce(1).write.mode("append").parquet(path)
        else:
            found = run_refund_status(spark, f"{scratch}/sales", f"{scratch}/refunds", f"{scratch}/out", max_files_per_trigger=1)
    assert {r["order_id"]: tuple(r)[1:] for r in found.collect()} == EXPECTED
