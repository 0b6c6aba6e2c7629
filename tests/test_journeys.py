"""Next routes and cohorts on a few purchases made up for the test; layers and diagnostics that follow their input."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from farebox.operators import journeys, stats
from farebox.plans import catalog
from farebox.plans.workspace import Workspace

# row_number, customer, order, route, day, gmv
ROWS = [
    (0, "A", "o1", "x-y", dt.date(2020, 1, 5), 10.0),
    (1, "A", "o1", "x-y", dt.date(2020, 1, 5), 10.0),
    (2, "A", "o2", "y-z", dt.date(2020, 3, 1), 5.0),
    (3, "A", "o3", "x-y", dt.date(2020, 3, 2), None),
    (4, "B", "o4", "x-y", dt.date(2020, 1, 9), 1.0),
    (5, "B", "o5", "x-y", dt.date(2020, 1, 10), 2.0),
    (6, "Cliente_-1", "o6", "x-y", dt.date(2020, 1, 1), 9.0),
    (7, "Cliente_-1", "o7", "y-z", dt.date(2020, 1, 2), 9.0),
]


def train(spark):
    return spark.createDataFrame(ROWS, "row_number long, customer_id string, order_id string, route string, purchase_date date, gmv double")


def test_next_routes_count_each_booking_once(spark):
    got = {(r["route"], r["next_route"]): (r["transitions"], r["share"]) for r in journeys.route_transitions(train(spark)).collect()}
    assert got == {("x-y", "y-z"): (1, 0.5), ("x-y", "x-y"): (1, 0.5), ("y-z", "x-y"): (1, 1.0)}


def test_cohorts(spark):
    got = sorted(tuple(r) for r in journeys.cohort_retention(train(spark)).collect())
    january = dt.date(2020, 1, 1)
    assert got == [(january, 0, 2, 2, 1.0, 23.0), (january, 2, 2, 1, 0.5, 5.0)]


def test_purchase_queries_on_a_folder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert [r["row_number"] for r in catalog.preview_rows(spark, folder).orderBy("row_number").collect()] == [0, 1, 2, 3, 4]
    kinds = {r["column"]: r["kind"] for r in catalog.columns_by_kind(spark, folder).collect()}
    assert len(kinds) == 32 and kinds["purchase_date"] == "date" and kinds["purchase_time"] == "categorical" and kinds["hour"] == "numeric"
    r = {(x["feature_a"], x["feature_b"]): x["r"] for x in catalog.purchase_correlation(spark, folder).collect()}
    rows = catalog.layers(spark, folder).train().select("gmv", "tickets").toPandas().dropna()
    assert len(r) == 100 and math.isclose(r["gmv", "tickets"], np.corrcoef(rows.gmv, rows.tickets)[0, 1], rel_tol=1e-9)


def test_variance_inflation_does_not_depend_on_units():
    random = np.random.default_rng(5)
    x = random.normal(size=(200, 4)) + random.normal(size=(200, 1))
    plain = stats.vif_from_gram(x.T @ x, x.sum(0), 200)
    scaled = x * np.array([1e9, 1, 1e-3, 1])
    assert np.allclose(stats.vif_from_gram(scaled.T @ scaled, scaled.sum(0), 200), plain, rtol=1e-6)
    x[:, 2] = 0
    assert math.isinf(stats.vif_from_gram(x.T @ x, x.sum(0), 200)[2])


def test_a_changed_input_gives_new_layers(spark, scratch):
    source = f"{scratch}/in"
    spark.range(3).write.parquet(f"{source}/t.parquet")
    build = lambda: spark.read.parquet(f"{source}/t.parquet")
    assert Workspace(spark, source).layer("copy", build).count() == 3
    spark.range(2).write.mode("append").parquet(f"{source}/t.parquet")
    assert Workspace(spark, source).layer("copy", build).count() == 5
