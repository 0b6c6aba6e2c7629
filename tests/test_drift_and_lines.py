"""Split drift and fitted lines on small rows with results worked out by hand."""

from __future__ import annotations

import math

import pytest

from farebox.operators import drift, stats


def test_split_drift_compares_value_shares(spark):
    rows = [("train", "a"), ("train", None)] + [("val", "a")] * 4 + [("val", None)] + [("test", "new")]
    got = {r["split"]: (r["distance"], r["unseen_share"]) for r in drift.split_drift(spark.createDataFrame(rows, "split string, route string"), ["route"]).collect()}
    assert got == {"val": (pytest.approx(0.3), 0.0), "test": (pytest.approx(1.0), 1.0)}


def test_split_drift_needs_train_rows(spark):
    rows = spark.createDataFrame([("val", "a")], "split string, route string")
    assert drift.split_drift(rows, ["route"]).count() == 0


def test_fit_lines_span_the_range_of_x(spark):
    rows = spark.createDataFrame([(0.0, 1.0, 5.0), (1.0, 3.0, 5.0), (3.0, 7.0, 5.0)], "x double, y double, same double")
    got = sorted(stats.loglog_fit_lines(rows, [("x", "y"), ("same", "y")]).collect(), key=lambda r: r["point"])
    assert [r["point"] for r in got] == list(range(100)) and {r["x_feature"] for r in got} == {"x"}
    assert (got[0]["u"], got[-1]["u"]) == (0.0, pytest.approx(math.log(4)))
    # ln(1 + y) = ln 2 + ln(1 + x) for all three rows
    assert all(r["v"] == pytest.approx(math.log(2) + r["u"]) for r in got)
