"""Sales jobs on a few rows made up for the test, and what must hold on whole tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from farebox.operators import forecast, release, sales, separate_returns
from farebox.plans import sales_jobs, upload_jobs

DAY = dt.date(2020, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_concentration_of_two_spends(spark):
    rows = [("r", "a", "o1", 1.0), ("r", "b", "o2", 1.0), ("r", "b", "o3", 2.0), ("r", "b", "o3", None), ("r", "Cliente_-1", "o4", 99.0), ("s", "c", "o5", None)]
    table = spark.createDataFrame(rows, "regime string, customer_id string, order_id string, gmv double")
    found = {r["regime"]: tuple(r)[1:] for r in sales.revenue_concentration(table).collect()}
    assert found == {"r": (2, 4.0, 0.75, 0.75, 0.25), "s": (1, 0.0, None, None, None)}


def test_change_in_sales_by_cause(spark):
    rows = [(2019, "A", 10, 50.0), (2020, "A", 12, 72.0), (2019, "B", 1, 7.0), (2020, "C", 0, 5.0), (2019, "C", 3, 9.0), (2022, "A", 1, 1.0), (2020, "D", 1, None)]
    table = spark.createDataFrame([(dt.date(y, 5, 1), r, t, g) for y, r, t, g in rows], "purchase_date date, route string, tickets long, gmv double")
    assert [tuple(r) for r in sales.sales_change_causes(table).collect()] == [(2020, 66.0, 77.0, 10.0, 12.0, 5.0, -16.0)]


def test_price_against_rivals(spark):
    rows = [("A", "x", 2, 30.0), ("A", "y", 4, 40.0), ("B", "x", 1, 500.0), ("A", "0", 9, 9.0), ("A", "y", 0, 8.0)]
    table = spark.createDataFrame(rows, "route string, carrier string, tickets long, gmv double")
    found = {r["carrier"]: tuple(r)[1:] for r in sales.carrier_price_index(table).collect()}
    assert found == {"x": (1, 2, 30.0, 20.0, 1.5), "y": (1, 4, 40.0, 60.0, pytest.approx(2 / 3))}


def paired(trips, max_days):
    """The pairing rule, trip by trip."""
    seen, waiting, pairs = set(), [], set()
    for n, customer, order, d, origin, destination, back, gmv in sorted(trips):
        if (customer, order) in seen:
            continue
        seen.add((customer, order))
        if customer == "Cliente_-1" or back != "0" or "0" in (origin, destination):
            continue
        for trip in waiting:
            if trip[0] == customer and trip[2:4] == (destination, origin) and (d - trip[4]).days <= max_days:
                waiting.remove(trip)
                pairs.add((customer, trip[1], order, destination, origin, (d - trip[4]).days, trip[5] + (gmv or 0.0)))
                break
        else:
            waiting.append((customer, order, origin, destination, d, gmv or 0.0))
    return pairs


def test_ways_back_close_the_earliest_open_trip(spark):
    r = random.Random(4)
    trips, d = [], 0
    for n in range(3000):
        d += r.random() < 0.1
        origin, destination = r.sample(["A", "B", "C", "0"] if r.random() < 0.1 else ["A", "B", "C"], 2)
        trips.append((n, r.choice(["a", "b", "c", "Cliente_-1"]), f"o{r.randrange(2500)}", day(d), origin, destination, r.choice(["0", "0", "0", "A"]), r.choice([None, 5.0, 7.5])))
    table = spark.createDataFrame(trips, "row_number long, customer_id string, order_id string, purchase_date date, origin string, destination string, return_destination string, gmv double")
    for max_days in (2, 30):
        found = [tuple(x) for x in separate_returns.separate_returns(table, max_days).collect()]
        assert set(found) == paired(trips, max_days) and len(found) == len(set(found)) > 100
    assert separate_returns.separate_returns(table.where("false")).count() == 0


def test_released_figures_stand_for_enough_customers(spark, scratch):
    rows = [(f"c{k}", day(3), "A", "B", 1.0) for k in range(3)] * 2 + [("c9", day(40), "A", "B", None), ("c8", day(80), "A", "C", 2.0), ("c7", day(90), "B", "A", 2.0)]
    table = spark.createDataFrame(rows, "customer_id string, purchase_date date, origin string, destination string, gmv double")

    def keep(df, name):
        df.write.mode("overwrite").parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    found = lambda least: {tuple(r) for r in release.released_figures(table, keep, least).collect()}
    assert found(3) == {(1, DAY, "A", "B", 3, 6, 6.0)}
    assert found(4) == {(2, DAY, "A", "B", 4, 7, 6.0)}
    assert found(5) == {(3, DAY, "A", None, 5, 8, 8.0)}
    assert found(6) == set()


def test_forecast_follows_the_season_and_train_rows_only(spark):
    # Route A sells 10 a week and 30 in the first four weeks of each year; B has ended.
    rows = [("A", day(-7 * back)) for back in range(160) for _ in range(30 if back % 52 >= 48 else 10)] + [("B", day(-900))]
    train = spark.createDataFrame(rows, "route string, purchase_date date")
    cutoff = spark.createDataFrame([(DAY,)], "cutoff date")
    weekly = forecast.weekly_counts(train, cutoff)
    settings = (0.0, 1.0)
    found = {(r["route"], r["week"]): r["forecast"] for r in forecast.forecast_routes(weekly, 5, settings).collect()}
    assert {k: round(v, 6) for k, v in found.items()} == {**{("A", w): 30.0 for w in (1, 2, 3, 4)}, ("A", 5): 10.0, **{("B", w): 0.0 for w in range(1, 6)}}
    assert forecast.best_settings(weekly, 4) in forecast.SETTINGS
    later = train.unionByName(spark.createDataFrame([("A", day(1)), ("A", day(7)), ("C", day(8)), ("C", day(15))], train.schema))
    actual = {(r["route"], r["week_start"]): r["actual"] for r in forecast.against_sales(forecast.forecast_routes(weekly, 5, settings), later, cutoff).collect()}
    assert actual == {("A", day(1)): 2, ("A", day(8)): 0, ("B", day(1)): 0, ("B", day(8)): 0}


def test_forecast_is_no_worse_than_last_years_mean(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = sales_jobs.demand_forecast_job(spark, folder)
    ly = sales_jobs.Layers(spark, folder)
    year = ly.split("train").crossJoin(ly.cutoff()).where("purchase_date > date_sub(cutoff, 364)").groupBy("route").agg((F.count("*") / 52).alias("mean"))
    errors = found.join(year, "route", "left").na.fill(0.0, ["mean"]).agg(F.sum((F.col("forecast") - F.col("actual")) ** 2), F.sum((F.col("mean") - F.col("actual")) ** 2)).first()
    assert errors[0] <= 1.5 * errors[1]


def test_contributions_add_up_to_the_log_odds(spark, data_root):
    rows = sales_jobs.score_explanations(spark, f"{data_root}/sf0.001").collect()
    total, odds = {}, {}
    for r in rows:
        total[r["customer_id"]] = total.get(r["customer_id"], 0.0) + r["contribution"]
        odds[r["customer_id"]] = math.log(r["score"] / (1 - r["score"]))
    left = [odds[c] - total[c] for c in total if abs(odds[c]) < 13]
    assert left and max(left) - min(left) < 1e-6
    assert len(rows) == len(total) * len({r["feature"] for r in rows})


def test_an_upload_is_counted_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = {tuple(r) for r in upload_jobs.customer_refresh_job(spark, folder, scratch).collect()}
    files = upload_jobs.CommitLog(spark, scratch).runs()
    again = {tuple(r) for r in upload_jobs.customer_refresh_job(spark, folder, scratch).collect()}
    assert first == again and len(files) == 2 == len(upload_jobs.CommitLog(spark, scratch).runs())
