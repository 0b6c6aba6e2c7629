"""Journeys, reach, campaigns and backtests on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from farebox.operators import campaigns, journeys, next_route, reach
from farebox.operators.customers import CLUSTER_FEATURES

DAY = dt.date(2020, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_customers_who_have_not_returned_count_until_the_cutoff(spark):
    rows = [(0, "a", "o1", 0), (1, "b", "o2", 0), (2, "c", "o3", 10), (3, "a", "o4", 10), (4, "a", "o1", 5), (5, "a", "o9", 20), (6, "b", "o5", 30), (7, "Cliente_-1", "o6", 1), (8, "Cliente_-1", "o7", 2)]
    train = spark.createDataFrame([(n, c, o, day(d), "r") for n, c, o, d in rows], "row_number long, customer_id string, order_id string, purchase_date date, regime string")
    cutoff = spark.createDataFrame([(day(30),)], "cutoff date")
    found = journeys.time_to_repurchase(train, cutoff).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [("r", 10, 3, 1), ("r", 30, 1, 1)]
    assert [r["away_share"] for r in found] == [pytest.approx(2 / 3), 0.0]


def test_reach_counts_a_customer_once_in_any_span(spark):
    r = random.Random(1)
    rows = [(day(r.randrange(60)), f"r{r.randrange(4)}", f"c{r.randrange(3000)}") for _ in range(9000)] + [(day(3), "r1", "Cliente_-1")]
    table = spark.createDataFrame(rows + rows[:50], "purchase_date date, route string, customer_id string")
    summaries = reach.daily_summaries(table)
    spans = [(day(3), day(3)), (day(0), day(59)), (day(50), day(90)), (day(70), day(80)), (day(3), day(3))]
    found = {(f["from_date"], f["to_date"], f["route"]): f["customers"] for f in reach.reach(summaries, spark.createDataFrame(spans, "from_date date, to_date date")).collect()}
    exact = {}
    for d, route, c in rows:
        for a, b in spans:
            if a <= d <= b and c != "Cliente_-1":
                for name in (route, "all"):
                    exact.setdefault((a, b, name), set()).add(c)
    assert set(found) == set(exact)
    assert all(abs(found[k] - len(v)) <= max(1, 0.05 * len(v)) for k, v in exact.items())
    months = {tuple(s) for s in reach.calendar_spans(summaries).collect()}
    assert months == {(dt.date(2020, 1, 1), dt.date(2020, 1, 31)), (dt.date(2020, 2, 1), dt.date(2020, 2, 29)), (dt.date(2020, 1, 1), dt.date(2020, 12, 31))}


def test_a_purchase_in_two_buying_periods_counts_once(spark):
    # The feast was on two days close together in 2018, and is on a Friday next.
    calendar = spark.createDataFrame([(dt.date(2018, 6, 8), "Feast"), (dt.date(2018, 6, 11), "Feast"), (dt.date(2020, 6, 12), "Feast"), (dt.date(2020, 6, 10), "Wednesday"), (dt.date(2020, 2, 10), "Too soon")], "holiday_date date, holiday_name string")
    bought = [("a", 7), ("a", 7), ("a", 11), ("b", 2), ("b", 12), ("Cliente_-1", 8), ("c", 3)]
    train = spark.createDataFrame([(c, dt.date(2018, 6, d)) for c, d in bought], "customer_id string, purchase_date date")
    cutoff = spark.createDataFrame([(DAY,)], "cutoff date")
    found = {r["customer_id"]: tuple(r) for r in campaigns.holiday_campaign(train, calendar, cutoff).collect()}
    send = (dt.date(2020, 4, 28), dt.date(2020, 5, 13))
    assert found == {
        "a": (dt.date(2020, 6, 12), "a", "Feast", *send, 3, dt.date(2018, 6, 11)),
        "c": (dt.date(2020, 6, 12), "c", "Feast", *send, 1, dt.date(2018, 6, 3)),
    }


def test_profits_add_up_in_order_over_all_ranges(spark, scratch):
    r = random.Random(2)
    rows = [(f"c{k}", r.choice([1.0, 2.5, 1e6, r.random() * 40]), r.choice([0.5, 0.0, 1.0])) for k in range(500)]
    table = spark.createDataFrame(rows, "customer_id string, gmv_mean double, score double")
    campaigns.by_expected_value(table, 2.0).write.parquet(f"{scratch}/ranges")
    found = campaigns.cumulative_profit(spark.read.parquet(f"{scratch}/ranges")).orderBy("rank").collect()
    total = 0.0
    for rank, ((value, customer), row) in enumerate(zip(sorted((-s * g, c) for c, g, s in rows), found), 1):
        total += -value - 2.0
        assert (row["rank"], row["customer_id"], row["is_target"]) == (rank, customer, int(-value > 2.0))
        assert row["cumulative_profit"] == pytest.approx(total, abs=1e-6)
    assert max(found, key=lambda row: row["cumulative_profit"])["rank"] == sum(row["is_target"] for row in found)


def purchases(spark, rows):
    """Silver-like rows of (customer, day, route, gmv)."""
    full = [(c, d, f"{r}", r.split(" -> ")[1], "bus", float(g), 1, 0, 0, 0, d.month, "pre-covid") for c, d, r, g in rows]
    return spark.createDataFrame(full, "customer_id string, purchase_date date, route string, destination string, carrier string, gmv double, tickets int, pre_holiday_5d int, mirrored_route int, is_weekend int, month int, regime string")


def test_rare_last_routes_lean_on_the_best_sellers(spark):
    trips = [(f"c{k}", route) for k in range(30) for route in ("A", "B")] + [("x", "rare"), ("y", "A"), ("y", "C"), ("y", "C")]
    train = spark.createDataFrame([(n, c, f"o{n}", r) for n, (c, r) in enumerate(trips)], "row_number long, customer_id string, order_id string, route string")
    model = next_route.fit_next_route(train)
    customers = spark.createDataFrame([("x", "rare"), ("c1", "A"), ("y", "C")], "customer_id string, last_route string")
    best = {r["customer_id"]: r["predicted_routes"] for r in next_route.predict_next_routes(train, customers, model, 5.0).collect()}
    assert all(sorted(p) == ["A", "B", "C", "rare"] for p in best.values())  # there are only four routes
    assert best["c1"][0] == "B"  # it followed A thirty times
    assert set(best["x"][:3]) == {"A", "B", "rare"}
    assert next_route.best_prior(train) in next_route.PRIORS


def test_every_prior_is_tried_in_the_same_pass(spark):
    r = random.Random(4)
    trips = [(n, f"c{r.randrange(60)}", f"o{n}", f"r{min(r.randrange(9), r.randrange(9))}") for n in range(600)]
    train = spark.createDataFrame(trips, "row_number long, customer_id string, order_id string, route string")
    customers = next_route.returning_customers(train, train).select("customer_id", "last_route")
    model = next_route.fit_next_route(train)
    found = {(x["prior"], x["customer_id"]): x["predicted_routes"] for x in next_route.predict_by_priors(train, customers, model, next_route.PRIORS).collect()}
    count = lambda rows: {k: rows.count(k) for k in set(rows)}
    by_customer = {c: [route for _, who, _, route in trips if who == c] for _, c, _, _ in trips}
    sold, moves = count([t[3] for t in trips]), count([pair for own in by_customer.values() for pair in zip(own, own[1:])])
    assert len(found) == len(by_customer) * len(next_route.PRIORS)
    for (prior, customer), best in found.items():
        own = by_customer[customer]
        total = sum(n for (a, _), n in moves.items() if a == own[-1])
        chance = {b: (moves.get((own[-1], b), 0) + prior * n / len(trips)) / (total + prior) for b, n in sold.items()}
        score = {b: (own.count(b) + prior * chance[b]) / (len(own) + prior) for b in sold}
        assert [score[b] for b in best] == pytest.approx(sorted(score.values(), reverse=True)[:5])


def test_purchases_move_once_to_their_customer_for_transitions(spark):
    rows = [(0, "a", "o1", "x"), (1, "a", "o2", "y"), (2, "b", "o3", "x")]
    train = spark.createDataFrame(rows, "row_number long, customer_id string, order_id string, route string")
    plan = next_route.fit_next_route(train).transitions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert plan.count("Exchange hashpartitioning") == 3  # to the customer, the pair of routes and the first of them
