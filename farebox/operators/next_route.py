"""Which route a customer books next: own habits, backed by what follows the last route, backed by what sells.

The chance of a route is a mixture in three steps. A customer's own trips count as they
are, plus ``prior`` trips dealt out by the transitions from the last route. These count
as they are, plus ``prior`` trips dealt out by the routes' share of all sales, so a rare
last route leans on the general picture. All steps are plain counts over train rows, and
the prior is the one that best foretells the latest of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.journeys import route_transitions

# Trips that the less specific step may be worth.
PRIORS = (5.0, 50.0, 1000.0)
PREDICTED = 5
# The latest part of the train rows, on which the priors are compared.
TRIAL_SHARE = 0.1


class NextRouteModel(NamedTuple):
    routes: DataFrame  # route, share: of all train rows
    transitions: DataFrame  # route, next_route, transitions, total: of all that follow the route


def fit_next_route(train: DataFrame) -> NextRouteModel:
    counts = train.groupBy("route").agg(F.count("*").alias("n"))
    total = F.broadcast(counts.agg(F.sum("n").alias("all")))  # one row
    follows = F.sum("transitions").over(Window.partitionBy("route"))
    moves = route_transitions(train).select("route", "next_route", "transitions", follows.alias("total"))
    return NextRouteModel(counts.crossJoin(total).select("route", (F.col("n") / F.col("all")).alias("share")), moves)


def _best(rows: DataFrame, key: str, score: str, route: str) -> DataFrame:
    """The PREDICTED best routes of each key for each prior, ties by the route's name."""
    place = F.row_number().over(Window.partitionBy(key, "prior").orderBy(F.desc(score), route))
    return rows.withColumn("place", place).where(F.col("place") <= PREDICTED)


def with_chance(pairs: DataFrame, model: NextRouteModel, priors: Sequence[float]) -> DataFrame:
    """``pairs`` (route, next_route, how often it followed, and the total of all that did) once for each prior, with the chance of the next route.

    There is one share for each pair of cities sold, which every task can hold.
    """
    shares = F.broadcast(model.routes.withColumnRenamed("route", "next_route"))
    found = pairs.join(shares, "next_route").withColumn("prior", F.explode(F.array(*(F.lit(float(p)) for p in priors))))
    chance = (F.col("transitions") + F.col("prior") * F.col("share")) / (F.col("total") + F.col("prior"))
    return found.withColumn("chance", chance).drop("transitions", "total", "share")


def after_each_route(model: NextRouteModel, priors: Sequence[float]) -> DataFrame:
    """The likeliest routes after each route for each prior: prior, route, next_route, chance.

    A route that never followed is likelier the better it sells, so beside those that
    did only the best sellers can be among the first. All that may follow a route is
    brought together once, for all steps and priors.
    """
    top = F.broadcast(model.routes.orderBy(F.desc("share"), "route").limit(PREDICTED).select(F.col("route").alias("next_route")))
    sellers = model.routes.select("route").crossJoin(top).withColumn("transitions", F.lit(0).cast("long"))
    rows = model.transitions.select("route", "next_route", "transitions").unionByName(sellers).repartition("route")
    pairs = rows.groupBy("route", "next_route").agg(F.max("transitions").alias("transitions"))
    pairs = pairs.withColumn("total", F.sum("transitions").over(Window.partitionBy("route")))
    return _best(with_chance(pairs, model, priors), "route", "chance", "next_route").drop("place")


def predict_next_routes(train: DataFrame, customers: DataFrame, model: NextRouteModel, prior: float) -> DataFrame:
    """``customers`` (customer_id, last_route) with predicted_routes, the likeliest first."""
    return predict_by_priors(train, customers, model, [prior]).drop("prior")


def predict_by_priors(train: DataFrame, customers: DataFrame, model: NextRouteModel, priors: Sequence[float]) -> DataFrame:
    """``customers`` (customer_id, last_route) once for each prior, with the predicted_routes that it gives."""
    own = train.join(customers, "customer_id").groupBy("customer_id", F.col("last_route").alias("route"), F.col("route").alias("next_route")).agg(F.count("*").alias("n"))
    totals = F.broadcast(model.transitions.groupBy("route").agg(F.max("total").alias("total")))  # at most one for each route
    known = own.join(model.transitions.drop("total"), ["route", "next_route"], "left").join(totals, "route", "left").fillna(0, ["transitions", "total"])
    habits = with_chance(known, model, priors)
    likely = customers.withColumnRenamed("last_route", "route").join(after_each_route(model, priors), "route").withColumn("n", F.lit(0).cast("long"))
    # A route may come from both sides, with the same chance. All steps from here on are within a customer.
    rows = habits.unionByName(likely).repartition("customer_id").groupBy("customer_id", "prior", "route", "next_route").agg(F.max("n").alias("n"), F.max("chance").alias("chance"))
    trips = F.sum("n").over(Window.partitionBy("customer_id", "prior"))
    scored = rows.withColumn("score", (F.col("n") + F.col("prior") * F.col("chance")) / (trips + F.col("prior")))
    best = _best(scored, "customer_id", "score", "next_route").groupBy("customer_id", "prior", F.col("route").alias("last_route")).agg(F.sort_array(F.collect_list(F.struct("place", "next_route"))).alias("best"))
    return best.select("customer_id", "last_route", "prior", F.col("best.next_route").alias("predicted_routes"))


def returning_customers(train: DataFrame, later: DataFrame) -> DataFrame:
    """Customers of both parts: customer_id, last_route in ``train`` and next_route, the first in ``later``."""
    last = train.groupBy("customer_id").agg(F.max_by("route", "row_number").alias("last_route"))
    return last.join(later.groupBy("customer_id").agg(F.min_by("route", "row_number").alias("next_route")), "customer_id")


def best_prior(train: DataFrame, priors: Sequence[float] = PRIORS) -> float:
    """The prior whose predictions from the earlier train rows hit most first routes of the latest ones; the largest on a tie."""
    start = (train.agg(F.max("row_number")).first()[0] or 0) * (1 - TRIAL_SHARE)
    earlier, latest = train.where(F.col("row_number") <= start), train.where(F.col("row_number") > start)
    customers = returning_customers(earlier, latest).persist()
    model = NextRouteModel(*(table.persist() for table in fit_next_route(earlier)))
    try:
        found = predict_by_priors(earlier, customers.select("customer_id", "last_route"), model, priors).join(customers.select("customer_id", "next_route"), "customer_id")
        hits = found.groupBy("prior").agg(F.count_if(F.array_contains("predicted_routes", F.col("next_route"))).alias("hits")).collect()  # a row for each prior
    finally:
        for table in (customers, *model):
            table.unpersist()
    return max(((row["hits"], row["prior"]) for row in hits), default=(0, max(priors)))[1]
