"""Weekly purchases of every route, forecast from its own recent level and the season of all routes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR, QUARTER = 52, 13  # weeks
# How far a forecast follows the last quarter instead of the last year, and how far it follows the season.
SETTINGS = list(product((0.0, 0.25, 0.5, 0.75, 1.0), (0.0, 0.5, 1.0)))


def weekly_counts(train: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Purchases per route and week, counted backwards: week 0 ends on the cutoff."""
    back = F.floor(F.datediff("cutoff", "purchase_date") / 7).cast("int")
    return train.crossJoin(F.broadcast(cutoff)).groupBy("route", back.alias("back")).agg(F.count("*").alias("n"))


def _outlook(weekly: DataFrame, weeks: int, skipped: int) -> DataFrame:
    """Per route and week ahead: mean weekly purchases of the last year and quarter, and the season, without the last ``skipped`` weeks."""
    since = F.col("back") - skipped
    past = weekly.where((since >= 0) & (since < YEAR))
    levels = past.groupBy("route").agg((F.sum("n") / YEAR).alias("yearly"), (F.sum(F.when(since < QUARTER, F.col("n")).otherwise(0)) / QUARTER).alias("recent"))
    # The same weeks a year earlier against the whole year; at most one row for each week.
    totals = past.groupBy((YEAR - since).alias("week")).agg(F.sum("n").alias("all"))
    season = totals.crossJoin(F.broadcast(past.agg((F.sum("n") / YEAR).alias("mean")))).select("week", (F.col("all") / F.col("mean")).alias("season"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week")
    known = weekly.select("route").distinct().join(levels, "route", "left").na.fill(0.0, ["yearly", "recent"])
    return known.select("*", ahead).join(F.broadcast(season), "week", "left").na.fill(1.0, ["season"])


def _expected(recent: float, seasonal: float) -> Column:
    level = F.col("yearly") * (1 - recent) + F.col("recent") * recent
    return level * (1 + seasonal * (F.col("season") - 1))


def best_settings(weekly: DataFrame, weeks: int) -> tuple[float, float]:
    """The settings that would have forecast the last ``weeks`` weeks best from those before."""
    sold = weekly.where(F.col("back") < weeks).select("route", (weeks - F.col("back")).alias("week"), "n")
    tried = _outlook(weekly, weeks, weeks).join(sold, ["route", "week"], "left").na.fill(0, ["n"])
    errors = tried.agg(*(F.sum((_expected(*s) - F.col("n")) ** 2).alias(str(k)) for k, s in enumerate(SETTINGS))).first()
    return min(zip(errors, SETTINGS), key=lambda e: e[0] if e[0] is not None else 0.0)[1]


def forecast_routes(weekly: DataFrame, weeks: int, settings: tuple[float, float]) -> DataFrame:
    """Expected purchases of each route for each of the ``weeks`` weeks after the cutoff."""
    if not 1 <= weeks <= YEAR:
        raise ValueError("weeks must be between 1 and 52")
    return _outlook(weekly, weeks, 0).select("route", "week", _expected(*settings).alias("forecast"))


def against_sales(forecast: DataFrame, clean: DataFrame, cutoff: DataFrame) -> DataFrame:
    """The forecast with what was sold, for weeks that the purchases cover to the end."""
    span = cutoff.crossJoin(clean.agg(F.max("purchase_date").alias("last")))
    later = clean.crossJoin(F.broadcast(cutoff)).where("purchase_date > cutoff")
    sold = later.groupBy("route", F.ceil(F.datediff("purchase_date", "cutoff") / 7).cast("int").alias("week")).agg(F.count("*").alias("actual"))
    dated = forecast.crossJoin(F.broadcast(span)).where(F.date_add("cutoff", F.col("week") * 7) <= F.col("last"))
    found = dated.join(sold, ["route", "week"], "left")
    return found.select("route", F.date_add("cutoff", F.col("week") * 7 - 6).alias("week_start"), "forecast", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
