"""Purchase-level reports over the train split: counts, shares, rankings, sales by period.

Each report is one grouped aggregate with partial (map-side) aggregation;
top-k reports sort only the aggregated keys, and Catalyst plans them as
``TakeOrderedAndProject`` so each task keeps k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import (
    PANDEMIC_END,
    PANDEMIC_START,
    money_mean,
    money_total,
    round_half_even,
    weekday_label,
)
from farebox.operators.quantiles import exact_quantiles


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with ``rank`` 1..k; the window sees at most k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_counts(train: DataFrame, column: str = "tickets") -> DataFrame:
    c = F.col(column)
    return (
        train.where(c.isNotNull())
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def value_shares(rows: DataFrame, column: str = "pre_holiday_5d") -> DataFrame:
    counts = rows.groupBy(F.col(column).cast("int").alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    total = rows.agg(F.count(F.lit(1)).alias("_m"))
    return counts.crossJoin(F.broadcast(total)).select("value", (F.col("_n") / F.col("_m")).alias("share"))


def holiday_daily_sales(train: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales on each holiday date of train, named from ``calendar`` (dates without a name dropped)."""
    daily = (
        train.where(F.col("is_holiday") == 1)
        .groupBy(F.col("purchase_date").alias("holiday_date"))
        .agg(
            money_total("gmv").alias("gmv_total"),
            F.count("gmv").alias("purchases"),
            F.sum("tickets").cast("bigint").alias("tickets_total"),
        )
    )
    return daily.join(F.broadcast(calendar), "holiday_date").select(
        "holiday_date", "holiday_name", "gmv_total", "purchases", "tickets_total"
    )


def holiday_ranking(daily: DataFrame, k: int = 10) -> DataFrame:
    per_name = daily.groupBy("holiday_name").agg(
        round_half_even(money_mean("gmv_total"), 2).alias("gmv_mean"),
        round_half_even(F.avg("purchases"), 2).alias("purchases_mean"),
        round_half_even(F.avg("tickets_total"), 2).alias("tickets_mean"),
        F.count(F.lit(1)).alias("years"),
    )
    ranked = _ranked(per_name, [F.desc("gmv_mean"), F.asc("holiday_name")], k)
    return ranked.select("rank", "holiday_name", "gmv_mean", "purchases_mean", "tickets_mean", "years")


def gmv_by_month(train: DataFrame) -> DataFrame:
    return train.groupBy("month").agg(money_total("gmv").alias("gmv"))


def gmv_by_weekday(train: DataFrame) -> DataFrame:
    out = train.groupBy("weekday").agg(money_total("gmv").alias("gmv"))
    return out.select("weekday", weekday_label("weekday").alias("label"), "gmv")


def mean_gmv_by_year(train: DataFrame) -> DataFrame:
    return train.groupBy("year").agg(money_mean("gmv").alias("gmv_mean"))


def route_counts(train: DataFrame) -> DataFrame:
    return train.groupBy("route").agg(F.count(F.lit(1)).alias("n"))


def top_routes(train: DataFrame, k: int = 15) -> DataFrame:
    ranked = _ranked(route_counts(train), [F.desc("n"), F.asc("route")], k)
    return ranked.select("rank", "route", "n")


def carrier_market_share(train: DataFrame, k: int = 10) -> DataFrame:
    counts = train.groupBy("carrier").agg(F.count(F.lit(1)).alias("_n"))
    total = train.agg(F.count(F.lit(1)).alias("_m"))
    shares = counts.crossJoin(F.broadcast(total)).select("carrier", (F.lit(100.0) * F.col("_n") / F.col("_m")).alias("pct"))
    return _ranked(shares, [F.desc("pct"), F.asc("carrier")], k).select("rank", "carrier", "pct")


def same_carrier_rate(train: DataFrame) -> DataFrame:
    return train.agg((F.lit(100.0) * F.avg("same_carrier")).alias("rate"))


def carrier_revenue(train: DataFrame, k: int = 10) -> DataFrame:
    per = train.groupBy("carrier").agg(
        money_mean("gmv").alias("gmv_mean"),
        F.count("gmv").alias("sales"),
        money_total("gmv").alias("gmv_total"),
    )
    return _ranked(per, [F.desc("gmv_total"), F.asc("carrier")], k).select(
        "rank", "carrier", "gmv_mean", "sales", "gmv_total"
    )


def regime_summary(train: DataFrame) -> DataFrame:
    return train.groupBy("regime").agg(
        round_half_even(money_total("gmv"), 2).alias("gmv_total"),
        round_half_even(money_mean("gmv"), 2).alias("gmv_mean"),
        F.count("gmv").alias("purchases"),
        round_half_even(F.avg("tickets"), 2).alias("tickets_mean"),
    )


def _in_band(month: str = "month") -> F.Column:
    m = F.col(month)
    return (m <= F.lit(PANDEMIC_END).cast("date")) & (F.last_day(m) >= F.lit(PANDEMIC_START).cast("date"))


def monthly_gmv(train: DataFrame) -> DataFrame:
    out = train.groupBy(F.trunc("purchase_date", "MM").alias("month")).agg(money_total("gmv").alias("gmv"))
    return out.withColumn("in_band", _in_band())


def monthly_ticket_price(train: DataFrame) -> DataFrame:
    out = train.groupBy(F.trunc("purchase_date", "MM").alias("month")).agg(
        money_total("gmv").alias("gmv"), F.sum("tickets").cast("bigint").alias("tickets")
    )
    return out.withColumn("price_per_ticket", F.try_divide(F.col("gmv"), F.col("tickets")))


def route_pareto(train: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Routes whose running share of train purchases stays within ``threshold``.

    Routes sorted by count descending (ties by name) fall into groups of equal
    count n. Inside a group the running total grows by n per route, so the
    number of its routes within the threshold is a closed-form count, checked
    exactly against ``cum / total <= threshold`` one step either side. Only the
    table of distinct counts (at most sqrt(2 x rows) entries) is ordered.
    """
    counts = route_counts(train)
    hist = counts.groupBy("n").agg(F.count(F.lit(1)).alias("m"))
    before = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    g = hist.select(
        "n",
        "m",
        F.coalesce(F.sum(F.col("n") * F.col("m")).over(before), F.lit(0)).alias("c"),
        F.sum(F.col("n") * F.col("m")).over(everything).alias("t"),
    )
    thr = F.lit(float(threshold))
    n, m, c, t = F.col("n"), F.col("m"), F.col("c"), F.col("t")

    def within(j):
        return (c + j * n) / t <= thr

    guess = F.least(F.greatest(F.floor((thr * t - c) / n), F.lit(0)), m)
    up = F.when((guess < m) & within(guess + 1), guess + 1).otherwise(guess)
    down = F.when((up > 0) & ~within(up), up - 1).otherwise(up)
    return g.agg(
        F.coalesce(F.sum(down), F.lit(0)).cast("bigint").alias("routes_80"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("routes"),
    ).withColumn("threshold", F.lit(float(threshold)))


def route_popularity_rows(silver_with_popularity: DataFrame) -> DataFrame:
    return silver_with_popularity.select("row_number", "split", "route", "route_popularity")


def ticket_outliers(per_customer: DataFrame) -> DataFrame:
    """Customers whose total tickets lie strictly outside the 1.5 IQR fences."""
    q = exact_quantiles(per_customer.withColumn("_g", F.lit(0)), ["_g"], "total_tickets", [0.25, 0.75])
    fences = q.select(
        F.col("q0").alias("q1"),
        F.col("q1").alias("q3"),
        F.col("n").alias("_m"),
    ).withColumns(
        {
            "lower": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "upper": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    t = F.col("total_tickets")
    out = per_customer.crossJoin(F.broadcast(fences)).where((t < F.col("lower")) | (t > F.col("upper")))
    # n_outliers is a one-row aggregate joined back, not a window over customers.
    n_out = out.agg(F.count(F.lit(1)).alias("n_outliers"))
    return out.crossJoin(F.broadcast(n_out)).select(
        "customer_id",
        "total_tickets",
        "q1",
        "q3",
        "lower",
        "upper",
        "n_outliers",
        (F.lit(100.0) * F.col("n_outliers") / F.col("_m")).alias("pct_outliers"),
    )


def ticket_total_distribution(per_customer: DataFrame, k: int = 10) -> DataFrame:
    counts = per_customer.groupBy("total_tickets").agg(F.count(F.lit(1)).alias("customers"))
    total = per_customer.agg(F.count(F.lit(1)).alias("_m"))
    top = counts.orderBy("total_tickets").limit(k)
    return top.crossJoin(F.broadcast(total)).select(
        "total_tickets", "customers", (F.lit(100.0) * F.col("customers") / F.col("_m")).alias("pct")
    )


def day_part_mix(train: DataFrame) -> DataFrame:
    """Train purchases per (day part, ticket band), with their share of all train rows; NULL bins kept."""
    counts = train.groupBy("day_part", "ticket_band").agg(F.count(F.lit(1)).alias("purchases"))
    total = train.agg(F.count(F.lit(1)).alias("_m"))
    return counts.crossJoin(F.broadcast(total)).select(
        "day_part", "ticket_band", "purchases", (F.col("purchases") / F.col("_m")).alias("share")
    )


def carrier_pair_counts(train: DataFrame) -> DataFrame:
    """Train purchases and sales value per outbound + return carrier pair."""
    return train.groupBy("carrier_pair").agg(
        F.count(F.lit(1)).alias("purchases"), money_total("gmv").alias("gmv_total")
    )


def monthly_round_trip_share(train: DataFrame) -> DataFrame:
    """Per calendar month: train purchases, those with a return leg, and their share."""
    out = train.groupBy(F.trunc("purchase_date", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("return_destination") != "0").alias("round_trips"),
    )
    return out.withColumn("round_trip_share", F.col("round_trips") / F.col("purchases"))
