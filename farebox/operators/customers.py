"""Per-customer recency, frequency, value, behaviour and loyalty features (the gold layer).

All features come from train rows only. Additive measures are computed in one
``groupBy(customer_id)`` with partial aggregation, so the guest contact that
holds a large share of rows is combined map-side like any other customer.
Distinct destinations and per-carrier spend need their own pre-aggregation on
(customer, value); the three results are partitioned by ``customer_id`` and
joined without a further shuffle of purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import MONEY, REGIME_AFTER, REGIME_BEFORE, REGIME_DURING, ln1p, money_mean, money_total, round_half_even
from farebox.operators.quantiles import exact_quantiles

# Mean purchase interval given to a customer with a single train row.
SINGLE_PURCHASE_INTERVAL = 9999.0
PEAK_MONTHS = (1, 7, 12)
VACATION_MONTHS = (1, 7, 11, 12)
REPEAT_LABELS = {0: "One-Shot", 1: "Recorrente"}

BASE_COLUMNS = [
    "customer_id",
    "gmv_total",
    "gmv_mean",
    "purchases",
    "tickets_total",
    "tickets_mean",
    "first_purchase",
    "last_purchase",
    "destinations",
    "carriers",
]
BEHAVIOUR_COLUMNS = [
    "customer_id",
    "pre_holiday_purchases",
    "round_trips",
    "weekend_share",
    "route_popularity_mean",
    "modal_regime",
]
GOLD_COLUMNS = BASE_COLUMNS + BEHAVIOUR_COLUMNS[1:] + [
    "recency_days",
    "lifetime_days",
    "is_repeat",
    "holiday_share",
    "round_trip_share",
    "loyalty_score",
]
# The 17 numeric columns of the customer table.
NUMERIC_FEATURES = [
    "gmv_total",
    "gmv_mean",
    "purchases",
    "tickets_total",
    "tickets_mean",
    "destinations",
    "carriers",
    "pre_holiday_purchases",
    "round_trips",
    "weekend_share",
    "route_popularity_mean",
    "recency_days",
    "lifetime_days",
    "is_repeat",
    "holiday_share",
    "round_trip_share",
    "loyalty_score",
]
# Columns given ln(1 + x) for clustering, and the ones used as they are.
LOG_FEATURES = ["gmv_total", "purchases", "destinations", "route_popularity_mean", "recency_days", "lifetime_days"]
PLAIN_FEATURES = ["tickets_mean", "weekend_share", "holiday_share", "round_trip_share", "loyalty_score"]
CLUSTER_FEATURES = [f"{c}_log" for c in LOG_FEATURES] + PLAIN_FEATURES
# Redundant columns left out of the cluster input.
PRUNED_FEATURES = ["gmv_mean", "tickets_total", "carriers", "pre_holiday_purchases", "round_trips", "is_repeat"]


def _modal_regime() -> Column:
    """The most frequent regime, the first in text order on a tie: one count per regime, no buffer of values."""
    regimes = sorted([REGIME_BEFORE, REGIME_DURING, REGIME_AFTER])
    most = F.greatest(*[F.count_if(F.col("regime") == r) for r in regimes])
    modal = F.when(most == 0, F.lit("N/A"))
    for r in regimes:
        modal = modal.when(F.count_if(F.col("regime") == r) == most, F.lit(r))
    return modal


def _main_aggregate(train: DataFrame) -> DataFrame:
    month = F.col("month")
    return train.groupBy("customer_id").agg(
        money_total("gmv").alias("gmv_total"),
        money_mean("gmv").alias("gmv_mean"),
        F.count("gmv").alias("purchases"),
        F.sum("tickets").cast("bigint").alias("tickets_total"),
        F.avg("tickets").alias("tickets_mean"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.sum("pre_holiday_5d").cast("bigint").alias("pre_holiday_purchases"),
        F.sum("mirrored_route").cast("bigint").alias("round_trips"),
        F.avg("is_weekend").alias("weekend_share"),
        F.avg("route_popularity").alias("route_popularity_mean"),
        _modal_regime().alias("modal_regime"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(month.isin(*PEAK_MONTHS)).alias("_peak_rows"),
        F.count_if(month.isin(*VACATION_MONTHS)).alias("_vacation_rows"),
    )


def _destinations(train: DataFrame) -> DataFrame:
    return train.groupBy("customer_id").agg(F.count_distinct("destination").alias("destinations"))


def _carrier_spend(train: DataFrame) -> DataFrame:
    """Distinct carriers and the loyalty score from per-(customer, carrier) spend."""
    per_carrier = train.groupBy("customer_id", "carrier").agg(F.sum(F.col("gmv").cast(MONEY)).alias("_spend"))
    # Spend stays exact (decimal) until the final ratio.
    return per_carrier.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("carriers"),
        F.try_divide(F.max("_spend").cast("double"), F.sum("_spend").cast("double")).alias("loyalty_score"),
    )


def period_aggregates(train: DataFrame) -> DataFrame:
    """Sums, counts and dates of each ``customer_id``, which may be a struct, such as a period with a customer."""
    return _main_aggregate(train).join(_destinations(train), "customer_id").join(_carrier_spend(train), "customer_id")


def customer_base(train: DataFrame) -> DataFrame:
    return period_aggregates(train).select(*BASE_COLUMNS)


def customer_behaviour(train: DataFrame) -> DataFrame:
    return _main_aggregate(train).select(*BEHAVIOUR_COLUMNS)


def loyalty_score(train: DataFrame) -> DataFrame:
    return _carrier_spend(train).select("customer_id", "loyalty_score")


def add_recency(customers: DataFrame, cutoff: DataFrame) -> DataFrame:
    """recency_days (last purchase to the cutoff) and lifetime_days (first to last purchase)."""
    out = customers.crossJoin(F.broadcast(cutoff.select("cutoff")))
    return out.withColumns(
        {
            "recency_days": F.datediff("cutoff", "last_purchase").cast("bigint"),
            "lifetime_days": F.datediff("last_purchase", "first_purchase").cast("bigint"),
        }
    ).drop("cutoff")


def add_ratios(customers: DataFrame) -> DataFrame:
    p = F.col("purchases")
    return customers.withColumns(
        {
            "is_repeat": (p > 1).cast("bigint"),
            "holiday_share": round_half_even(F.try_divide(F.col("pre_holiday_purchases"), p), 4),
            "round_trip_share": round_half_even(F.try_divide(F.col("round_trips"), p), 4),
        }
    )


def customer_recency(customers: DataFrame, cutoff: DataFrame) -> DataFrame:
    return add_recency(customers, cutoff).select("customer_id", "recency_days", "lifetime_days")


def customer_ratios(customers: DataFrame) -> DataFrame:
    return add_ratios(customers).select("customer_id", "is_repeat", "holiday_share", "round_trip_share")


def customer_table(train: DataFrame, cutoff: DataFrame) -> DataFrame:
    """The 21-column customer table of train rows (with ``route_popularity``)."""
    return add_ratios(add_recency(period_aggregates(train), cutoff)).select(*GOLD_COLUMNS)


def tickets_per_customer(train: DataFrame) -> DataFrame:
    return train.groupBy("customer_id").agg(F.sum("tickets").cast("bigint").alias("total_tickets"))


def timing_features(customers: DataFrame, train: DataFrame, days_to_next: DataFrame) -> DataFrame:
    """Seasonal shares, last purchase month, mean gap between purchases, days to the next holiday.

    For whole-day dates the gaps between consecutive sorted rows telescope, so
    their mean is (last - first) / (rows - 1): no window over purchases.
    """
    agg = _main_aggregate(train).select(
        "customer_id",
        "_rows",
        "_peak_rows",
        "_vacation_rows",
        F.month("last_purchase").cast("int").alias("last_purchase_month"),
        F.when(F.col("_rows") > 1, F.datediff("last_purchase", "first_purchase") / (F.col("_rows") - 1))
        .otherwise(F.lit(SINGLE_PURCHASE_INTERVAL))
        .alias("mean_interval_days"),
    )
    joined = customers.select("customer_id", "purchases").join(agg, "customer_id", "left")
    has_rows = F.col("_rows").isNotNull()
    out = joined.select(
        "customer_id",
        F.when(has_rows, F.try_divide(F.col("_peak_rows"), F.col("purchases"))).otherwise(F.lit(0.0)).alias(
            "peak_season_share"
        ),
        F.when(has_rows, F.try_divide(F.col("_vacation_rows"), F.col("purchases"))).otherwise(F.lit(0.0)).alias(
            "vacation_share"
        ),
        "last_purchase_month",
        F.coalesce(F.col("mean_interval_days"), F.lit(SINGLE_PURCHASE_INTERVAL)).alias("mean_interval_days"),
    )
    return out.crossJoin(F.broadcast(days_to_next.select("days_to_next_holiday")))


def repeat_customer_share(customers: DataFrame) -> DataFrame:
    spark = customers.sparkSession
    labels = spark.createDataFrame([(k, v) for k, v in REPEAT_LABELS.items()], "is_repeat bigint, label string")
    counts = customers.groupBy("is_repeat").agg(F.count(F.lit(1)).alias("_n"))
    total = customers.agg(F.count(F.lit(1)).alias("_m"))
    return (
        labels.join(F.broadcast(counts), "is_repeat", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "is_repeat",
            "label",
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("customers"),
            F.try_divide(F.coalesce(F.col("_n"), F.lit(0)), F.col("_m")).alias("share"),
        )
    )


def repeat_customer_profile(customers: DataFrame) -> DataFrame:
    """Medians (exact, spill-safe) and the mean holiday share of one-time and repeat customers."""
    measures = {
        "gmv_total": "gmv_total_median",
        "tickets_mean": "tickets_mean_median",
        "recency_days": "recency_median",
        "destinations": "destinations_median",
        "loyalty_score": "loyalty_median",
    }
    long = customers.select(
        "is_repeat",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("measure"), F.col(k).cast("double").alias("value")) for k in measures])
        ).alias("m"),
    ).select("is_repeat", "m.measure", "m.value")
    med = exact_quantiles(long, ["is_repeat", "measure"], "value", [0.5])
    wide = med.groupBy("is_repeat").pivot("measure", list(measures)).agg(F.first("q0"))
    means = customers.groupBy("is_repeat").agg(F.avg("holiday_share").alias("holiday_share_mean"))
    spark = customers.sparkSession
    labels = spark.createDataFrame([(k, v) for k, v in REPEAT_LABELS.items()], "is_repeat bigint, label string")
    out = means.join(wide, "is_repeat", "left").join(F.broadcast(labels), "is_repeat")
    return out.select(
        "is_repeat",
        "label",
        *[round_half_even(F.col(k), 2).alias(v) for k, v in measures.items()],
        round_half_even(F.col("holiday_share_mean"), 2).alias("holiday_share_mean"),
    )


def cluster_features(customers: DataFrame) -> DataFrame:
    """Customer id and the eleven clustering features; rows with any null are left out."""
    logs = [ln1p(F.col(c)).alias(f"{c}_log") for c in LOG_FEATURES]
    out = customers.select("customer_id", *logs, *[F.col(c).cast("double") for c in PLAIN_FEATURES])
    return out.dropna(subset=CLUSTER_FEATURES)
