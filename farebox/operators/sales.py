"""What sales depend on: few customers, prices, added and dropped routes, and competitors' prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import SENTINEL, nan_to_null
from farebox.operators.journeys import NO_CONTACT
from farebox.operators.quantiles import running_counts

# Sums of money are exact in this type, so they do not depend on how the rows are spread.
EXACT = "decimal(28,6)"


def _money() -> Column:
    return nan_to_null("gmv").cast(EXACT)


def revenue_concentration(train: DataFrame) -> DataFrame:
    """Per regime: the share of sales by returning customers and by the top tenth, and the Gini coefficient of spends.

    Customers are ranked through the counts of each distinct spend, in value ranges,
    so no task holds all customers of a regime.
    """
    repeat = F.min("order_id") != F.max("order_id")
    known = train.where(F.col("customer_id") != NO_CONTACT)
    customers = known.groupBy("regime", "customer_id").agg(F.coalesce(F.sum(_money()), F.lit(0)).alias("spend"), repeat.alias("repeat"))
    totals = customers.groupBy("regime").agg(
        F.count("*").alias("customers"),
        F.sum("spend").cast("double").alias("gmv_total"),
        F.sum(F.when(F.col("repeat"), F.col("spend")).otherwise(0)).cast("double").alias("by_repeat"),
    )
    value, count, upto, n = (F.col(c) for c in ("_v", "_c", "_cum", "_n"))
    in_top = F.greatest(F.lit(0), F.least(count, F.ceil(n / 10) - (n - upto)))
    # The sum of 2i - n - 1 over the places i that share one value.
    places = count.cast("double") * (2 * upto - count - n)
    sums = running_counts(customers, ["regime"], "spend").groupBy("regime").agg(F.sum(in_top * value).alias("by_top"), F.sum(places * value).alias("spread"))
    total = F.col("gmv_total")
    return totals.join(F.broadcast(sums), "regime").select(  # a row for each regime
        "regime",
        "customers",
        "gmv_total",
        F.try_divide("by_repeat", total).alias("repeat_share"),
        F.try_divide("by_top", total).alias("top_share"),
        F.try_divide("spread", F.col("customers") * total).alias("gini"),
    )


def sales_change_causes(clean: DataFrame) -> DataFrame:
    """Each year's change in sales against the year before, by its causes.

    On routes that sold tickets in both years the change comes from the number of
    tickets (at the old price) and from the price (at the new number). All sales of
    other routes count as added or dropped.
    """
    sold = clean.where(_money().isNotNull()).groupBy(F.year("purchase_date").alias("year"), "route").agg(F.sum("tickets").alias("tickets"), F.sum(_money()).alias("gmv"))
    # Every year's figures stand for that year, and as the earlier ones for the next.
    nothing = [F.lit(None).cast("bigint"), F.lit(None).cast("decimal(38,6)")]
    names = ["tickets", "gmv", "tickets_before", "gmv_before"]
    views = [(F.col("year"), [F.col("tickets"), F.col("gmv"), *nothing]), (F.col("year") + 1, [*nothing, F.col("tickets"), F.col("gmv")])]
    both = F.explode(F.array(*(F.struct(year.alias("year"), *(c.alias(x) for x, c in zip(names, values))) for year, values in views)))
    routes = sold.select("route", both.alias("v")).groupBy("v.year", "route").agg(*(F.sum(f"v.{c}").alias(c) for c in names))
    shared = F.coalesce((F.col("tickets") > 0) & (F.col("tickets_before") > 0), F.lit(False))
    now, before = F.col("gmv").cast("double"), F.col("gmv_before").cast("double")
    old_price, new_price = before / F.col("tickets_before"), now / F.col("tickets")
    part = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))
    years = routes.groupBy("year").agg(
        F.sum("gmv_before").cast("double").alias("gmv_before"),
        F.sum("gmv").cast("double").alias("gmv"),
        part(shared, (F.col("tickets") - F.col("tickets_before")) * old_price).alias("volume_effect"),
        part(shared, (new_price - old_price) * F.col("tickets")).alias("price_effect"),
        part(~shared, now).alias("added_routes"),
        (-part(~shared, before)).alias("dropped_routes"),
    )
    return years.where("gmv is not null and gmv_before is not null")


def carrier_price_index(train: DataFrame) -> DataFrame:
    """Each carrier's sales on the routes it shares with others, against what the others' prices would have brought."""
    rows = train.where(_money().isNotNull() & (F.col("tickets") > 0) & (F.col("carrier") != SENTINEL))
    sold = rows.groupBy("route", "carrier").agg(F.sum("tickets").alias("tickets"), F.sum(_money()).alias("gmv"))
    route = Window.partitionBy("route")  # a row for each carrier on the route
    rivals = {f"rival_{c}": F.sum(c).over(route) - F.col(c) for c in ("tickets", "gmv")}
    contested = sold.withColumns(rivals).where("rival_tickets > 0")
    at_rival_price = F.col("tickets") * (F.col("rival_gmv").cast("double") / F.col("rival_tickets"))
    found = contested.groupBy("carrier").agg(
        F.count("*").alias("routes"),
        F.sum("tickets").alias("tickets"),
        F.sum("gmv").cast("double").alias("gmv"),
        F.sum(at_rival_price).alias("rival_gmv"),
    )
    return found.withColumn("price_index", F.try_divide("gmv", "rival_gmv"))
