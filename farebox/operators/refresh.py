"""Customer totals that are brought up to date from changed bookings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import legend_key, nan_to_null
from farebox.operators.cleaning import reject_reason
from farebox.sources.tables import PURCHASE_COLUMNS

# What decides between versions of a booking, most important first; the largest wins.
VERSION = ["loaded_at", "uploaded", "file_name", "line_no", *(c for c in PURCHASE_COLUMNS if c not in ("order_id", "loaded_at"))]
TOTALS = ["bookings", "gmv_total", "tickets_total", "first_purchase", "last_purchase", "destinations", "loyalty_score"]


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per booking: its winning version."""
    return rows.groupBy("order_id").agg(F.max(F.struct(*VERSION)).alias("v")).select("order_id", "v.*")


def changed_bookings(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Bookings that an upload adds or gives a newer version, each with the stored version as ``before``."""
    old = stored.select("order_id", F.struct(*VERSION).alias("before"))
    joined = newest_versions(uploaded).join(old, "order_id", "left")
    return joined.where(F.col("before").isNull() | (F.struct(*VERSION) > F.col("before")))


def counted(bookings: DataFrame) -> DataFrame:
    """Bookings that break none of the cleaning rules."""
    legends = {f"_{c}": legend_key(f"{c}_hash") for c in ("origin", "destination", "return_destination")}
    broken = reject_reason("gmv", "_origin", "_destination", "_return_destination", "tickets")
    return bookings.withColumns(legends).where(broken.isNull()).drop(*legends)


def touched_contacts(changed: DataFrame) -> DataFrame:
    """Contacts for whom a changed booking counted before or counts now."""
    before = counted(changed.where("before is not null").select("before.*"))
    return counted(changed).select("customer_hash").unionByName(before.select("customer_hash")).distinct()


def contact_totals(bookings: DataFrame) -> DataFrame:
    """Totals of each contact's counted bookings; purchases without a contact are one."""
    gmv = F.coalesce(nan_to_null("gmv").cast("decimal(28,6)"), F.lit(0))
    rows = counted(bookings).select(
        "customer_hash",
        legend_key("carrier_hash").alias("carrier"),
        legend_key("destination_hash").alias("destination"),
        F.to_date("purchase_date", "yyyy-MM-dd").alias("day"),
        "tickets",
        gmv.alias("gmv"),
    )
    # A contact has at most one row here for each carrier and destination.
    cells = rows.groupBy("customer_hash", "carrier", "destination").agg(
        F.count("*").alias("n"), F.sum("gmv").alias("gmv"), F.sum("tickets").alias("tickets"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    whole = cells.groupBy("customer_hash").agg(
        F.sum("n").alias("bookings"),
        F.sum("gmv").cast("double").alias("gmv_total"),
        F.sum("tickets").alias("tickets_total"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        F.count_distinct("destination").alias("destinations"),
    )
    by_carrier = cells.groupBy("customer_hash", "carrier").agg(F.sum("gmv").alias("gmv"))
    most = by_carrier.groupBy(F.col("customer_hash").alias("_contact")).agg(F.max("gmv").cast("double").alias("_most"))
    joined = whole.join(most, F.col("customer_hash").eqNullSafe(F.col("_contact")))
    return joined.withColumn("loyalty_score", F.try_divide("_most", "gmv_total")).select("customer_hash", *TOTALS)


def refreshed_totals(bookings: DataFrame, contacts: DataFrame) -> DataFrame:
    """New totals of the given contacts; one without counted bookings has 0 bookings and no other totals."""
    wanted = contacts.select(F.col("customer_hash").alias("_wanted"))
    own = bookings.join(wanted, F.col("customer_hash").eqNullSafe(F.col("_wanted")), "left_semi")
    found = wanted.join(contact_totals(own), F.col("_wanted").eqNullSafe(F.col("customer_hash")), "left")
    return found.select(F.col("_wanted").alias("customer_hash"), F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"), *TOTALS[1:])
