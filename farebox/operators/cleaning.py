"""The four business rules of a valid purchase, as one ordered expression.

One ``when`` chain gives every row its first broken rule (``reject_reason``),
so the same column drives both the filter and the audit, in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import SENTINEL

# Rules in the order they are checked, with the audit name of each.
RULES = ["gmv_nonpositive", "same_endpoints", "inconsistent_return", "single_ticket_return"]


def reject_reason(
    gmv: str = "gmv",
    origin: str = "origin",
    destination: str = "destination",
    return_destination: str = "return_destination",
    tickets: str = "tickets",
) -> Column:
    """First rule a row breaks, or NULL for a clean row.

    Rules read legends, where a null hash is already the sentinel. A NULL (or
    NaN) gmv never breaks rule 1.
    """
    g = F.col(gmv)
    o, d, rd = F.col(origin), F.col(destination), F.col(return_destination)
    t = F.col(tickets)
    has_return = rd != F.lit(SENTINEL)
    return (
        F.when(F.coalesce(~F.isnan(g) & (g <= 0), F.lit(False)), F.lit(RULES[0]))
        .when(o.eqNullSafe(d), F.lit(RULES[1]))
        .when(has_return & ~rd.eqNullSafe(o), F.lit(RULES[2]))
        .when((t == 1) & has_return, F.lit(RULES[3]))
    )


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reject_reason", reject_reason())


def clean_purchases(decoded: DataFrame) -> DataFrame:
    """Rows that break none of the rules, with their columns unchanged."""
    return with_reject_reason(decoded).where(F.col("reject_reason").isNull()).drop("reject_reason")


def cleaning_audit(flagged: DataFrame) -> DataFrame:
    """Rows removed per rule (zero rules kept), total removed and total kept.

    ``flagged`` carries ``reject_reason``. One grouped count, then a fixed
    six-row frame: the reasons are a constant list, not data.
    """
    counts = flagged.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n"))
    spark = flagged.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(RULES)], "reason string, pos int")
    per_rule = reasons.join(F.broadcast(counts), reasons.reason == counts.reject_reason, "left").select(
        "reason", "pos", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    removed = counts.where(F.col("reject_reason").isNotNull()).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")
    )
    kept = counts.where(F.col("reject_reason").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
    totals = removed.select(F.lit("total_removed").alias("reason"), F.lit(4).alias("pos"), "n").unionByName(
        kept.select(F.lit("total_kept").alias("reason"), F.lit(5).alias("pos"), "n")
    )
    return per_rule.unionByName(totals).orderBy("pos").select("reason", "n")
