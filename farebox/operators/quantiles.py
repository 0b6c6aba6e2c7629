"""Exact and approximate quantiles per group.

``exact_quantiles`` interpolates linearly at position p(n-1) of the ascending
values, like ``percentile``, but it never holds a group's values in an
aggregation buffer: values are first counted per distinct value (partial
aggregation), then sorted windows over value ranges accumulate the counts.
Sorts spill to disk and every group is spread over many ranges, so a group
with billions of values still completes in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Value ranges per group for the sorted pass; their bounds come from a sketch.
SORT_BUCKETS = 64


def running_counts(df: DataFrame, groups: Sequence[str], value: str, buckets: int = SORT_BUCKETS) -> DataFrame:
    """Per group and distinct value ``_v``: its count ``_c``, the rows up to it ``_cum`` and all rows ``_n``.

    NULL and NaN values are skipped. Approximate quantiles of each group's
    distinct values cut them into ``buckets`` ranges (a value's range is the
    number of cuts at or below it, so ranges follow the value order), each range
    is sorted on its own, and range totals give the offsets. The counts are
    exact; the sketch only decides how the work is spread.
    """
    groups = list(groups)
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    # One row per group of a report, such as a feature.
    bounds = F.broadcast(counts.groupBy(*groups).agg(F.percentile_approx("_v", cuts, 10 * buckets).alias("_bounds")))
    keyed = counts.join(bounds, groups).withColumn("_b", F.size(F.filter("_bounds", lambda b: b <= F.col("_v")))).drop("_bounds")
    inner = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_run", F.sum("_c").over(inner))
    totals = keyed.groupBy(*groups, "_b").agg(F.sum("_c").alias("_t"))
    # The offsets window runs over at most ``buckets`` rows per group.
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_b",
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*groups)).alias("_n"),
    )
    return local.join(F.broadcast(offsets), [*groups, "_b"]).select(*groups, "_v", "_c", (F.col("_off") + F.col("_run")).alias("_cum"), "_n")


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], buckets: int = SORT_BUCKETS
) -> DataFrame:
    """One row per group with ``n`` (non-null count) and ``q0..q{k-1}`` for ``probs``.

    NULL and NaN values are skipped; a group without values has no row.
    """
    groups = list(groups)
    cum = running_counts(df, groups, value, buckets)
    first_rank = F.col("_cum") - F.col("_c")
    last_rank = F.col("_cum") - 1
    aggs = [F.max("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((lo >= first_rank) & (lo <= last_rank), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((hi >= first_rank) & (hi <= last_rank), F.col("_v"))).alias(f"_hi{i}"))
    picked = cum.groupBy(*groups).agg(*aggs)
    outs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append(F.when(hi == lo, lo).otherwise(lo + (hi - lo) * frac).alias(f"q{i}"))
    return picked.select(*groups, F.col("n").cast("bigint").alias("n"), *outs)


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], rel_error: float = 0.01):
    """``percentile_approx`` per group: each answer is an actual value within the rank error.

    The sketch is merged map-side with bounded memory, for data too large for
    exact quantiles.
    """
    accuracy = max(1, int(round(1.0 / rel_error)))
    v = F.col(value).cast("double")
    vals = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    return vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", list(probs), accuracy).alias("qs")
    )
