"""Statistical diagnostics of the numeric customer features.

Features are reshaped to a long ``(feature, value)`` table so that one grouped
aggregate serves every feature. For pairwise statistics every task reduces its
rows to one row of sums per feature pair. Only
feature-sized results (a 17 x 17 Gram matrix, one row per pair) are handled
as summaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import ln1p, nan_to_null, round_half_even
from farebox.functions.distributions import corr_p
from farebox.operators.customers import NUMERIC_FEATURES
from farebox.operators.quantiles import approx_quantiles, exact_quantiles, running_counts

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200
# Bandwidths beyond which exp(-z*z/2) is exactly 0.0 in double precision (it underflows past z = 38.6).
KERNEL_REACH = 40.0
SKEW_THRESHOLD = 1.0
# Spearman pairs checked by default, (feature_1, feature_2).
SPEARMAN_PAIRS = [
    ("recency_days", "gmv_total"),
    ("lifetime_days", "gmv_total"),
    ("destinations", "loyalty_score"),
    ("holiday_share", "gmv_total"),
    ("weekend_share", "gmv_total"),
]
# Log-log regression pairs, (x, y).
LOGLOG_PAIRS = [
    ("recency_days", "purchases"),
    ("purchases", "gmv_total"),
    ("lifetime_days", "gmv_total"),
    ("tickets_mean", "destinations"),
    ("loyalty_score", "destinations"),
    ("holiday_share", "tickets_mean"),
]
# Strength labels of a rank correlation by |rho|.
STRENGTH = [(0.7, "Forte"), (0.4, "Moderada")]
WEAK = "Fraca"
# Status of a variance inflation factor; each label keeps its leading space.
VIF_STATUS = [(10.0, " Remover"), (5.0, " Atenção")]
VIF_OK = " OK"


def melt(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(*keep, feature, value)``, one row per row and feature, values as double."""
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_e")).select(*keep, "_e.feature", "_e.value")


def _feature_order(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")


def describe_numeric(customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    long = melt(customers, features)
    moments = long.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["feature"], "value", [0.25, 0.5, 0.75]).select(
        "feature", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    out = moments.join(q, "feature", "left").join(F.broadcast(_feature_order(customers, features)), "feature")
    return out.orderBy("_pos").select(
        "feature",
        F.col("n").cast("bigint"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def adjusted_skew(value: str = "value"):
    """Bias-corrected sample skewness: 0 for a constant, NULL below three values."""
    n = F.count(value).cast("double")
    g1 = F.skewness(value)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.var_pop(value) == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def _rank(df: DataFrame, order: list) -> DataFrame:
    """``rank`` by ``order`` over a feature table (one row per feature, never per customer)."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def skewness_ranking(customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    skews = melt(customers, features).groupBy("feature").agg(adjusted_skew().alias("skew"))
    return _rank(skews, [F.desc_nulls_last("skew"), F.asc("feature")]).select("rank", "feature", "skew")


def log_skew_comparison(
    customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    long = melt(customers, features)
    logged = ln1p("value")
    both = long.withColumn("_log", logged).groupBy("feature").agg(
        adjusted_skew("value").alias("skew_before"), adjusted_skew("_log").alias("skew_after")
    )
    return both.where(F.abs("skew_before") > threshold).select("feature", "skew_before", "skew_after")


def skewed_forms(customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, threshold: float = SKEW_THRESHOLD):
    """Long (feature, form, value) for strongly skewed features, raw and as ln(1 + x)."""
    skewed = log_skew_comparison(customers, features, threshold).select("feature")
    long = melt(customers, features).join(F.broadcast(skewed), "feature").where(F.col("value").isNotNull())
    raw = long.select("feature", F.lit("raw").alias("form"), "value")
    logs = long.where(F.col("value") > -1).select("feature", F.lit("log").alias("form"), ln1p("value").alias("value"))
    return raw.unionByName(logs)


def feature_histograms(customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, bins: int = HISTOGRAM_BINS):
    """Equal-width bins of each skewed (feature, form); empty bins kept, the maximum in the last bin."""
    values = skewed_forms(customers, features)
    keys = ["feature", "form"]
    ranges = values.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    ranges = ranges.withColumn("w", w)
    binned = values.join(F.broadcast(ranges), keys).withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int")
        ),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.withColumn(
        "bin", F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
    )
    grid = grid.withColumns(
        {
            "low": F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w")),
            "high": F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("w")),
        }
    )
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys, F.col("bin").cast("int"), "low", "high", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def feature_density(customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, points: int = DENSITY_POINTS):
    """Gaussian kernel density with Scott's bandwidth on an evenly spaced grid, per skewed (feature, form).

    Values are first counted per distinct value. Each distinct value then visits
    only the grid points within ``KERNEL_REACH`` bandwidths of it: farther out
    the kernel underflows to exactly 0.0 in double precision, so the sum is the
    same as over the whole grid, while the pairs to evaluate shrink with the
    bandwidth (which narrows as n grows) instead of staying at ``points`` per
    value. Grid points no value reaches get density 0.
    """
    values = skewed_forms(customers, features)
    keys = ["feature", "form"]
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    start, end = F.col("lo") - 3 * F.col("h"), F.col("hi") + 3 * F.col("h")
    stats = stats.withColumns({"start": start, "span": end - start})
    step = F.col("span") / F.lit(float(points - 1))

    def grid_x(point):
        return F.col("start") + point * F.col("span") / F.lit(float(points - 1))

    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c"))
    # One row per (feature, form): a fixed-size dimension, safe to broadcast.
    reach = F.col("h") * F.lit(KERNEL_REACH)
    first = F.greatest(F.lit(0), F.ceil((F.col("value") - reach - F.col("start")) / step).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("value") + reach - F.col("start")) / step).cast("int"))
    near = counts.join(F.broadcast(stats.select(*keys, "start", "span", "h")), keys).withColumn(
        "point", F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>")))
    )
    z = (grid_x(F.col("point")) - F.col("value")) / F.col("h")
    sums = near.groupBy(*keys, "point").agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("_k"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "x", grid_x(F.col("point"))
    )
    dens = grid.join(sums, [*keys, "point"], "left")
    return dens.select(
        *keys,
        F.col("point").cast("int"),
        "x",
        (F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias(
            "density"
        ),
    )


def iqr_outlier_report(customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    long = melt(customers, features).where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["feature"], "value", [0.25, 0.75])
    fences = q.select(
        "feature",
        "n",
        (F.col("q0") - 1.5 * (F.col("q1") - F.col("q0"))).alias("lower"),
        (F.col("q1") + 1.5 * (F.col("q1") - F.col("q0"))).alias("upper"),
    )
    v = F.col("value")
    counted = long.join(F.broadcast(fences), "feature").groupBy("feature", "n", "lower", "upper").agg(
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("n_outliers"), F.max(v).alias("max")
    )
    out = counted.select(
        "feature",
        F.col("n_outliers").cast("bigint"),
        round_half_even(F.lit(100.0) * F.col("n_outliers") / F.col("n"), 2).alias("pct"),
        round_half_even(F.col("lower"), 2).alias("lower"),
        round_half_even(F.col("upper"), 2).alias("upper"),
        round_half_even(F.col("max"), 2).alias("max"),
    )
    return _rank(out, [F.desc("pct"), F.asc("feature")]).select("rank", "feature", "n_outliers", "pct", "lower", "upper", "max")


SUM_NAMES = ["n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"]


def _pair_sums(left: list[int], right: list[int], shift: np.ndarray):
    """Reduce a partition of feature rows to one row of sums per pair of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, len(shift), len(shift)))
        low, high = np.full(sums.shape[1:], np.inf), np.full(sums.shape[1:], -np.inf)
        for batch in batches:
            values = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            here = ~np.isnan(values)
            moved = np.where(here, values - shift[:, None], 0.0)
            weight = here.astype(float)
            sums += np.stack([weight @ weight.T, moved @ weight.T, (moved * moved) @ weight.T, moved @ moved.T])
            # Columns that miss the same rows restrict the others in the same way.
            patterns, which = np.unique(here, axis=0, return_inverse=True)
            for k, rows in enumerate(patterns):
                both, same = here & rows, which.ravel() == k
                low[:, same] = np.minimum(low[:, same], np.where(both, values, np.inf).min(1, initial=np.inf)[:, None])
                high[:, same] = np.maximum(high[:, same], np.where(both, values, -np.inf).max(1, initial=-np.inf)[:, None])
        n, x, xx, xy = (m[left, right] for m in sums)
        y, yy = sums[1][right, left], sums[2][right, left]
        ends = [low[left, right], high[left, right], low[right, left], high[right, left]]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(left), dtype=np.int32)), *map(pa.array, [n, x, y, xx, yy, xy, *ends])], ["pair", *SUM_NAMES])

    return run


def _pair_stats(df: DataFrame, pairs: Sequence[tuple[str, str]], names: Sequence[tuple[str, str]] | None = None, centre: float | None = None) -> DataFrame:
    """Per pair: n, sample covariance and deviations over the rows where both values are present (NaN is missing).

    Every task reduces its rows to one row of sums per pair, whatever their
    number. Values are shifted by ``centre``, by default each column's mean, so
    that no digits are lost in the squares. ``names`` are the names to report.
    """
    cols = sorted({c for p in pairs for c in p})
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    shift = [centre] * len(cols) if centre is not None else values.agg(*[F.avg(c).alias(c) for c in cols]).first()
    left, right = ([cols.index(p[side]) for p in pairs] for side in (0, 1))
    sums = values.mapInArrow(_pair_sums(left, right, np.array([m or 0.0 for m in shift])), "pair int, " + ", ".join(f"{c} double" for c in SUM_NAMES))
    total = sums.groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in SUM_NAMES[:6]],
        *[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in SUM_NAMES[6:]],
    )
    n = F.col("n")

    def deviation(side: str) -> F.Column:
        spread = F.greatest(F.lit(0.0), F.col(side * 2) - F.try_divide(F.col(side) * F.col(side), n))
        return F.when(F.col(f"{side}_low") < F.col(f"{side}_high"), F.sqrt(F.try_divide(spread, n - 1))).otherwise(F.lit(0.0))

    stats = total.select(
        "pair",
        n.cast("bigint").alias("n"),
        F.try_divide(F.col("xy") - F.try_divide(F.col("x") * F.col("y"), n), n - 1).alias("cov"),
        deviation("x").alias("sx"),
        deviation("y").alias("sy"),
    )
    table = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(names or pairs)], "pair int, feature_a string, feature_b string")
    out = table.join(F.broadcast(stats), "pair", "left")
    return out.select("feature_a", "feature_b", F.coalesce("n", F.lit(0)).alias("n"), "cov", "sx", "sy")


def _guarded_r() -> F.Column:
    """Pearson r from covariance and deviations; NULL below 2 rows or for a constant column."""
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _upper_pairs(features: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(features) for b in features[i:]]


def _mirror(pairs: DataFrame, value: str) -> DataFrame:
    """Ordered pairs from the upper triangle."""
    flipped = pairs.where(F.col("feature_a") != F.col("feature_b")).select(
        F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), value
    )
    return pairs.select("feature_a", "feature_b", value).unionByName(flipped)


def pearson_matrix(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    stats = _pair_stats(df, _upper_pairs(features)).withColumn("r", _guarded_r())
    return _mirror(stats, "r")


# A value is hot if it holds at least this share of its column; at most 1 / HOT_VALUE values of a column can.
HOT_VALUE = 0.001


def with_average_ranks(long: DataFrame, column: str, value: str, name: str) -> DataFrame:
    """Add the average rank (1 = smallest, ties share the mean rank) of ``value`` among the rows of its ``column``.

    Ranks are found per distinct value. Hot values take theirs from a bounded
    broadcast, so that no task of the join for the others receives a hot key.
    """
    counts = running_counts(long, [column], value)
    ranks = counts.select(
        column, F.col("_v").alias(value), (F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias(name), (F.col("_c") >= F.lit(HOT_VALUE) * F.col("_n")).alias("_hot")
    )
    hot = F.broadcast(ranks.where("_hot").drop("_hot"))
    cold = ranks.where("not _hot").drop("_hot")
    rest = long.join(hot.drop(name), [column, value], "left_anti")
    return long.join(hot, [column, value]).unionByName(rest.join(cold, [column, value]))


def _rank_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]], key: str) -> DataFrame:
    """Pearson r of average ranks per pair, each pair ranked over its own complete rows.

    The ranks of a column over a pair's complete rows depend only on which
    columns with missing values restrict those rows, so each distinct
    (column, restriction) is ranked once. Ranks are pivoted to one row per
    entity and the pairs are aggregated from there, without re-ranking per pair.
    """
    cols = sorted({c for p in pairs for c in p})
    null_row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols], F.count(F.lit(1)).alias("_rows")).first()
    nullable = sorted(c for c in cols if null_row[c] > 0)
    # Columns with exactly the same missing rows restrict a pair the same way:
    # equal null counts and a full overlap prove the sets equal.
    overlap = {}
    if len(nullable) > 1:
        both = [(a, b) for i, a in enumerate(nullable) for b in nullable[i + 1 :]]
        row = df.agg(*[F.count_if(F.col(a).isNull() & F.col(b).isNull()).alias(f"{a}|{b}") for a, b in both]).first()
        overlap = {(a, b): row[f"{a}|{b}"] for a, b in both}
    group = {}
    for c in nullable:
        group[c] = next(
            (group[o] for o in nullable if o in group and null_row[o] == null_row[c] == overlap.get((o, c), -1)), c
        )
    rank_keys: dict[tuple[str, tuple[str, ...]], int] = {}
    pair_keys = []
    for a, b in pairs:
        cond = tuple(sorted({group[x] for x in (a, b) if x in group}))
        ka = rank_keys.setdefault((a, cond), len(rank_keys))
        kb = rank_keys.setdefault((b, cond), len(rank_keys))
        pair_keys.append((ka, kb))
    entries = []
    for (c, cond), k in rank_keys.items():
        present = F.col(c).isNotNull()
        for other in cond:
            present = present & F.col(other).isNotNull()
        entries.append(F.struct(F.lit(k).alias("rk"), F.when(present, F.col(c).cast("double")).alias("v")))
    long = df.select(key, F.explode(F.array(*entries)).alias("e")).select(key, "e.*").where(F.col("v").isNotNull())
    ranked = with_average_ranks(long, "rk", "v", "r")
    # Ranks travel to their entity once, as narrow rows, and are put side by side there.
    wide = ranked.select(key, "rk", "r").repartition(key).groupBy(key).agg(*[F.first(F.when(F.col("rk") == k, F.col("r")), ignorenulls=True).alias(str(k)) for k in range(len(rank_keys))])
    stats = _pair_stats(wide, [(str(ka), str(kb)) for ka, kb in pair_keys], pairs, centre=(null_row["_rows"] + 1) / 2)
    return stats.withColumn("rho", _guarded_r())


def spearman_matrix(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, key: str = "customer_id") -> DataFrame:
    return _mirror(_rank_correlation(df, _upper_pairs(features), key), "rho")


def _strength(rho: F.Column) -> F.Column:
    a = F.abs(rho)
    expr = None
    for bound, label in STRENGTH:
        expr = F.when(a > bound, F.lit(label)) if expr is None else expr.when(a > bound, F.lit(label))
    return expr.otherwise(F.lit(WEAK))


def spearman_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]] = SPEARMAN_PAIRS, key: str = "customer_id"
) -> DataFrame:
    """rho, two-sided p-value and strength for each named pair; pairs naming a missing column are skipped."""
    pairs = [(a, b) for a, b in pairs if a in df.columns and b in df.columns]
    out = _rank_correlation(df, pairs, key)
    out = out.select(
        F.col("feature_a").alias("feature_1"),
        F.col("feature_b").alias("feature_2"),
        round_half_even(F.col("rho"), 4).alias("rho"),
        round_half_even(corr_p(F.col("rho"), F.col("n")), 6).alias("p_value"),
        _strength(F.col("rho")).alias("strength"),
        F.col("rho").alias("_raw"),
    )
    return _rank(out, [F.desc_nulls_last(F.abs("_raw")), F.asc("feature_1"), F.asc("feature_2")]).select(
        "rank", "feature_1", "feature_2", "rho", "p_value", "strength"
    )


def loglog_regression(sample: DataFrame, pairs: Sequence[tuple[str, str]] = LOGLOG_PAIRS) -> DataFrame:
    """Least squares of ln(1 + y) on ln(1 + x) per pair (nulls taken as 0), in one aggregate."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        u = ln1p(F.coalesce(F.col(x).cast("double"), F.lit(0.0)))
        v = ln1p(F.coalesce(F.col(y).cast("double"), F.lit(0.0)))
        aggs += [
            F.count(F.lit(1)).alias(f"n{i}"),
            F.regr_slope(v, u).alias(f"b{i}"),
            F.regr_intercept(v, u).alias(f"a{i}"),
            F.covar_samp(u, v).alias(f"c{i}"),
            F.stddev_samp(u).alias(f"sx{i}"),
            F.stddev_samp(v).alias(f"sy{i}"),
        ]
    one = sample.agg(*aggs)
    entries = [
        F.struct(
            F.lit(x).alias("x_feature"),
            F.lit(y).alias("y_feature"),
            F.col(f"n{i}").alias("n"),
            F.col(f"b{i}").alias("slope"),
            F.col(f"a{i}").alias("intercept"),
            F.col(f"c{i}").alias("cov"),
            F.col(f"sx{i}").alias("sx"),
            F.col(f"sy{i}").alias("sy"),
        )
        for i, (x, y) in enumerate(pairs)
    ]
    rows = one.select(F.explode(F.array(*entries)).alias("e")).select("e.*").withColumn("r", _guarded_r())
    return rows.select(
        "x_feature",
        "y_feature",
        F.col("n").cast("bigint"),
        "slope",
        "intercept",
        "r",
        corr_p(F.col("r"), F.col("n")).alias("p_value"),
    )


def loglog_fit_lines(sample: DataFrame, pairs: Sequence[tuple[str, str]] = LOGLOG_PAIRS, points: int = 100) -> DataFrame:
    """Each fitted line of ``loglog_regression`` as evenly spaced points over the range of ln(1 + x).

    A pair whose x is constant has no line and no rows.
    """
    names = sorted({x for x, _ in pairs})
    logs = {x: ln1p(F.coalesce(F.col(x).cast("double"), F.lit(0.0))) for x in names}
    ends = sample.agg(*(F.struct(F.min(u).alias("lo"), F.max(u).alias("hi")).alias(x) for x, u in logs.items()))
    ranges = ends.select(F.explode(F.array(*(F.struct(F.lit(x).alias("x_feature"), F.col(x).alias("ends")) for x in names))).alias("e"))
    fits = loglog_regression(sample, pairs).select("x_feature", "y_feature", "slope", "intercept")
    lines = fits.join(ranges.select("e.x_feature", "e.ends.lo", "e.ends.hi"), "x_feature").where("lo < hi")
    drawn = lines.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    drawn = drawn.withColumn("u", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    return drawn.select("x_feature", "y_feature", "point", "u", (F.col("intercept") + F.col("slope") * F.col("u")).alias("v"))


def gram_sums(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: n, the column sums and every sum of products over complete rows."""
    complete = df.dropna(subset=list(features))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(f).cast("double")).alias(f"s_{i}") for i, f in enumerate(features)]
    for i, a in enumerate(features):
        for j in range(i, len(features)):
            aggs.append(F.sum(F.col(a).cast("double") * F.col(features[j]).cast("double")).alias(f"g_{i}_{j}"))
    return complete.agg(*aggs)


def vif_from_gram(gram: np.ndarray, sums: np.ndarray, n: int, centered: bool = False) -> np.ndarray:
    """VIF_i = G_ii * (G^-1)_ii, via the Schur complement so a singular block gives infinity."""
    g = gram.copy()
    if centered and n > 0:
        mean = sums / n
        g = g - n * np.outer(mean, mean)
    k = g.shape[0]
    size = np.sqrt(np.maximum(np.diag(g), 0))
    g = g / np.outer(np.where(size > 0, size, 1), np.where(size > 0, size, 1))  # no column counts for less because of its unit
    out = np.empty(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        gii = g[i, i]
        if gii <= 0:
            out[i] = math.inf
            continue
        if not others:
            out[i] = 1.0
            continue
        block = g[np.ix_(others, others)]
        col = g[others, i]
        coef, *_ = np.linalg.lstsq(block, col, rcond=None)
        resid = gii - float(col @ coef)
        out[i] = math.inf if resid <= 1e-12 * gii else gii / resid
    return out


def vif_report(
    customers: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, centered: bool = False
) -> DataFrame:
    """Variance inflation of each feature on complete rows, ranked, with a keep-or-remove status.

    Spark reduces the rows to the k x k Gram matrix in one pass; only that
    matrix (feature-sized, not data-sized) is inverted on the driver.
    """
    features = list(features)
    row = gram_sums(customers, features).first()
    k = len(features)
    gram = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"g_{i}_{j}"] or 0.0
            gram[i, j] = gram[j, i] = v
    sums = np.array([row[f"s_{i}"] or 0.0 for i in range(k)])
    vif = vif_from_gram(gram, sums, int(row["n"]), centered)
    spark = customers.sparkSession
    table = spark.createDataFrame([(f, float(v)) for f, v in zip(features, vif)], "feature string, vif double")
    status = None
    for bound, label in VIF_STATUS:
        cond = F.col("vif") > bound
        status = F.when(cond, F.lit(label)) if status is None else status.when(cond, F.lit(label))
    table = table.withColumn("status", status.otherwise(F.lit(VIF_OK)))
    return _rank(table, [F.desc_nulls_last("vif"), F.asc("feature")]).select("rank", "feature", "vif", "status")


def approx_feature_quantiles(
    customers: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    rel_error: float = 0.01,
) -> DataFrame:
    """Sketch-based quantiles: each value is an actual value within ``rel_error * n`` ranks."""
    q = approx_quantiles(melt(customers, features), ["feature"], "value", probs, rel_error)
    entries = [F.struct(F.lit(float(p)).alias("p"), F.col("qs")[i].alias("value")) for i, p in enumerate(probs)]
    return q.where(F.col("n") > 0).select("feature", F.explode(F.array(*entries)).alias("e")).select(
        "feature", "e.p", "e.value"
    )
