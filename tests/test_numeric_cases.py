"""Small numeric cases with known answers for the statistics and ranking metrics."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import round_half_even
from farebox.operators import quantiles, stats


def one_column(spark, values, name="x"):
    return spark.createDataFrame([(f"c{i}", None if v is None else float(v)) for i, v in enumerate(values)], f"customer_id string, {name} double")


def test_quartiles_fences_and_outliers(spark):
    df = one_column(spark, [1, 2, 3, 10])
    q = quantiles.exact_quantiles(df.withColumn("g", F.lit(0)), ["g"], "x", [0.25, 0.75]).first()
    assert (q["q0"], q["q1"]) == (1.75, 4.75)
    r = stats.iqr_outlier_report(df, ["x"]).first()
    assert (r["lower"], r["upper"], r["n_outliers"], r["pct"]) == (-2.75, 9.25, 1, 25.0)
    d = stats.describe_numeric(df, ["x"]).first()
    assert (d["p25"], d["p50"], d["p75"], d["n"]) == (1.75, 2.5, 4.75, 4)


def test_exact_quantiles_match_numpy_on_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    values = list(rng.integers(0, 20, 301).astype(float)) + [None, None]
    df = one_column(spark, values).withColumn("g", F.lit(0))
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    row = quantiles.exact_quantiles(df, ["g"], "x", probs).first()
    clean = np.array([v for v in values if v is not None])
    for i, p in enumerate(probs):
        assert row[f"q{i}"] == pytest.approx(np.quantile(clean, p))


def test_adjusted_skewness(spark):
    row = stats.skewness_ranking(one_column(spark, [1, 2, 3, 10]), ["x"]).first()
    assert row["skew"] == pytest.approx(1.763633, abs=1e-6)
    const = stats.skewness_ranking(one_column(spark, [4, 4, 4]), ["x"]).first()
    assert const["skew"] == 0.0
    short = stats.skewness_ranking(one_column(spark, [1, 2]), ["x"]).first()
    assert short["skew"] is None


def test_pearson_with_constant_column_is_null(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0)], "customer_id string, x double, y double")
    r = {(x["feature_a"], x["feature_b"]): x["r"] for x in stats.pearson_matrix(df, ["x", "y"]).collect()}
    assert r[("x", "y")] is None and r[("y", "x")] is None and r[("x", "x")] == pytest.approx(1.0)


def pair_frame(spark):
    x, y = [1, 2, 3, 4, 5], [2, 1, 4, 3, 5]
    return spark.createDataFrame([(f"c{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "customer_id string, x double, y double")


def test_spearman_rho_and_p_value(spark):
    row = stats.spearman_pairs(pair_frame(spark), [("x", "y")]).first()
    assert row["rho"] == 0.8 and row["p_value"] == pytest.approx(0.104088, abs=1e-6) and row["strength"] == "Forte"
    m = {(r["feature_a"], r["feature_b"]): r["rho"] for r in stats.spearman_matrix(pair_frame(spark), ["x", "y"]).collect()}
    assert m[("x", "y")] == pytest.approx(0.8) and m[("y", "x")] == pytest.approx(0.8)


def test_spearman_is_unchanged_by_increasing_transforms_and_uses_average_ranks(spark):
    rows = [("a", 1.0, 10.0), ("b", 1.0, 20.0), ("c", 2.0, 20.0), ("d", 3.0, 40.0), ("e", None, 1.0)]
    df = spark.createDataFrame(rows, "customer_id string, x double, y double")
    logged = df.withColumn("x", F.exp("x"))
    a = stats.spearman_pairs(df, [("x", "y")]).first()["rho"]
    b = stats.spearman_pairs(logged, [("x", "y")]).first()["rho"]
    xr, yr = np.array([1.5, 1.5, 3, 4]), np.array([1, 2.5, 2.5, 4])
    assert a == b == pytest.approx(round(float(np.corrcoef(xr, yr)[0, 1]), 4))


def test_vif_uncentred_and_centred(spark):
    df = pair_frame(spark)
    un = {r["feature"]: r["vif"] for r in stats.vif_report(df, ["x", "y"]).collect()}
    ce = {r["feature"]: r["vif"] for r in stats.vif_report(df, ["x", "y"], centered=True).collect()}
    assert un["x"] == pytest.approx(14.004630, abs=1e-6) and ce["x"] == pytest.approx(2.777778, abs=1e-6)
    status = {r["feature"]: r["status"] for r in stats.vif_report(df, ["x", "y"]).collect()}
    assert status["x"] == " Remover"


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(1 / 32, 1.015, 2.675)], "a double, b double, c double")
    r = df.select(round_half_even("a", 4).alias("a"), round_half_even("b", 2).alias("b"), round_half_even("c", 2).alias("c")).first()
    assert (r["a"], r["b"], r["c"]) == (0.0312, 1.01, float(np.round(2.675, 2)))


def scored(spark, labels, scores):
    return spark.createDataFrame([(f"c{i}", int(l), float(s)) for i, (l, s) in enumerate(zip(labels, scores))], "customer_id string, label bigint, score double")


def test_histogram_bins_hold_every_value(spark):
    df = one_column(spark, [0, 0, 1, 2, 3, 50, 100, 1000, 5000, 90000])
    h = stats.feature_histograms(df, ["x"])
    per = {r["form"]: r for r in h.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("bins")).collect()}
    assert per["raw"]["n"] == 10 and per["raw"]["bins"] == 50 and per["log"]["n"] == 10
    last = h.where((F.col("form") == "raw") & (F.col("bin") == 50)).first()
    assert last["n"] == 1 and last["high"] == pytest.approx(90000.0)


def test_density_matches_numpy(spark):
    values = [0, 0, 1, 2, 3, 50, 100, 1000, 5000, 90000]
    df = one_column(spark, values)
    d = stats.feature_density(df, ["x"]).where(F.col("form") == "raw").orderBy("point").collect()
    v = np.array(values, dtype=float)
    h = v.std(ddof=1) * len(v) ** (-0.2)
    grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
    assert len(d) == 200
    assert np.allclose([r["density"] for r in d], want, rtol=1e-9)
    assert np.allclose([r["x"] for r in d], grid, rtol=1e-12)



def test_density_with_narrow_kernel_matches_every_pair(spark):
    # A tight cluster and one far value: the bandwidth is a small share of the
    # range, so each value reaches only a few grid points, and the points in the
    # gap must come out as exactly 0.
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(0.0, 1.0, 5399), [1e6]]).round(3)
    df = one_column(spark, values.tolist())
    d = stats.feature_density(df, ["x"]).where(F.col("form") == "raw").orderBy("point").collect()
    h = values.std(ddof=1) * len(values) ** (-0.2)
    grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
    got = np.array([r["density"] for r in d])
    assert len(d) == 200
    assert (want == 0).sum() > 100 and np.array_equal(got == 0, want == 0)
    assert np.allclose(got, want, rtol=1e-9, atol=0)

def test_loglog_regression_against_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 50, 200).astype(float)
    y = np.exp(0.5 * np.log1p(x)) + rng.random(200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    r = stats.loglog_regression(df, [("x", "y")]).first()
    u, v = np.log1p(x), np.log1p(y)
    slope, intercept = np.polyfit(u, v, 1)
    assert r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(intercept)
    assert r["r"] == pytest.approx(np.corrcoef(u, v)[0, 1]) and r["n"] == 200
    assert 0.0 <= r["p_value"] < 1e-10


def test_approx_quantiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(11)
    values = rng.exponential(10.0, 5000)
    df = one_column(spark, values)
    out = {r["p"]: r["value"] for r in stats.approx_feature_quantiles(df, ["x"]).collect()}
    srt = np.sort(values)
    for p, v in out.items():
        pos = np.searchsorted(srt, v, side="right")
        assert abs(pos - p * len(values)) <= 0.01 * len(values) + 1
    assert out[0.25] <= out[0.5] <= out[0.75]


def test_exact_quantiles_split_into_value_ranges_give_the_same_answer(spark):
    rng = np.random.default_rng(9)
    values = list(np.round(rng.exponential(5.0, 2000), 1))
    df = one_column(spark, values).withColumn("g", (F.col("x") > 3).cast("int"))
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    whole = {r["g"]: r for r in quantiles.exact_quantiles(df, ["g"], "x", probs, buckets=2).collect()}
    split = {r["g"]: r for r in quantiles.exact_quantiles(df, ["g"], "x", probs, buckets=16).collect()}
    pdf = np.array(values)
    for g in (0, 1):
        part = pdf[(pdf > 3).astype(int) == g]
        for i, p in enumerate(probs):
            assert whole[g][f"q{i}"] == split[g][f"q{i}"] == pytest.approx(np.quantile(part, p))


def test_ranks_travel_to_their_customer_once(spark, monkeypatch, capsys):
    rows = [(f"c{i}", float(i), float(i * 7 % 50)) for i in range(50)]  # made-up customers
    df = spark.createDataFrame(rows, "customer_id string, x double, y double")
    ranked, reduce_pairs = [], stats._pair_stats
    monkeypatch.setattr(stats, "_pair_stats", lambda wide, *args, **options: ranked.append(wide) or reduce_pairs(wide, *args, **options))
    stats.spearman_matrix(df, ["x", "y"]).collect()
    capsys.readouterr()
    ranked[0].explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(customer_id") == 1
