"""K-means reaches a fixed point, recovers planted clusters; PCA agrees with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from farebox.operators import segmentation
from farebox.operators.customers import CLUSTER_FEATURES


def planted(spark, seed=0, per=60, dims=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [8, 8, 0], [0, 8, 8]], dtype=float)[:, :dims]
    rows = []
    for c, centre in enumerate(centres):
        for i in range(per):
            rows.append((f"k{c}_{i}", [float(x) for x in centre + rng.normal(0, 0.5, dims)], c))
    return spark.createDataFrame(rows, "customer_id string, scaled array<double>, truth int")


def check_fixed_point(scaled, seg):
    pdf = scaled.join(seg.assignments, "customer_id").toPandas()
    x = np.stack(pdf["scaled"].to_numpy())
    labels = pdf["cluster"].to_numpy()
    means = np.stack([x[labels == j].mean(axis=0) for j in range(seg.k)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-12).all()
    assert len(set(labels)) == seg.k


def test_planted_clusters_are_recovered(spark):
    data = planted(spark)
    seg = segmentation.fit_kmeans(data, k=3)
    check_fixed_point(data, seg)
    pairs = data.join(seg.assignments, "customer_id").groupBy("truth").agg(F.countDistinct("cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in pairs)


def test_real_customers_reach_a_fixed_point(spark, data_root):
    from farebox.plans import jobs

    segs = jobs.Segments(spark, f"{data_root}/sf0.001")
    scaled = segs.scaled()
    seg = segs.fit(5)
    check_fixed_point(scaled, seg)
    arr = np.stack(scaled.toPandas()["scaled"].to_numpy())
    assert np.allclose(arr.mean(axis=0), 0, atol=1e-9)
    sd = arr.std(axis=0)
    assert np.all((np.abs(sd - 1) < 1e-9) | (sd == 0))
    personas = segmentation.segment_personas(segs.features(), seg).collect()
    names = {r["cluster_name"] for r in personas}
    assert names == {n for _, n in segmentation.PERSONA_RULE} | {segmentation.LAST_PERSONA}
    top = max(personas, key=lambda r: (r["mean_gmv_total_log"], -r["cluster"]))
    assert top["cluster_name"] == "Heavy User Volátil"
    inertia = segmentation.inertia(scaled, seg).first()["inertia"]
    total = float(((arr - arr.mean(axis=0)) ** 2).sum())
    assert 0 <= inertia < total


def test_one_curve_serves_all_numbers_of_clusters(spark):
    data = planted(spark, seed=1)
    fits = segmentation.fit_kmeans_curve(data, [1, 2, 3, 6])
    for k, seg in fits.items():
        assert seg.k == k == len(seg.sizes) and seg.sizes.sum() == 180
        check_fixed_point(data, seg)
    falling = [seg.inertia for seg in fits.values()]
    assert falling == sorted(falling, reverse=True)


def test_silhouettes_of_all_fits_equal_those_of_the_evaluator(spark):
    data = planted(spark, seed=2)
    lone = spark.createDataFrame([("far", [90.0, 90.0, 90.0], 9)], data.schema)  # made up: a customer alone in its cluster
    data = data.unionByName(lone).withColumn("vector", array_to_vector("scaled"))
    fits = segmentation.fit_kmeans_curve(data, [2, 4, 7])
    found = {r["k"]: r["silhouette"] for r in segmentation.silhouettes(data, list(fits.values())).collect()}
    evaluator = ClusteringEvaluator(featuresCol="vector", predictionCol="cluster")
    assert found == pytest.approx({k: evaluator.evaluate(data.join(seg.assignments, "customer_id")) for k, seg in fits.items()})


def test_fewer_different_customers_than_clusters(spark):
    # Rows made up for the test: two places, each held by several customers.
    data = spark.createDataFrame([(f"k{i}", [float(i % 2), 0.0]) for i in range(9)], "customer_id string, scaled array<double>")
    seg = segmentation.fit_kmeans(data, k=5)
    check_fixed_point(data, seg)
    assert seg.k == 2 and seg.inertia == 0
    with pytest.raises(ValueError):
        segmentation.fit_kmeans(data.where("false"))


def test_registered_segment_reports_keep_their_laws(spark, data_root):
    from farebox.plans import catalog

    folder = f"{data_root}/sf0.001"
    customers = catalog.kmeans_segments(spark, folder).count()
    elbow = [(r["k"], r["inertia"]) for r in catalog.elbow_curve(spark, folder).orderBy("k").collect()]
    assert [k for k, _ in elbow] == segmentation.CURVE_KS and all(v >= 0 for _, v in elbow)
    silhouettes = catalog.squared_silhouette_curve(spark, folder).collect()
    assert [r["k"] for r in silhouettes] == segmentation.CURVE_KS and all(-1 <= r["silhouette"] <= 1 for r in silhouettes)
    profiles = catalog.segment_profiles(spark, folder).groupBy("k").agg(F.sum("customers").alias("n"), F.count("*").alias("clusters")).collect()
    assert {(r["k"], r["clusters"], r["n"]) for r in profiles} == {(k, k, customers) for k in segmentation.PROFILE_KS}
    index = catalog.segment_index(spark, folder).collect()
    assert sum(r["customers"] for r in index) == customers
    assert sum(r["customers"] * r["idx_gmv_total"] for r in index) == pytest.approx(customers)
    shares = catalog.segment_stability(spark, folder).groupBy("modal_regime").agg(F.sum("share").alias("s"), F.sum("customers").alias("n")).collect()
    assert all(r["s"] == pytest.approx(1) for r in shares) and sum(r["n"] for r in shares) == customers


def test_pca_matches_numpy(spark):
    data = planted(spark, dims=3)
    out = segmentation.pca_projection(data).toPandas().set_index("customer_id")
    x = np.stack(data.toPandas().set_index("customer_id").loc[out.index, "scaled"].to_numpy())
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    v1 = vecs[:, order[0]]
    v1 = v1 if v1[np.argmax(np.abs(v1))] > 0 else -v1
    assert np.allclose(out["pc1"].to_numpy(), (x - x.mean(axis=0)) @ v1)
    assert out["explained_1"].iloc[0] == pytest.approx(vals[order[0]] / vals.sum())


def test_persona_rule_hands_names_out_in_turn():
    means = {
        0: {"gmv_total_log": 9, "tickets_mean": 1, "destinations_log": 1, "holiday_share": 0.1},
        1: {"gmv_total_log": 2, "tickets_mean": 5, "destinations_log": 1, "holiday_share": 0.1},
        2: {"gmv_total_log": 2, "tickets_mean": 5, "destinations_log": 3, "holiday_share": 0.1},
        3: {"gmv_total_log": 1, "tickets_mean": 1, "destinations_log": 1, "holiday_share": 0.9},
        4: {"gmv_total_log": 1, "tickets_mean": 1, "destinations_log": 1, "holiday_share": 0.2},
    }
    names = segmentation.persona_names(means)
    assert names == {
        0: "Heavy User Volátil",
        1: "Famílias / Grupo",
        2: "Recorrente Explorer",
        3: "One-shot de Feriado",
        4: "One-shot Regular",
    }
    assert len(CLUSTER_FEATURES) == 11
