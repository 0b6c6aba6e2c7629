"""Customer segmentation: standardisation, k-means, personas, PCA and segment reports.

The heavy work is distributed: every step of k-means is one pass over the customers,
in which a task reduces its rows to one sum per cluster. Only models - k centres, an
11 x 11 covariance matrix, per-cluster means - and a sample of bounded size exist on
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.customers import CLUSTER_FEATURES
from farebox.operators.ordering import seeded_sample
from farebox.operators.partitioning import right_size

# Persona names, in the order they are handed out, with the mean that picks each.
PERSONA_RULE = [
    ("gmv_total_log", "Heavy User Volátil"),
    ("tickets_mean", "Famílias / Grupo"),
    ("destinations_log", "Recorrente Explorer"),
    ("holiday_share", "One-shot de Feriado"),
]
LAST_PERSONA = "One-shot Regular"
PERSONA_MEASURES = ["gmv_total_log", "tickets_mean", "destinations_log", "holiday_share"]
INDEX_MEASURES = ["gmv_total", "purchases", "tickets_mean", "loyalty_score", "holiday_share", "round_trip_share"]
DEFAULT_K = 5
CURVE_KS = list(range(3, 11))
PROFILE_KS = [4, 5, 6]
SEED = 42
# A customer may be this much nearer to another cluster's mean, relative to its own distance.
TOLERANCE = 1e-10
# Customers on which k-means looks for its first centres, with so many starts and steps.
SAMPLE, STARTS, SAMPLE_STEPS = 10_000, 4, 50


def standardize(features: DataFrame, columns: Sequence[str] = CLUSTER_FEATURES, key: str = "customer_id") -> DataFrame:
    """Z-scores with the population deviation (0 where a feature is constant), as array ``scaled``."""
    stats = features.agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(columns)],
    )
    joined = features.crossJoin(F.broadcast(stats))
    z = [
        F.when(F.col(f"_s{i}") > 0, (F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}")).otherwise(F.lit(0.0))
        for i, c in enumerate(columns)
    ]
    return joined.select(key, F.array(*z).alias("scaled"))


def scaler_parameters(features: DataFrame, columns: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """The fitted scaler as a table: feature, mean, population deviation."""
    stats = features.agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(columns)],
    )
    entries = [
        F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("std"))
        for i, c in enumerate(columns)
    ]
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row to each centre, one column of many rows at a time."""
    columns = np.ascontiguousarray(x.T)
    found = np.zeros((len(centres), len(x)))
    for total, centre in zip(found, centres):
        for column, place in zip(columns, centre):
            total += (column - place) ** 2
    return found.T


def _vectors(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


_SUMS = "fit int, cluster int, n long, restless long, inertia double, sums array<double>, distance double, vector array<double>"


def _summed(fits: list[tuple[np.ndarray, np.ndarray | None]]):
    """What a task's customers add to every fit: sizes and sums of clusters, and the customer farthest from its centre."""
    dims = fits[0][0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = [np.zeros(len(c), np.int64) for c, _ in fits]
        sums = [np.zeros(c.shape) for c, _ in fits]
        restless, inertia = [0] * len(fits), [0.0] * len(fits)
        far: list[tuple[float, list[float]]] = [(-1.0, [0.0] * dims)] * len(fits)
        for batch in batches:
            x = _vectors(batch.column("scaled"), dims)
            if not len(x):
                continue
            for f, (centres, before) in enumerate(fits):
                d = _distances(x, centres)
                cluster, nearest = d.argmin(1), d.min(1)
                n[f] += np.bincount(cluster, minlength=len(centres))
                for i in range(dims):
                    sums[f][:, i] += np.bincount(cluster, x[:, i], len(centres))
                if before is not None:
                    own = d[np.arange(len(x)), _distances(x, before).argmin(1)]
                    restless[f] += int((own > nearest * (1 + TOLERANCE) + TOLERANCE**2).sum())
                    inertia[f] += float(own.sum())
                far[f] = max(far[f], (float(nearest.max()), x[nearest.argmax()].tolist()))
        rows = [
            (f, k, int(n[f][k]), restless[f] if k == 0 else 0, inertia[f] if k == 0 else 0.0, sums[f][k].tolist(), *far[f])
            for f, (centres, _) in enumerate(fits)
            for k in range(len(centres))
        ]
        numbers = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.float64(), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), numbers)], [c.split()[0] for c in _SUMS.split(", ")])

    return run


def _assigned(centres: np.ndarray, key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = _distances(_vectors(batch.column("scaled"), centres.shape[1]), centres).argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(cluster, pa.int32())], [key, "cluster"])

    return run


def _first_centres(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several k-means++ starts on a sample, each improved there; fewer than ``k`` if there are fewer different rows."""
    k = min(k, len(np.unique(x, axis=0)))
    rng, best = np.random.default_rng(seed), (np.inf, x[:k])
    for _ in range(STARTS):
        centres = x[[rng.integers(len(x))]]
        while len(centres) < k:
            d = _distances(x, centres).min(1)
            centres = np.vstack([centres, x[rng.choice(len(x), p=d / d.sum())]])
        for _ in range(SAMPLE_STEPS):
            cluster = _distances(x, centres).argmin(1)
            sizes = np.bincount(cluster, minlength=k)
            means = centres.copy()
            for j in np.flatnonzero(sizes):
                means[j] = x[cluster == j].mean(0)
            if np.allclose(means, centres, rtol=0, atol=1e-6):
                break
            centres = means
        best = min(best, (_distances(x, centres).min(1).sum(), centres), key=lambda found: found[0])
    return best[1]


@dataclass
class Segmentation:
    """A k-means fit at a fixed point: assignments plus the mean of each cluster."""

    k: int
    centres: np.ndarray
    sizes: np.ndarray
    inertia: float  # squared distances of all customers to their cluster's mean
    assignments: DataFrame  # key, cluster
    nearest: np.ndarray  # a customer's cluster is that of the nearest of these points


def fit_kmeans_curve(scaled: DataFrame, ks: Sequence[int], seed: int = SEED, key: str = "customer_id") -> dict[int, Segmentation]:
    """K-means for several numbers of clusters at once: every pass over the customers serves all of them.

    The starts come from a sample of ``SAMPLE`` customers; all passes after that read
    every customer. A fit ends when no customer is nearer to another cluster's mean than
    to its own, up to ``TOLERANCE``. Each pass before that brings customers nearer to
    their means, so the passes come to an end. With fewer different customers than
    clusters, there are as many clusters as those.
    """
    sample = scaled.join(F.broadcast(seeded_sample(scaled, SAMPLE, seed, key)), key).orderBy("sample_rank").select("scaled").collect()
    if not sample:
        raise ValueError("no customers to segment")
    x = np.array([r["scaled"] for r in sample])
    current = {k: _first_centres(x, k, seed) for k in ks}
    before: dict[int, np.ndarray | None] = dict.fromkeys(ks)
    sizes: dict[int, np.ndarray] = {}
    done: dict[int, Segmentation] = {}
    data = right_size(scaled.select("scaled")).persist()
    try:
        while open_ks := [k for k in ks if k not in done]:
            tasks = data.mapInArrow(_summed([(current[k], before[k]) for k in open_ks]), _SUMS)
            totals = [F.sum(c).alias(c) for c in ("n", "restless", "inertia")] + [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(x.shape[1])]
            found = tasks.groupBy("fit", "cluster").agg(*totals, F.max(F.struct("distance", "vector")).alias("far")).orderBy("fit", "cluster").collect()
            for f, k in enumerate(open_ks):
                rows = [r for r in found if r["fit"] == f]  # one for each cluster
                n = np.array([r["n"] for r in rows])
                if before[k] is not None and not rows[0]["restless"]:
                    assignments = scaled.select(key, "scaled").mapInArrow(_assigned(before[k], key), f"{key} string, cluster int")
                    done[k] = Segmentation(len(current[k]), current[k], sizes[k], rows[0]["inertia"], assignments, before[k])
                    continue
                means = np.array([[r[f"s{i}"] for i in range(x.shape[1])] for r in rows]) / np.maximum(n, 1)[:, None]
                empty = np.flatnonzero(n == 0)
                if len(empty):  # an empty cluster starts anew at the customer farthest from its centre, if there is one
                    means[empty] = current[k][empty]
                    if rows[0]["far"]["distance"] > 0:
                        means[empty[0]] = rows[0]["far"]["vector"]
                    else:
                        means = means[n > 0]
                    before[k], current[k] = None, means
                else:
                    before[k], current[k], sizes[k] = current[k], means, n
    finally:
        data.unpersist()
    return done


def fit_kmeans(scaled: DataFrame, k: int = DEFAULT_K, seed: int = SEED, key: str = "customer_id") -> Segmentation:
    """K-means for one number of clusters; see ``fit_kmeans_curve``."""
    return fit_kmeans_curve(scaled, [k], seed, key)[k]


def inertia(scaled: DataFrame, seg: Segmentation) -> DataFrame:
    """Within-cluster sum of squared distances to the cluster means, as the fit's last pass found it."""
    return scaled.sparkSession.createDataFrame([(seg.k, seg.inertia)], "k int, inertia double")


def _spreads(models: list[tuple[np.ndarray, ...]]):
    """What a task's customers add to the squared distances within each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = [np.zeros(len(centres)) for _, centres, _ in models]
        for batch in batches:
            x = _vectors(batch.column("scaled"), models[0][1].shape[1])
            for total, (nearest, centres, _) in zip(within, models):
                cluster = _distances(x, nearest).argmin(1)
                total += np.bincount(cluster, ((x - centres[cluster]) ** 2).sum(1), len(total))
        rows = [(f, j, float(v)) for f, total in enumerate(within) for j, v in enumerate(total)]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), [pa.int32(), pa.int32(), pa.float64()])], ["fit", "cluster", "within"])

    return run


def _silhouette_sums(models: list[tuple[np.ndarray, ...]], within: list[np.ndarray]):
    """The sum of a task's silhouettes for each fit, and the number of its customers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(len(models)), 0
        for batch in batches:
            x = _vectors(batch.column("scaled"), models[0][1].shape[1])
            n += len(x)
            for f, (nearest, centres, sizes) in enumerate(models):
                row, cluster = np.arange(len(x)), _distances(x, nearest).argmin(1)
                mean = _distances(x, centres) + within[f] / sizes  # mean squared distance to a cluster's members
                others = sizes[cluster] - 1
                own = mean[row, cluster] * sizes[cluster] / np.maximum(others, 1)
                mean[row, cluster] = np.inf
                next_ = mean.min(1)
                most = np.maximum(own, next_)
                sums[f] += np.where((others > 0) & (most > 0), (next_ - own) / np.where(most > 0, most, 1), 0.0).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(models)), pa.int32()), pa.array(sums), pa.array([n] * len(models), pa.int64())], ["fit", "total", "n"])

    return run


def silhouettes(scaled: DataFrame, fits: Sequence[Segmentation]) -> DataFrame:
    """Mean silhouette of each fit by squared Euclidean distances, as Spark's evaluator defines it.

    A customer's mean squared distance to a cluster follows from the cluster's mean and
    the spread around it, so two passes over the customers serve all fits, without a join.
    """
    if any(len(seg.centres) < 2 for seg in fits):
        raise ValueError("a silhouette needs at least two clusters")
    vectors, models = scaled.select("scaled"), [(seg.nearest, seg.centres, seg.sizes) for seg in fits]
    found = vectors.mapInArrow(_spreads(models), "fit int, cluster int, within double").groupBy("fit", "cluster").agg(F.sum("within").alias("within")).collect()
    within = [np.zeros(len(seg.centres)) for seg in fits]
    for r in found:  # one row for each cluster
        within[r["fit"]][r["cluster"]] = r["within"]
    sums = vectors.mapInArrow(_silhouette_sums(models, within), "fit int, total double, n long")
    rows = sums.groupBy("fit").agg((F.sum("total") / F.sum("n")).alias("silhouette")).orderBy("fit").collect()
    return scaled.sparkSession.createDataFrame([(fits[r["fit"]].k, r["silhouette"]) for r in rows], "k int, silhouette double")


def segment_profiles(features: DataFrame, seg: Segmentation, key: str = "customer_id") -> DataFrame:
    joined = features.join(seg.assignments, key)
    per = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"mean_{c}") for c in CLUSTER_FEATURES]
    )
    return per.select(
        F.lit(seg.k).cast("int").alias("k"),
        F.col("cluster").cast("int"),
        F.col("customers").cast("bigint"),
        *[f"mean_{c}" for c in CLUSTER_FEATURES],
    )


def persona_names(means: dict[int, dict[str, float]]) -> dict[int, str]:
    """Hand the persona names out in turn by the largest mean among unnamed clusters (ties: smaller number)."""
    names: dict[int, str] = {}
    for measure, name in PERSONA_RULE:
        free = [c for c in sorted(means) if c not in names]
        if not free:
            break
        best = max(free, key=lambda c: (_num(means[c][measure]), -c))
        names[best] = name
    for c in sorted(means):
        names.setdefault(c, LAST_PERSONA)
    return names


def _num(v) -> float:
    return float("-inf") if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)


def segment_personas(features: DataFrame, seg: Segmentation, names: dict[int, str] | None = None, key: str = "customer_id"):
    """Per cluster: size, the four persona means and the persona name."""
    joined = features.join(seg.assignments, key)
    means = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"mean_{c}") for c in PERSONA_MEASURES]
    )
    if names is None:
        rows = means.collect()  # one row per cluster
        names = persona_names({r["cluster"]: {m: r[f"mean_{m}"] for m in PERSONA_MEASURES} for r in rows})
    table = features.sparkSession.createDataFrame(list(names.items()), "cluster int, cluster_name string")
    return means.join(F.broadcast(table), "cluster").select(
        F.col("cluster").cast("int"),
        "cluster_name",
        F.col("customers").cast("bigint"),
        *[f"mean_{m}" for m in PERSONA_MEASURES],
    )


def pca_projection(scaled: DataFrame, components: int = 2, key: str = "customer_id") -> DataFrame:
    """Project onto the top principal components of the covariance (divisor n - 1).

    Spark reduces the rows to means and the d x d covariance in one aggregate;
    the eigen-decomposition of that small matrix gives the components, each
    signed so that its largest entry is positive.
    """
    dims = len(scaled.select("scaled").first()["scaled"])
    s = F.col("scaled")
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(s[i]).alias(f"m{i}") for i in range(dims)]
    aggs += [F.covar_samp(s[i], s[j]).alias(f"c{i}_{j}") for i in range(dims) for j in range(i, dims)]
    row = scaled.agg(*aggs).first()
    cov = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    means = np.array([row[f"m{i}"] or 0.0 for i in range(dims)])
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    trace = float(np.trace(cov))
    cols = []
    for p in range(components):
        v = vecs[:, p]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        expr = None
        for i in range(dims):
            term = (s[i] - F.lit(float(means[i]))) * F.lit(float(v[i]))
            expr = term if expr is None else expr + term
        cols.append(expr.alias(f"pc{p + 1}"))
    explained = [F.lit(float(vals[p] / trace) if trace > 0 else None).cast("double").alias(f"explained_{p + 1}") for p in range(components)]
    return scaled.select(key, *cols, *explained)


def segment_index(segmented: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    joined = segmented.select(key, "cluster").join(customers, key)
    overall = joined.agg(*[F.avg(m).alias(f"_o_{m}") for m in INDEX_MEASURES])
    per = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(m).alias(f"_c_{m}") for m in INDEX_MEASURES])
    out = per.crossJoin(F.broadcast(overall))
    return out.select(
        F.col("cluster").cast("int"),
        F.col("customers").cast("bigint"),
        *[F.try_divide(F.col(f"_c_{m}"), F.col(f"_o_{m}")).alias(f"idx_{m}") for m in INDEX_MEASURES],
    )


def segment_stability(segmented: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    joined = segmented.select(key, "cluster").join(customers.select(key, "modal_regime"), key)
    counts = joined.groupBy("modal_regime", "cluster").agg(F.count(F.lit(1)).alias("customers"))
    # The window runs over the (regime, cluster) table, at most 3 x k rows.
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy("modal_regime"))
    return counts.select(
        "modal_regime", F.col("cluster").cast("int"), F.col("customers").cast("bigint"), share.alias("share")
    )
