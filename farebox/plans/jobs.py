"""The batch jobs that build and publish each layer.

Every job writes its outputs with ``mode('overwrite')`` into the folder it is
given, so a rerun replaces them as a whole, and returns its main table read
back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import bookings, cleaning, customers, repurchase, segmentation
from farebox.plans.layers import Layers
from farebox.plans.workspace import new_folder
from farebox.sources import current_state, dictionary_json, uploads
from farebox.sources.tables import PURCHASE_COLUMNS


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else new_folder(spark, name)


def silver_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decode, clean, enrich and split purchases; publish silver (stored by split), dictionaries and the audit."""
    ly = Layers(spark, folder)
    out = _out(spark, out, "silver_build")
    dictionary_json.save(ly.dictionary(), f"{out}/dictionaries")
    cleaning.cleaning_audit(ly.flagged()).write.mode("overwrite").parquet(f"{out}/cleaning_audit")
    return ly.silver(f"{out}/silver")


def gold_customer_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the customer table, the train split with route popularity and the cluster input."""
    ly = Layers(spark, folder)
    out = _out(spark, out, "gold_build")
    ly.train(f"{out}/train")
    gold = ly.gold(f"{out}/customers")
    Segments(spark, folder).features(f"{out}/cluster_input")
    return gold


class Segments:
    """Fitted segmentations of one folder's customers, fitted once per session per k."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ly = Layers(spark, folder)

    def features(self, path: str | None = None) -> DataFrame:
        return self.ly.ws.layer("cluster_features", lambda: customers.cluster_features(self.ly.gold()), path)

    def scaled(self) -> DataFrame:
        return self.ly.ws.layer("scaled", lambda: segmentation.standardize(self.features()))

    def fits(self, ks: Sequence[int]) -> dict[int, segmentation.Segmentation]:
        """The fits for several k; those that this session has not made yet are made together."""
        ws = self.ly.ws
        missing = [k for k in ks if not ws.has_value(f"kmeans_k{k}")]
        for k, seg in (segmentation.fit_kmeans_curve(self.scaled(), missing) if missing else {}).items():
            seg.assignments = ws.layer(f"assignments_k{k}", lambda: seg.assignments)
            ws.value(f"kmeans_k{k}", lambda: seg)
        return {k: ws.value(f"kmeans_k{k}", None) for k in ks}

    def fit(self, k: int = segmentation.DEFAULT_K) -> segmentation.Segmentation:
        return self.fits([k])[k]

    def segmented(self) -> DataFrame:
        """Cluster input with the k = 5 cluster and persona name of each customer."""

        def build():
            seg = self.fit()
            feats = self.features()
            personas = segmentation.segment_personas(feats, seg).select("cluster", "cluster_name")
            return feats.join(seg.assignments, "customer_id").join(F.broadcast(personas), "cluster")

        cols = ["customer_id", *customers.CLUSTER_FEATURES, "cluster", "cluster_name"]
        return self.ly.ws.layer("segmented", build).select(*cols)


def segmentation_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Segment customers into five personas; save the segmented table, the scaler and the cluster model."""
    seg = Segments(spark, folder)
    out = _out(spark, out, "segmentation")
    segmentation.scaler_parameters(seg.features()).write.mode("overwrite").parquet(f"{out}/scaler")
    fit = seg.fit()
    centres = [(j, [float(x) for x in c]) for j, c in enumerate(fit.centres)]
    spark.createDataFrame(centres, "cluster int, centre array<double>").write.mode("overwrite").parquet(f"{out}/model")
    seg.segmented().write.mode("overwrite").parquet(f"{out}/segmented")
    return spark.read.parquet(f"{out}/segmented")


class Repurchase:
    """Labels, model matrix and fitted strategies of one folder, built once per session."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.seg = Segments(spark, folder)
        self.ly = self.seg.ly

    def labels(self) -> DataFrame:
        ly = self.ly
        return ly.ws.layer("labels", lambda: repurchase.repurchase_label(ly.gold(), ly.split("val"), ly.cutoff()))

    def matrix(self) -> DataFrame:
        return self.ly.ws.layer("model_matrix", lambda: repurchase.model_matrix(self.seg.segmented(), self.labels()))

    def _split(self):
        def build():
            fit_rows, eval_rows = repurchase.split_for_models(self.matrix())
            return (
                self.ly.ws.layer("fit_rows", lambda: fit_rows),
                self.ly.ws.layer("eval_rows", lambda: eval_rows),
            )

        return self.ly.ws.value("model_split", build)

    def evaluation_rows(self) -> DataFrame:
        """Matrix rows of the customers held out from fitting."""
        return self._split()[1]

    def clusters(self) -> list[int]:
        """The segments in the order of the matrix's one-hot entries."""
        return [r["cluster"] for r in self.seg.segmented().select("cluster").distinct().orderBy("cluster").collect()]

    def strategy(self, name: str = "logistic_regression"):
        """(search, seconds, scored evaluation customers) of one strategy, searched once per session."""

        def build():
            fit_rows, eval_rows = self._split()
            strat = {s.name: s for s in repurchase.default_strategies()}[name]
            cv_model, seconds, scored = repurchase.evaluate_strategy(fit_rows, eval_rows, strat)
            return cv_model, seconds, self.ly.ws.layer(f"eval_scores_{name}", lambda: scored)

        return self.ly.ws.value(f"strategy_{name}", build)

    def comparison(self):
        """Metrics table, best models and evaluation scores of every default strategy."""
        rows, models, scores = None, {}, {}
        for s in repurchase.default_strategies():
            cv_model, seconds, scored = self.strategy(s.name)
            models[s.name] = cv_model.bestModel
            scores[s.name] = scored
            m = repurchase.metrics_row(s.name, scored, seconds)
            rows = m if rows is None else rows.unionByName(m)
        return rows, models, scores

    def search(self, strategy: str = "logistic_regression"):
        return self.strategy(strategy)[0]

    def eval_scores(self, strategy: str = "logistic_regression") -> DataFrame:
        """Evaluation customers scored by the strategy's best model, with their label."""
        return self.strategy(strategy)[2]


def compare_strategies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Metrics of each strategy's best model, which is saved under ``out``."""
    table, models, _ = Repurchase(spark, folder).comparison()
    save_models(models, _out(spark, out, "strategies"))
    return table


def save_models(models: dict, out: str) -> None:
    for name, model in models.items():
        model.write().overwrite().save(f"{out}/models/{name}")


def repurchase_model_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Label, build features, search and evaluate each strategy; keep models, scores and metrics."""
    rp = Repurchase(spark, folder)
    out = _out(spark, out, "repurchase")
    table, models, scores = rp.comparison()
    save_models(models, out)
    for name, s in scores.items():
        s.write.mode("overwrite").parquet(f"{out}/scores/{name}")
    table.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def net_revenue_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Revenue per route and carrier after refunds; refunds that match no valid sale go to a side table."""
    ly = Layers(spark, folder)
    out = _out(spark, out, "net_revenue")
    sold = ly.ws.layer("valid_bookings", lambda: bookings.valid_bookings(ly.raw(), ly.dictionary()))
    refunds = ly.ws.layer("checked_refunds", lambda: bookings.checked_refunds(ly.table("refunds"), sold))
    refunds.where("not valid").write.mode("overwrite").parquet(f"{out}/refunds_set_aside")
    bookings.net_revenue(sold, refunds).write.mode("overwrite").parquet(f"{out}/net_revenue")
    return spark.read.parquet(f"{out}/net_revenue")


# Bronze maintenance ------------------------------------------------------------


def bronze_store(spark: SparkSession, folder: str, root: str) -> uploads.BronzeStore:
    ly = Layers(spark, folder)
    return uploads.BronzeStore(spark, root, ly.raw())


def bronze_append(spark: SparkSession, folder: str, root: str | None = None, batch_id: str = "upload") -> DataFrame:
    """Append the folder's validated upload lines to bronze exactly once and return the bronze table."""
    ly = Layers(spark, folder)
    root = _out(spark, root, "bronze")
    store = bronze_store(spark, folder, root)
    ingested = uploads.bronze_ingest(ly.table("upload_lines"))
    store.append(ingested, batch_id)
    return store.table()


def purchases_latest_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current state per booking code: load bronze, then upsert the upload batch on top of it."""
    ly = Layers(spark, folder)
    root = _out(spark, root, "latest")
    state = current_state.CurrentState(
        spark,
        root,
        "order_id",
        PURCHASE_COLUMNS,
        [F.col("loaded_at"), F.col("_source"), F.col("file_name"), F.col("line_no")],
    )
    base = ly.raw().withColumns(
        {"_source": F.lit(0), "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")}
    )
    state.upsert(base)
    ingested = uploads.bronze_ingest(ly.table("upload_lines")).withColumn("_source", F.lit(1))
    state.upsert(ingested)
    return state.table()
