"""Jobs on sales: what they depend on, what comes next, and what may be published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import forecast, release, repurchase, sales
from farebox.operators import separate_returns as returns
from farebox.plans.jobs import Repurchase
from farebox.plans.layers import Layers
from farebox.plans.workspace import new_folder


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each regime's sales comes from few and from returning customers."""
    return sales.revenue_concentration(Layers(spark, folder).split("train"))


def sales_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's change in sales by tickets, prices, added and dropped routes."""
    return sales.sales_change_causes(Layers(spark, folder).silver())


def carrier_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each bus company's prices against those of others on the same routes."""
    return sales.carrier_price_index(Layers(spark, folder).split("train"))


def separate_returns(spark: SparkSession, folder: str, max_days: int = returns.MAX_DAYS) -> DataFrame:
    """Trips whose way back was a ticket of its own, for whom a return ticket could be offered."""
    return returns.separate_returns(Layers(spark, folder).split("train"), max_days)


def open_data_release_job(spark: SparkSession, folder: str, out: str | None = None, min_customers: int = release.MIN_CUSTOMERS) -> DataFrame:
    """Publish purchase figures under ``out``, each for at least ``min_customers`` customers."""

    def keep(rows: DataFrame, name: str) -> DataFrame:
        path = new_folder(spark, name)  # details of single customers stay out of the published folder
        rows.write.parquet(path)
        return spark.read.parquet(path)

    path = f"{out or new_folder(spark, 'open_data')}/figures"
    release.released_figures(Layers(spark, folder).clean(), keep, min_customers).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def demand_forecast_job(spark: SparkSession, folder: str, out: str | None = None, weeks: int = 4) -> DataFrame:
    """Forecast every route's purchases for the weeks after the training period and save them with what was sold."""
    ly, out = Layers(spark, folder), out or new_folder(spark, "demand_forecast")
    weekly = ly.ws.layer("weekly_routes", lambda: forecast.weekly_counts(ly.split("train"), ly.cutoff()))
    settings = forecast.best_settings(weekly, weeks)
    spark.createDataFrame([settings], "recent double, seasonal double").write.mode("overwrite").parquet(f"{out}/settings")
    found = forecast.against_sales(forecast.forecast_routes(weekly, weeks, settings), ly.silver(), ly.cutoff())
    found.write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def score_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature moves each evaluation customer's repurchase score."""
    model = Repurchase(spark, folder)
    return repurchase.explain_scores(model.search().bestModel, model.evaluation_rows(), model.clusters())
