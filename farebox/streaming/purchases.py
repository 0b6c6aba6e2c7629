"""Structured Streaming jobs over the purchase landing folder.

Both jobs read landing files as a stream under the raw schema, keep only rows
that break none of the business rules (each rule looks at one row), and keep
their progress and aggregation state in checkpoint folders, so a stop and
restart neither loses nor double-counts a row. Runs use the ``availableNow``
trigger: everything that has landed is processed in micro-batches, then the
query stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import MONEY, legend_key
from farebox.operators.cleaning import reject_reason
from farebox.sources.current_state import CurrentState
from farebox.sources.tables import PURCHASE_SCHEMA
from farebox.sources.uploads import _exists

ALLOWED_DAYS = 3


def landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PURCHASE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def valid_rows(rows: DataFrame) -> DataFrame:
    """Rows that break none of the four rules; a null place equals the sentinel, as in legends."""
    keyed = rows.withColumns(
        {
            "_gmv": F.when(F.isnan("gmv"), F.lit(None).cast("double")).otherwise(F.col("gmv")),
            "_o": legend_key("origin_hash"),
            "_d": legend_key("destination_hash"),
            "_rd": legend_key("return_destination_hash"),
        }
    )
    reason = reject_reason(gmv="_gmv", origin="_o", destination="_d", return_destination="_rd", tickets="tickets")
    return keyed.where(reason.isNull()).drop("_o", "_d", "_rd")


def _daily(valid: DataFrame, allowed_days: int) -> DataFrame:
    d = F.to_date("purchase_date", "yyyy-MM-dd")
    late = F.datediff(F.to_date("loaded_at"), d) > allowed_days
    rows = valid.select(d.alias("purchase_date"), late.alias("_late"), "_gmv", "tickets")
    on_time = ~F.col("_late")
    return rows.groupBy("purchase_date").agg(
        F.count_if(on_time).alias("purchases"),
        F.sum(F.when(on_time, F.col("_gmv").cast(MONEY))).cast("double").alias("gmv"),
        F.sum(F.when(on_time, F.col("tickets"))).cast("bigint").alias("tickets"),
        F.count_if(F.col("_late")).alias("late_rows"),
    )


def run_daily_sales(
    spark: SparkSession,
    source: str,
    out: str,
    allowed_days: int = ALLOWED_DAYS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the daily sales table under ``out`` up to date with everything landed in ``source``.

    The aggregation state lives in the checkpoint; each micro-batch replaces
    the result table (one row per day, so bounded by the calendar) and late
    rows are appended to a side table by an exactly-once file sink.
    """
    valid = valid_rows(landing_stream(spark, source, max_files_per_trigger))
    table_path = f"{out}/daily_sales"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/versions/{batch_id}")
        spark.read.parquet(f"{out}/versions/{batch_id}").write.mode("overwrite").parquet(table_path)

    q1 = (
        _daily(valid, allowed_days)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/_checkpoints/daily")
        .trigger(availableNow=True)
        .start()
    )
    d = F.to_date("purchase_date", "yyyy-MM-dd")
    late_rows = valid.where(F.datediff(F.to_date("loaded_at"), d) > allowed_days).drop("_gmv")
    q2 = (
        late_rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/late_rows")
        .option("checkpointLocation", f"{out}/_checkpoints/late")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()
    if not _exists(spark, table_path):
        return spark.createDataFrame([], "purchase_date date, purchases bigint, gmv double, tickets bigint, late_rows bigint")
    return spark.read.parquet(table_path)


CUSTOMER_TOTAL_COLUMNS = [
    "customer_hash",
    "purchases",
    "gmv_total",
    "tickets_total",
    "first_purchase",
    "last_purchase",
    "last_loaded",
]


def _customer_totals(valid: DataFrame) -> DataFrame:
    d = F.to_date("purchase_date", "yyyy-MM-dd")
    return valid.groupBy("customer_hash").agg(
        F.count("_gmv").alias("purchases"),
        F.coalesce(F.sum(F.col("_gmv").cast(MONEY)).cast("double"), F.lit(0.0)).alias("gmv_total"),
        F.sum("tickets").cast("bigint").alias("tickets_total"),
        F.min(d).alias("first_purchase"),
        F.max(d).alias("last_purchase"),
        F.max("loaded_at").alias("last_loaded"),
    )


def run_customer_totals(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert running per-contact totals under ``out`` from everything landed in ``source``.

    The streaming aggregation emits the new totals of the contacts a batch
    touched (update mode); ``foreachBatch`` upserts them by ``customer_hash``
    into the state table. A replayed batch writes the same values.
    """
    state = CurrentState(spark, f"{out}/customer_totals", "customer_hash", CUSTOMER_TOTAL_COLUMNS, [F.col("_batch")])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state.upsert(batch.withColumn("_batch", F.lit(batch_id)))

    q = (
        _customer_totals(valid_rows(landing_stream(spark, source, max_files_per_trigger)))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/_checkpoints/totals")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not _exists(spark, state.path):
        return spark.createDataFrame([], "customer_hash string, purchases bigint, gmv_total double, tickets_total bigint, first_purchase date, last_purchase date, last_loaded timestamp_ntz")
    return state.table()
