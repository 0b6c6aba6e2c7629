"""Refunded bookings kept up to date from two streams, purchases and refunds.

Both streams feed one state, keyed by booking code, so either may run ahead of the other
by any time. A refund that is delivered again is dropped by its number. Each micro-batch
upserts the refunded bookings that it touched; the checkpoint holds the progress of both
sources and the state, so neither a stop nor the size of a batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import nan_to_null
from farebox.operators.encoding import load_order
from farebox.sources.current_state import CurrentState
from farebox.sources.tables import PURCHASE_SCHEMA, REFUND_SCHEMA
from farebox.sources.uploads import _exists

STATUS_SCHEMA = "order_id string, refunds bigint, refunded double, last_refund timestamp_ntz, is_matched int, gmv double"
STATUS_COLUMNS = [c.strip().split(" ")[0] for c in STATUS_SCHEMA.split(",")]
# Sums are exact in this type, so they do not depend on the order of arrival.
AMOUNT = "decimal(28,6)"


def refund_status(purchases: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per booking with a purchase or a refund so far; works on streams and on whole tables.

    ``refunds`` counts refund numbers once, ``refunded`` sums their positive
    amounts, and ``gmv`` is that of the booking's last purchase in load order.
    """
    once = refunds.dropDuplicates(["refund_id"])
    sale = load_order(purchases.columns)
    sales = purchases.select("order_id", sale.alias("sale"), F.lit(None).cast("double").alias("amount"), F.lit(None).cast("timestamp_ntz").alias("refunded_at"))
    events = once.select("order_id", F.lit(None).cast(sales.schema["sale"].dataType).alias("sale"), nan_to_null("amount").alias("amount"), "refunded_at").unionByName(sales)
    refund = F.col("sale").isNull()
    found = events.groupBy("order_id").agg(
        F.count_if(refund).alias("refunds"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount").cast(AMOUNT))).alias("refunded"),
        F.max("refunded_at").alias("last_refund"),
        F.max("sale").alias("sale"),
    )
    return found.select(
        "order_id",
        "refunds",
        F.coalesce(F.col("refunded").cast("double"), F.lit(0.0)).alias("refunded"),
        "last_refund",
        F.col("sale").isNotNull().cast("int").alias("is_matched"),
        nan_to_null("sale.gmv").alias("gmv"),
    )


def run_refund_status(spark: SparkSession, purchases: str, refunds: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the status table under ``out`` up to date with everything landed in the two folders; one row per refunded booking."""
    state = CurrentState(spark, f"{out}/refund_status", "order_id", STATUS_COLUMNS, [F.col("_batch")])

    def stream(folder: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(folder)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        state.upsert(batch.where("refunds > 0").withColumn("_batch", F.lit(batch_id)))

    query = (
        refund_status(stream(purchases, PURCHASE_SCHEMA), stream(refunds, REFUND_SCHEMA))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/_checkpoints/refund_status")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.table() if _exists(spark, state.path) else spark.createDataFrame([], STATUS_SCHEMA)
