"""The bronze -> silver -> gold layers of one source folder.

Each layer is a lazy Spark plan; ``Layers`` writes each one once to the
workspace (under ``spark.checkpoint.dir``) and hands back the Parquet copy, so
later reports scan a pruned, materialised table instead of recomputing the
decode, the global orderings and the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import columns as C
from farebox.operators import calendar as cal
from farebox.operators import cleaning, encoding, ordering
from farebox.plans.workspace import Workspace
from farebox.sources import tables

SILVER_COLUMNS = [
    "row_number",
    "order_id",
    "customer_id",
    "purchase_date",
    "purchase_time",
    "origin",
    "destination",
    "return_origin",
    "return_destination",
    "carrier",
    "return_carrier",
    "gmv",
    "tickets",
    "regime",
    "loaded_at",
    "year",
    "month",
    "day",
    "weekday",
    "is_weekend",
    "is_holiday",
    "pre_holiday_5d",
    "hour",
    "day_part",
    "ticket_band",
    "route",
    "return_route",
    "carrier_pair",
    "same_carrier",
    "mirrored_route",
    "split",
]


def add_route_labels(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "route": C.route("origin", "destination"),
            "return_route": C.return_route("return_origin", "return_destination"),
            "carrier_pair": C.carrier_pair("carrier", "return_carrier"),
            "same_carrier": C.same_carrier("carrier", "return_carrier"),
            "mirrored_route": C.mirrored_route("origin", "destination", "return_origin", "return_destination"),
        }
    )


def add_hour_bands(df: DataFrame) -> DataFrame:
    out = df.withColumn("hour", C.parse_hour("purchase_time"))
    return out.withColumns({"day_part": C.day_part("hour"), "ticket_band": C.ticket_band("tickets")})


def enrich(clean: DataFrame, holidays: DataFrame, test_size: int | None = None, val_size: int | None = None) -> DataFrame:
    """Clean rows with calendar, hour, route and split columns (the silver layer)."""
    calendar = cal.calendar_in_data_years(cal.holiday_calendar(holidays), clean)
    split = ordering.temporal_split(clean, test_size, val_size)
    out = cal.add_calendar(split, calendar)
    return add_route_labels(add_hour_bands(out)).select(*SILVER_COLUMNS)


def route_popularity(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``route_popularity``: the route's count among train rows, 0 for an unseen route.

    Fitted on train only, so validation and test rows never change it.
    """
    return with_popularity(rows, route_counts(train))


def route_counts(train: DataFrame) -> DataFrame:
    return train.groupBy("route").agg(F.count(F.lit(1)).alias("_pop"))


def with_popularity(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Look the route counts up; there is one for each pair of cities sold, which every task can hold."""
    joined = rows.join(F.broadcast(counts), "route", "left")
    return joined.withColumn("route_popularity", F.coalesce(F.col("_pop"), F.lit(0)).cast("bigint")).drop("_pop")


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer tasks than the session has cores.

    A large table already scans in many splits and passes through unchanged;
    a small file read as one split is spread round-robin so that the decode
    and the global orderings do not run in a single task.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Layers:
    """Materialised layers of the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, test_size: int | None = None, val_size: int | None = None):
        """``test_size`` and ``val_size`` default to n // 5 and n // 10 of the clean rows."""
        self.spark = spark
        self.folder = folder
        self.test_size, self.val_size = test_size, val_size
        key = folder if test_size is None and val_size is None else f"{folder}#split={test_size},{val_size}"
        self.ws = Workspace(spark, key, folder)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    def raw(self) -> DataFrame:
        return spread(self.spark, self.table("purchases"))

    def dictionary(self) -> DataFrame:
        return self.ws.layer("dictionary", lambda: encoding.dictionary_fit(self.raw()))

    def customer_code_table(self) -> DataFrame:
        return self.ws.layer("customer_codes", lambda: encoding.customer_code_table(self.raw()))

    def customer_codes(self) -> DataFrame:
        return self.customer_code_table().select("customer_hash", "customer_id")

    def flagged(self) -> DataFrame:
        """Every decoded purchase row with the first rule it breaks (NULL when clean)."""

        def build():
            decoded = encoding.decode_purchases(self.raw(), self.dictionary(), self.customer_code_table())
            return cleaning.with_reject_reason(decoded)

        return self.ws.layer("flagged", build)

    def decoded(self) -> DataFrame:
        return self.flagged().drop("reject_reason")

    def clean(self) -> DataFrame:
        return self.flagged().where(F.col("reject_reason").isNull()).drop("reject_reason")

    def silver(self, path: str | None = None) -> DataFrame:
        """Enriched clean rows, stored by split, so that a reader of one split scans only its files."""

        def build():
            return enrich(self.clean(), self.table("holidays"), self.test_size, self.val_size)

        return self.ws.layer("silver", build, path, partition_by="split")

    def split(self, name: str) -> DataFrame:
        return self.silver().where(F.col("split") == F.lit(name))

    def train(self, path: str | None = None) -> DataFrame:
        """Train rows of silver with ``route_popularity``.

        Only a ``path`` stores them once more; else the few route counts are stored
        and looked up while silver is read.
        """

        def build():
            train = self.split("train")
            return with_popularity(train, self.ws.layer("route_counts", lambda: route_counts(train)))

        return self.ws.layer("train", build, path) if path or self.ws.has_layer("train") else build()

    def cutoff(self) -> DataFrame:
        """One row: the largest train purchase date."""
        return self.split("train").agg(F.max("purchase_date").alias("cutoff"))

    def report_calendar(self) -> DataFrame:
        return cal.holiday_calendar(self.table("holidays"), years=cal.REPORT_YEARS)

    def gold(self, path: str | None = None) -> DataFrame:
        from farebox.operators import customers

        return self.ws.layer("gold", lambda: customers.customer_table(self.train(), self.cutoff()), path)
