"""Readers for the raw tables, with their schemas stated explicitly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw purchases (bronze): one row per delivered purchase record.
PURCHASE_COLUMNS = [
    "order_id",
    "customer_hash",
    "purchase_date",
    "purchase_time",
    "origin_hash",
    "destination_hash",
    "return_origin_hash",
    "return_destination_hash",
    "carrier_hash",
    "return_carrier_hash",
    "gmv",
    "tickets",
    "loaded_at",
]
PURCHASE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PURCHASE_COLUMNS[:10]]
    + [
        T.StructField("gmv", T.DoubleType()),
        T.StructField("tickets", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
# The purchase columns without the landing time: what a booking's version consists of.
BUSINESS_COLUMNS = PURCHASE_COLUMNS[:-1]
CITY_COLUMNS = ["origin_hash", "destination_hash", "return_origin_hash", "return_destination_hash"]
CARRIER_COLUMNS = ["carrier_hash", "return_carrier_hash"]

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
HOLIDAY_SCHEMA = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)
DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("code_domain", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("code", T.LongType()),
    ]
)
REFUND_SCHEMA = T.StructType(
    [
        T.StructField("refund_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("refunded_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASE_SCHEMA,
    "upload_lines": UPLOAD_SCHEMA,
    "holidays": HOLIDAY_SCHEMA,
    "hash_codes": DICTIONARY_SCHEMA,
    "refunds": REFUND_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder; known tables are read under their stated schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holidays")


def hash_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hash_codes")


def read_purchase_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw purchase CSV files (header line, comma-separated) under the raw schema, without inference.

    Lines that do not fit the schema become NULL fields rather than failing the
    read; ``sources.uploads`` validates uploads line by line instead.
    """
    schema = T.StructType([f for f in PURCHASE_SCHEMA.fields if f.name != "loaded_at"])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
