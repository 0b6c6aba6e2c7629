"""Table profiles and integrity checks: one aggregate per table, reshaped into report rows.

Every profile scans the table once with a single ``agg`` (all columns side by
side) and then unpivots that one row, so the cost is one pass regardless of
the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.tables import BUSINESS_COLUMNS


def _present(df: DataFrame, name: str) -> Column:
    """True where the value is present: not NULL and, for floating columns, not NaN."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _long(one_row: DataFrame, names: Sequence[str], value_prefix: str, value_name: str) -> DataFrame:
    """Unpivot ``<prefix><i>`` columns of a one-row frame into (column, position, value)."""
    entries = [
        F.struct(F.lit(n).alias("column"), F.lit(i + 1).alias("position"), F.col(f"{value_prefix}{i}").alias(value_name))
        for i, n in enumerate(names)
    ]
    rest = [c for c in one_row.columns if not c.startswith(value_prefix)]
    return one_row.select(*rest, F.explode(F.array(*entries)).alias("e")).select(*rest, "e.*")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type name, non-null count (NaN counts as null), row count."""
    names = df.columns
    aggs = [F.count_if(_present(df, n)).alias(f"_nn{i}") for i, n in enumerate(names)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    types = df.sparkSession.createDataFrame(
        [(n, df.schema[n].dataType.simpleString()) for n in names], "column string, data_type string"
    )
    long = _long(one, names, "_nn", "non_null").join(F.broadcast(types), "column")
    return long.select(
        "column", F.col("position").cast("int"), "data_type", F.col("non_null").cast("bigint"), F.col("rows").cast("bigint")
    )


def null_counts(df: DataFrame, only_missing: bool = False) -> DataFrame:
    names = df.columns
    aggs = [F.count_if(~_present(df, n)).alias(f"_nl{i}") for i, n in enumerate(names)]
    one = df.agg(*aggs)
    long = _long(one, names, "_nl", "nulls").select("column", F.col("nulls").cast("bigint"))
    return long.where(F.col("nulls") > 0) if only_missing else long


def date_range(layers: dict[str, DataFrame], date_col: str = "purchase_date") -> DataFrame:
    """First and last date and the row count of each named layer."""
    out = None
    for name, df in layers.items():
        one = df.agg(
            F.lit(name).alias("layer"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows and rows equal to an earlier row over ``cols`` (nulls equal, NaN equal)."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
    )


def duplicate_rows(raw: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows equal to an earlier row, over all columns and over those without the landing time.

    Equal rows share ``key``, so one shuffle by it serves both counts.
    """
    business = [c for c in raw.columns if c != "loaded_at"]
    distinct = raw.repartition(key).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    versions = distinct.groupBy(*business).agg(F.sum("_c").alias("_rows"), F.sum(F.col("_c") - 1).alias("_copies"))
    total = versions.agg(F.sum("_rows").alias("rows"), F.sum("_copies").alias("all_columns"), F.sum(F.col("_rows") - 1).alias("business_columns"))
    scopes = [F.struct(F.lit(s).alias("scope"), F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce(s, F.lit(0)).alias("duplicates")) for s in ("all_columns", "business_columns")]
    return total.select(F.explode(F.array(*scopes)).alias("e")).select("e.*")


def key_uniqueness(raw: DataFrame, dictionary: DataFrame, key: str = "order_id") -> DataFrame:
    per_key = raw.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    keys = per_key.agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_order_ids"),
        F.count_if(F.col("_c") > 1).cast("bigint").alias("repeated_order_ids"),
    )
    sizes = dictionary.agg(
        F.count_if(F.col("code_domain") == "city").cast("bigint").alias("cities"),
        F.count_if(F.col("code_domain") == "carrier").cast("bigint").alias("carriers"),
    )
    customers = raw.agg(F.count_distinct("customer_hash").cast("bigint").alias("customers"))
    one = keys.crossJoin(sizes).crossJoin(customers)
    measures = ["rows", "distinct_order_ids", "repeated_order_ids", "cities", "carriers", "customers"]
    return one.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("e")
    ).select("e.*")


def order_version_conflicts(raw: DataFrame, business: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Booking codes delivered with at least two distinct versions of their business columns."""
    versions = raw.repartition("order_id").groupBy(*business).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")
    )
    per_key = versions.groupBy("order_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )
    return per_key.where(F.col("versions") >= 2)


def late_arrivals(raw: DataFrame, allowed_days: int = 3) -> DataFrame:
    """Lateness (days from purchase to landing) per purchase month, and rows beyond ``allowed_days``."""
    d = F.to_date("purchase_date", "yyyy-MM-dd")
    late = F.datediff(F.to_date("loaded_at"), d)
    rows = raw.select(F.trunc(d, "MM").alias("month"), late.alias("_late"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > allowed_days).alias("late_rows"),
        F.max("_late").cast("int").alias("max_lateness"),
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def column_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, DATE_TYPES):
        return "date"
    return "categorical"


def columns_by_kind(df: DataFrame, kind: str, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the columns of one kind ('numeric', 'categorical' or 'date'), minus ``exclude``."""
    return [f.name for f in df.schema.fields if column_kind(f.dataType) == kind and f.name not in exclude]


def column_kinds(df: DataFrame) -> DataFrame:
    """One row per numeric, text or date column: its position and kind, read from the schema alone."""
    known = (*NUMERIC_TYPES, *DATE_TYPES, T.StringType)
    rows = [(f.name, i + 1, column_kind(f.dataType)) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, known)]
    return df.sparkSession.createDataFrame(rows, "column string, position int, kind string")


def preview_rows(df: DataFrame, n: int = 5, key: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-k, so each task keeps n rows), or any n rows without a key."""
    return (df.orderBy(key) if key else df).limit(n)
