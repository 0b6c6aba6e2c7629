"""Global positions, time order, the temporal split and the seeded sample.

A global row number is never computed by a window without a partition, which
would pull every row into one task. ``ordinal`` numbers rows with a
*two-level* scheme instead: rows are grouped into buckets that respect the
order (for purchases the day and, on busy days, the start of the booking code),
the small table of bucket sizes is accumulated into offsets, and each row adds
its position inside its bucket. The buckets are a deterministic function of
the row, so a lost task recomputes exactly the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.tables import PURCHASE_COLUMNS

SAMPLE_SEED = 42
# Rows of one day that a task orders at once, and how many symbols booking codes are made of.
DAY_ROWS = 500_000
CODE_SYMBOLS = 36


def ordinal(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    name: str = "row_number",
    total: str | None = None,
) -> DataFrame:
    """Add ``name``, the 0-based position of each row in ``order``.

    ``buckets`` must be monotone in the order: every row of a smaller bucket
    tuple sorts before every row of a larger one (a prefix of the order keys,
    or a prefix of a leading text key). Bucket values must not be NULL.
    If ``total`` is given, the number of rows is added under that name.
    """
    bnames = [f"_bucket{i}" for i in range(len(buckets))]
    keyed = df.withColumns(dict(zip(bnames, buckets)))
    sizes = keyed.groupBy(*bnames).agg(F.count(F.lit(1)).alias("_size"))
    # The bucket table is bounded by the number of buckets, not by the rows.
    running = Window.orderBy(*bnames).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.withColumn("_offset", F.sum("_size").over(running) - F.col("_size"))
    if total:
        offsets = offsets.withColumn(total, F.sum("_size").over(Window.partitionBy()))
    offsets = offsets.drop("_size")
    inner = Window.partitionBy(*bnames).orderBy(*order)
    numbered = keyed.withColumn("_local", F.row_number().over(inner) - 1)
    out = numbered.join(offsets, bnames).withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
    return out.drop(*bnames, "_offset", "_local")


def time_order(columns: Sequence[str]) -> list[Column]:
    """Time order of purchase rows: date, booking code, landing time, then every other column."""
    first = ["purchase_date", "order_id", "loaded_at"]
    rest = [c for c in columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in first + rest]


def with_time_position(clean: DataFrame, total: str | None = None) -> DataFrame:
    """Add ``row_number``, the position in time order; see ``ordinal`` for ``total``.

    A day with more than ``DAY_ROWS`` rows is split by the start of its booking codes,
    by as many characters as its number of rows needs.
    """
    # One row for each day.
    days = clean.groupBy("purchase_date").agg(F.count("*").alias("_rows"))
    characters = F.greatest(F.lit(0), F.ceil(F.log(F.col("_rows") / DAY_ROWS) / F.log(F.lit(CODE_SYMBOLS)))).cast("int")
    sized = clean.join(F.broadcast(days.select("purchase_date", characters.alias("_characters"))), "purchase_date").select(*clean.columns, "_characters")
    start = F.substring(F.col("order_id"), F.lit(1), F.col("_characters"))
    return ordinal(sized, time_order(clean.columns), [F.col("purchase_date"), start], total=total).drop("_characters")


def chronological_order(clean: DataFrame) -> DataFrame:
    """Number clean purchases 0..n-1 in time order."""
    return with_time_position(clean).select("row_number", "order_id", "purchase_date", "loaded_at")


def split_column(row_number: Column, n: Column, test_size: Column, val_size: Column) -> Column:
    """'test' for the last test rows, 'val' for the val rows before them, else 'train'.

    Oversized requests fill test first, then val; a size of 0 empties only its split.
    """
    test_n = F.least(test_size, n)
    val_n = F.least(val_size, n - test_n)
    return (
        F.when(row_number >= n - test_n, F.lit("test"))
        .when(row_number >= n - test_n - val_n, F.lit("val"))
        .otherwise(F.lit("train"))
    )


def temporal_split(clean: DataFrame, test_size: int | None = None, val_size: int | None = None) -> DataFrame:
    """Every clean row with its time-order ``row_number`` and ``split``.

    Default sizes are n // 5 for test and n // 10 for validation.
    """
    numbered = with_time_position(clean, total="_n")
    n = F.col("_n")
    test = F.lit(test_size) if test_size is not None else F.floor(n / 5)
    val = F.lit(val_size) if val_size is not None else F.floor(n / 10)
    return numbered.withColumn("split", split_column(F.col("row_number"), n, test, val)).drop("_n")


def seeded_sample(customers: DataFrame, size: int = 30000, seed: int = SAMPLE_SEED, key: str = "customer_id") -> DataFrame:
    """Exactly min(size, n) customers, ranked by md5(seed || key); independent of partitioning.

    Customers are counted per 3-hex-digit prefix of their hash (4096 buckets);
    only the buckets up to the one where the running count reaches ``size``
    can hold a sampled customer, so the exact top-k runs on about
    ``size + n / 4096`` rows instead of merging ``size`` rows from every task.
    """
    h = F.md5(F.concat(F.lit(str(seed)), F.col(key)))
    ranked = customers.select(key).withColumn("_h", h).withColumn("_p", F.substring("_h", 1, 3))
    per = ranked.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    # The running count runs over the prefix table (at most 4096 rows).
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    needed = per.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0))).where(F.col("_before") < size)
    slice_ = ranked.join(F.broadcast(needed.select("_p")), "_p")
    top = slice_.orderBy("_h", key).limit(size)
    w = Window.orderBy("_h", key)
    # ``top`` holds at most ``size`` rows, so this window is bounded by the sample size.
    return top.withColumn("sample_rank", F.row_number().over(w).cast("int")).select(key, "sample_rank")


__all__ = [
    "PURCHASE_COLUMNS",
    "chronological_order",
    "ordinal",
    "seeded_sample",
    "split_column",
    "temporal_split",
    "time_order",
    "with_time_position",
]
