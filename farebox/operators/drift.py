"""How far later purchases have moved away from those that features and models are fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRIFT_COLUMNS = ["carrier", "regime", "route", "day_part", "ticket_band"]


def split_drift(rows: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Distance of each column's value shares in 'val' and 'test' rows from those in 'train' rows.

    ``distance`` is half the sum of the absolute differences over all values, null
    included; ``unseen_share`` is the share of rows whose value no train row has. A
    split without rows has no result, and without train rows there is none at all.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns))
    splits = ["train", "val", "test"]
    values = (
        rows.select("split", F.explode(cells).alias("cell"))
        .groupBy("cell.column", "cell.value")
        .agg(*(F.count_if(F.col("split") == s).alias(s) for s in splits))
    )
    totals = values.groupBy("column").agg(*(F.sum(s).alias(f"all_{s}") for s in splits))
    later = F.array(*(F.struct(F.lit(s).alias("split"), F.col(s).alias("n"), F.col(f"all_{s}").alias("total")) for s in splits[1:]))
    compared = (
        values.join(F.broadcast(totals), "column")
        .where("all_train > 0")
        .select("column", "train", "all_train", F.explode(later).alias("later"))
        .select("column", "train", "all_train", "later.*")
        .where("total > 0")
    )
    return compared.groupBy("split", "column").agg(
        (F.sum(F.abs(F.col("n") / F.col("total") - F.col("train") / F.col("all_train"))) / 2).alias("distance"),
        (F.sum(F.when(F.col("train") == 0, F.col("n")).otherwise(0)) / F.max("total")).alias("unseen_share"),
    )
