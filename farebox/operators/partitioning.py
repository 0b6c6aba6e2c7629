"""Partition sizing for iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def right_size(df: DataFrame, rows_per_partition: int = 250_000, rows_per_core: int = 25_000) -> DataFrame:
    """Fewer, fuller partitions for iterative fitting: one per ``rows_per_partition`` rows.

    Below one partition per core they hold ``rows_per_core`` rows, so that no core idles.

    Iterative learners run one job per iteration, so a small input split
    into many tiny tasks pays the task overhead every iteration; a large
    input keeps hundreds of partitions. ``coalesce`` moves no data.
    """
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-n // rows_per_partition), min(cores, -(-n // rows_per_core)))
    return df.coalesce(parts) if parts < df.rdd.getNumPartitions() else df
