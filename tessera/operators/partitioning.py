"""Partitioning helpers for CPU-heavy Arrow-batched steps.

Geometry functions cost far more per row than a scan. A small file can be a
single scan task, and adaptive execution merges small shuffle outputs into
few partitions, which would leave such a step on one core. Hashing rows on
their key into an explicit number of partitions spreads the work evenly;
adaptive execution keeps an explicit partition count as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def work_partitions(df: DataFrame, factor: int = 3) -> int:
    s = df.sparkSession
    shuffle = int(s.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, s.sparkContext.defaultParallelism * factor)


def spread(df: DataFrame, *keys) -> DataFrame:
    """Hash-partition on ``keys`` into :func:`work_partitions` partitions."""
    n = work_partitions(df)
    return df.repartition(n, *keys) if keys else df.repartition(n)
