"""Distinct-on: keep one whole row per key with a fixed survivor order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    A ``row_number() == 1`` filter, which Spark plans with a per-partition
    group limit before the shuffle, so fan-out rows are trimmed early."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def one_row_per_domain(df: DataFrame, key: str = "domain") -> DataFrame:
    """One row per domain: newest ``refresh_date`` first, then the oldest
    ``create_date``, then every other column ascending, NULLs last."""
    first = [F.col("refresh_date").desc_nulls_last(), F.col("create_date").asc_nulls_last()]
    rest = [F.col(c).asc_nulls_last() for c in df.columns
            if c not in (key, "refresh_date", "create_date")]
    return one_row_per_key(df, [key], first + rest)
