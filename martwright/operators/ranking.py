"""Favourites: the most frequent item per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(counts: DataFrame, group: Sequence[str], item: Sequence[str], count_col: str) -> DataFrame:
    """One row per group: the item with the largest count, ties to the smallest item.

    An aggregate over the already counted rows, so each group is reduced where it lies.
    """
    best = F.min(F.struct((-F.col(count_col)).alias("_neg"), *[F.col(c) for c in item])).alias("_best")
    return counts.groupBy(*group).agg(best).select(
        *group, *[F.col(f"_best.{c}").alias(c) for c in item], (-F.col("_best._neg")).alias(count_col)
    )


def tied_top(counts: DataFrame, group: Sequence[str], count_col: str) -> DataFrame:
    """Every row whose count equals its group's largest count (rank 1, ties included)."""
    w = Window.partitionBy(*group)
    return (
        counts.withColumn("_top", F.max(count_col).over(w))
        .where(F.col(count_col) == F.col("_top"))
        .drop("_top")
    )


def rank_within(df: DataFrame, group: Sequence[str], order_col: str, rank_col: str) -> DataFrame:
    """``rank()`` by descending ``order_col`` within each group; ties share a rank."""
    w = Window.partitionBy(*group).orderBy(F.col(order_col).desc())
    return df.withColumn(rank_col, F.rank().over(w))
