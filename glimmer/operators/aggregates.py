"""Counting, ranking and merging building blocks.

Aggregations use Spark's two-phase hash aggregation, so each map task
pre-aggregates its rows and the shuffle carries at most one row per group
per task: a group holding a third of all rows costs no more than any other.
Per-group top-k uses a ranking window under a limit, which Spark plans as a
partial WindowGroupLimit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_counts(df: DataFrame, keys: Sequence[str], out: str = "review_count") -> DataFrame:
    """Rows per group with no null key, empty-text and duplicate rows included."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def distinct_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The non-null key combinations that occur."""
    return df.select(*keys).dropna().distinct()


def category_counts(products: DataFrame, column: str = "categories") -> DataFrame:
    """How often each path element occurs, at any depth (equal names merge)."""
    return (products.select(F.explode(column).alias("category"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("count")))


def top_categories(products: DataFrame, n: int = 1000, column: str = "categories") -> DataFrame:
    """The ``n`` most frequent path elements, ties by ascending name."""
    return category_counts(products, column).orderBy(F.desc("count"), F.asc("category")).limit(n)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order is the caller's job)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_column, F.row_number().over(w))
              .filter(F.col(rank_column) <= k))


def merge_datasets(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing on one side is null there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
