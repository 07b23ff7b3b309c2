"""Top-k selection.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by one final merge of k rows per partition (``TakeOrderedAndProject``),
never a full sort. A per-group top-k is a ``row_number`` filter, which Spark turns into
a partial group limit before the shuffle, so each group sends at most k rows per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; ties must be broken by ``order`` itself."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
