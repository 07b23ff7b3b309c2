"""Exact medians of money columns.

``percentile`` keeps, per group, a map from each distinct value to its count and merges
those maps across partitions, so its memory grows with the distinct prices of a group,
not with its rows; a hot group is combined map-side like any other aggregate.
Computing on whole cents (bigint) keeps the middle-pair mean exact: it is a whole or
half cent, which a double holds exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_median_of_money(df: DataFrame, keys: list[str], col: str,
                          out_scale: int = 3, frequency: Column | int = 1) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and the exact ``median`` of a
    decimal(p,2) column, as decimal(11, out_scale); the mean of the two middle values
    when ``n`` is even. Each row stands for ``frequency`` values."""
    cents = (F.col(col) * 100).cast("bigint")
    agg = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.sum(F.lit(frequency)).cast("bigint").alias("n"),
        F.percentile(cents, F.lit(0.5), F.lit(frequency)).alias("_mid_cents")
    )
    median = (F.col("_mid_cents").cast("decimal(21,1)") / F.lit(100)).cast(
        f"decimal({8 + out_scale},{out_scale})")
    return agg.select(*keys, "n", median.alias("median"))
