"""Deduplication that is repeatable.

``dropDuplicates`` keeps an arbitrary row of each group. Here the surviving values of
the carried (non-key) columns are chosen deterministically: the smallest tuple in the
given order.

A ``min(struct(...))`` over a string makes Spark sort its input. Repeated rows are therefore
reduced to one each first, by hashing and already before the shuffle, and only what is left is
sorted. The rows of each are counted on the way: Spark would drop a plain ``distinct()`` here,
as a minimum does not need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROWS = "__rows"


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """The different rows of ``df`` with the number of each in ``ROWS``; use that column, or Spark leaves the step out."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(ROWS))


def dedup_keep_smallest(df: DataFrame, keys: list[str], carried: list[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal), carrying the smallest ``carried`` tuple.

    Output columns keep the input order.
    """
    picked = "__smallest"
    out = (count_distinct_rows(df.select(*keys, *carried)).groupBy(*keys)
           .agg(F.min(F.struct(*carried)).alias(picked), F.sum(ROWS).alias(ROWS)).where(F.col(ROWS) > 0))
    return out.select(*[
        F.col(f"{picked}.{c}").alias(c) if c in carried else F.col(c) for c in df.columns
        if c in keys or c in carried
    ])
