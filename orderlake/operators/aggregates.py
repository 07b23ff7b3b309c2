"""Aggregate expressions that avoid sorting where groups are few.

``min``/``max`` of a string column make Spark use sort-based aggregation, which sorts
every input row. Taking the extreme of the group's distinct values instead runs as an
object hash aggregate with map-side combining, which falls back to sorting only when a
task holds many groups (``spark.sql.objectHashAggregate.sortBased.fallbackThreshold``); its per-group buffer is bounded by the
distinct values in the group (a customer's months, an order's files, a product's
colors), not by the group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def smallest(col: str | Column) -> Column:
    """The smallest non-null value of a group; null when there is none."""
    return F.array_min(F.collect_set(col))


def largest(col: str | Column) -> Column:
    """The largest non-null value of a group; null when there is none."""
    return F.array_max(F.collect_set(col))
