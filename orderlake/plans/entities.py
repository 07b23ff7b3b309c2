"""Rep identity: history of rep records and grouping of records that are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.cleaning import epoch_seconds_to_timestamp
from orderlake.operators.graph import connected_components
from orderlake.plans.model import SALES_REP_KEY, typed_sales_rep_rows


def sales_reps_history(raw: DataFrame) -> DataFrame:
    """Type-2 history of rep records: each version with when it was first and last seen.

    A version is one distinct rep record (a row of the rep dimension). Its raw rows are
    exactly the rows that typed to that record, so one aggregation over typed raw rows
    gives both the versions and their periods without joining back. ``is_current`` marks
    the version(s) of a rep id seen last; that window holds one row per version.
    """
    seen = raw.withColumn("_seen_at", epoch_seconds_to_timestamp("submitted_at"))
    typed = typed_sales_rep_rows(seen, extra=("_seen_at",))
    versions = typed.groupBy(*SALES_REP_KEY).agg(
        F.min("_seen_at").alias("valid_from"), F.max("_seen_at").alias("last_seen"))
    latest = F.max("last_seen").over(Window.partitionBy("sales_rep_id"))
    return versions.select(
        "sales_rep_id", "sales_rep_ssn", "sales_rep_address", "_error_ssn_format",
        "valid_from", "last_seen",
        F.coalesce(F.col("last_seen") == latest, F.lit(False)).alias("is_current"),
    )


def rep_entity_resolution(sales_reps: DataFrame) -> DataFrame:
    """Rep ids grouped into persons: linked by a shared rep id or SSN, transitively."""
    pairs = sales_reps.select("sales_rep_id", "sales_rep_ssn")
    labels = connected_components(pairs, "sales_rep_id", "sales_rep_ssn")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("entity_reps"))
    return labels.join(sizes, "component").select(
        "sales_rep_id", F.col("component").alias("entity_id"), "entity_reps")


def sales_by_rep_entity(rep_profit: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Profit per resolved person instead of per name, largest first.

    Question 3 merges reps by name, so two people who share a name are summed together
    and one person with two rep ids is split. Here each sales line is credited to the
    entity of its rep id (rep ids linked by a shared SSN, transitively). ``rep_profit`` has
    (sales_rep_id, profit) of the sales lines, each counted once however many versions of its rep are stored.
    """
    entities = rep_entity_resolution(sales_reps)
    per_rep = rep_profit.groupBy("sales_rep_id").agg(F.sum("profit").alias("profit"))
    joined = per_rep.join(entities, "sales_rep_id")
    return joined.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("rep_ids"),
        F.sum("profit").cast("decimal(38,2)").alias("total_profit"),
    ).orderBy(F.desc_nulls_last("total_profit"), F.asc("entity_id"))
