"""Connected components of a link graph by alternating stars.

Each round links every node's larger neighbours, then its smaller ones, to the smallest node
it knows. Trees halve in depth, so a chain of n links takes about log2(n) rounds. A round is
two aggregations and two joins on node keys; links are checkpointed so that the plan keeps
its size, and a count and checksum of the links are all that the driver sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.lake import shared_root


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another; ``edges`` holds two columns.

    The component is the smallest node reachable. Links with a null end or from a node to
    itself are ignored.
    """
    shared_root(edges.sparkSession)  # make sure a checkpoint folder is set
    x, y = edges.columns
    links = (edges.where(F.col(x) != F.col(y))
             .select(F.greatest(x, y).alias("node"), F.least(x, y).alias("to")).distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = small.unionByName(least.withColumnRenamed("least", "to")).distinct().checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.withColumnRenamed("to", "component").unionByName(roots)


def connected_components(pairs: DataFrame, entity: str, link: str) -> DataFrame:
    """Label every distinct non-null ``entity`` with the smallest entity of its component.

    Entities are connected when they share a ``link`` value, transitively; rows with a null
    link only contribute their entity as a singleton. Returns (entity, component).
    """
    known = pairs.where(F.col(entity).isNotNull())
    shared = known.where(F.col(link).isNotNull())
    first = shared.groupBy(link).agg(F.min(entity).alias("first"))
    found = smallest_reachable(shared.join(first, link).select(entity, "first")).withColumnRenamed("node", entity)
    return (known.select(entity).distinct().join(found, entity, "left")
            .select(entity, F.coalesce("component", entity).alias("component")))
