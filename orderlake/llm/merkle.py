"""A Merkle manifest of a dataset: one root for all rows, and a proof for each that leads from it to the root.

The rows of every source form a tree over their ranks; the trees' roots, in order of their sources, form one more.
A node carries the interval of leaf ranks below it. ``BAND`` levels at a time are built in buckets of neighbouring nodes, one row
a bucket, so a tree of any size takes few shuffles and no group grows. From the top down, each bucket then joins
the node that it hangs under. In a bucket, a leaf's ancestors are the nodes whose intervals contain
it, and its siblings at a level are what an ancestor's interval holds besides the node below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.lake import shared_root

ARITY = 3
BAND = 4  # levels that are built together
_STEPS = "array<struct<left:string,right:string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values in order. Each is written with its length, so no two different rows are written alike."""
    def written(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def _place(rows: DataFrame, owner: str, *order: str) -> DataFrame:
    """Adds ``tree``, a number for each owner that ascends with it, ``size`` (its rows) and ``low`` (the row's rank from 0).

    Ranks come from range partitions and their counts, so an owner with most of the rows is spread over tasks.
    """
    placed = (rows.repartitionByRange(owner, *order).sortWithinPartitions(owner, *order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    whole = Window.partitionBy("_owner")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (placed.groupBy(F.col(owner).alias("_owner"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
            .select("_owner", "_part", F.min("_first").over(whole).alias("tree"), F.sum("_n").over(whole).alias("size"),
                    (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (placed.join(runs, (part == F.col("_part")) & F.col(owner).eqNullSafe(F.col("_owner")))
            .withColumn("low", F.col("_at") + F.col("_shift")).drop("_at", "_owner", "_part", "_shift"))


def _covers(node: Column, leaf: Column) -> Column:
    return (node["low"] <= leaf["low"]) & (leaf["low"] < node["high"])


def _parents(level: Column) -> Column:
    """The nodes above a bucket's sorted nodes: one for every ``ARITY`` of them, the last one for the rest."""
    runs = F.transform(F.sequence(F.lit(1), F.size(level), F.lit(ARITY)), lambda i: F.slice(level, i, F.lit(ARITY)))
    return F.transform(runs, lambda run: F.struct(
        F.get(run, F.lit(0))["low"].alias("low"), F.element_at(run, F.lit(-1))["high"].alias("high"),
        F.sha2(F.array_join(F.transform(run, lambda node: node["digest"]), ""), 256).alias("digest")))


def _grow(nodes: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The bands of all trees, lowest first: a bucket's levels (null above its tree's root), and its topmost node."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    bands: list[DataFrame] = []
    while not bands or ARITY ** (BAND * len(bands)) < largest:
        height = BAND * len(bands)
        member = F.struct("low", "high", "digest", *(carried if not bands else []))
        band = (nodes.groupBy("tree", "size", F.expr(f"low div {ARITY ** (height + BAND)}").alias("bucket"))
                .agg(F.sort_array(F.collect_list(member)).alias("level0")))
        for k in range(BAND):
            # a tree has a level above this one if this one has more than one node
            band = band.withColumn(f"level{k + 1}", F.when(F.col("size") > ARITY ** (height + k), _parents(F.col(f"level{k}"))))
        tops = [F.get(f"level{k}", F.lit(0)) for k in range(BAND, -1, -1)]
        top = F.coalesce(*[F.when(x.isNotNull(), F.struct(x["low"].alias("low"), x["high"].alias("high"), x["digest"].alias("digest"))) for x in tops])
        bands.append(band.withColumn("top", top).checkpoint())
        nodes = bands[-1].select("tree", "size", "top.*")
    return bands


def _steps(leaf: Column) -> Column:
    """What is hashed before and after a leaf's ancestor at each level of its bucket."""
    steps = []
    for k in range(BAND):
        joined = lambda inside: F.array_join(F.transform(F.filter(f"level{k}", inside), lambda x: x["digest"]), "")
        step = lambda parent: F.struct(
            joined(lambda x: (parent["low"] <= x["low"]) & (x["high"] <= leaf["low"])).alias("left"),
            joined(lambda x: (leaf["low"] < x["low"]) & (x["high"] <= parent["high"])).alias("right"))
        above = F.filter(f"level{k + 1}", lambda x: _covers(x, leaf))
        steps.append(F.coalesce(F.transform(above, step), F.array().cast(_STEPS)))
    return F.concat(*steps)


def _descend(bands: list[DataFrame], above: DataFrame, passed: list[str]) -> DataFrame:
    """The lowest nodes with the steps from each to the end of ``above``, which has (tree, bucket, proof) and ``passed`` for every root."""
    for i in range(len(bands) - 1, -1, -1):
        found = F.transform("level0", lambda leaf: F.struct(leaf.alias("node"), _steps(leaf).alias("steps")))
        below = (bands[i].withColumn("found", found).select("tree", "bucket", "found").join(above, ["tree", "bucket"])
                 .select("tree", "proof", *passed, F.explode("found").alias("found"))
                 .select("tree", *passed, "found.node.*", F.concat("found.steps", "proof").alias("proof")))
        above = below.withColumn("bucket", F.expr(f"low div {ARITY ** (BAND * i)}")).drop("low", "high", "digest") if i else below
    return above


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """Root, source roots and proofs of a dataset whose rows are given as digests.

    ``leaves`` needs (doc_id, source, leaf), with leaf as :func:`record_digest` gives it; a column ``presented`` may hold the digest of the row
    as it was received elsewhere, and other columns are ignored. Returns one row per input row: doc_id, leaf, subroot (of
    its source), root, proof (what to hash before and after the digest so far, step by step), folded_root (what the presented digest,
    or else the leaf, leads to) and verified (whether that is the root).

    Rows are ordered by doc_id within their source, nulls first, and by leaf where that is equal, so the order of the
    input does not matter and repeated rows are leaves of their own. A null source is one of its own and the first. The only row of a source
    is its root. An empty table has no root and gives no rows.
    """
    shared_root(leaves.sparkSession)
    presented = F.col("presented") if "presented" in leaves.columns else F.col("leaf")
    rows = leaves.select("source", "doc_id", F.col("leaf").alias("digest"), presented.alias("presented"))
    ranked = lambda rows, *order: _place(rows, *order).withColumn("high", F.col("low") + 1)
    trees = _grow(ranked(rows, "source", "doc_id", "digest"), ["doc_id", "presented"])
    roots = trees[-1].select(F.lit(0).alias("all"), F.col("tree").alias("of"), F.col("top.digest").alias("digest"))
    forest = _grow(ranked(roots, "all", "of"), ["of"])
    top = forest[-1].select("tree", "bucket", F.array().cast(_STEPS).alias("proof"), F.col("top.digest").alias("root"))
    above = _descend(forest, top, ["root"]).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("bucket"), "proof", "root", F.col("digest").alias("subroot"))
    return (_descend(trees, above, ["subroot", "root"])
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", fold(F.col("presented"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
