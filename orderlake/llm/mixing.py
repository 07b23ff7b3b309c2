"""Mix the documents of many sources to target weights by thresholds on a hash, without sorting.

Every document has a fixed pseudo-random position in its source. A source takes all
documents some whole number of times and once more those up to a threshold position, chosen so that
the words taken meet the source's budget. Thresholds come from nested histograms: words
are summed by source and position bucket, and only the bucket in which the budget runs out
is divided again. A histogram has at most 2**BUCKET_BITS rows per source, however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.lake import shared_root

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 5  # 60 bits of the hash
WORD = r"[^\x20\x09-\x0D]+"


def _top_bits(level: int) -> Column:
    """The leading bits of a document's position that histograms down to ``level`` tell apart."""
    return F.shiftrightunsigned("position", 64 - BUCKET_BITS * level) if level else F.lit(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give: (source, source_size, target).

    Sources in code point order, null last, have the ``weights`` in turn and share the size of
    the whole corpus. No target exceeds ``max_repeats`` times its source; what is above goes to
    the others by weight. In the end each source has the smaller of its limit and its weight
    times one common level, which follows from running sums over the sources in the order in
    which they reach their limits.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
            .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            # the first source that stays under its limit sets the level of all that follow
            .withColumn("open", F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                                       F.struct(F.row_number().over(by_limit).alias("nth"), F.col("level").alias("level"))))
            .withColumn("level", F.min("open").over(everything)["level"])
            .select("source", "source_size", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), "limit").alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` needs (doc_id, text, source); other columns are ignored. Returns one row per input
    row: doc_id, source, size (words; a null or blank text has none), source_size, target (words
    wanted of its source), copies (0 to ``max_repeats``) and taken = copies * size. A null source
    is a source of its own. The position depends on doc_id alone, so reruns agree and rows that
    repeat a doc_id are taken together. An empty table gives an empty mix.
    """
    shared_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id").alias("position")).checkpoint()
    # whole rounds take every document; the last, partial one has a budget below the source's size
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = (source_targets(sizes, weights, max_repeats).withColumn("rounds", rounds)
               .withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size")).checkpoint())

    edge = targets.select(F.col("source").alias("of"), "budget", F.lit(0).cast("long").alias("edge"))
    for level in range(LEVELS):
        histogram = (sizes.join(edge, F.col("source").eqNullSafe(F.col("of")) & (_top_bits(level) == F.col("edge")))
                     .groupBy("of", "budget", _top_bits(level + 1).alias("edge")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("edge"))
        edge = (histogram.withColumn("upto", upto).where("upto > budget").groupBy("of")
                .agg(F.min(F.struct("edge", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"), "words")).alias("first"))
                .select("of", "first.*"))
        if level < LEVELS - 1:
            edge = edge.drop("words")

    # what is left at the edge is one position: take it if that comes nearer to the budget
    last = F.when(2 * F.col("budget") >= F.col("words"), F.col("edge")).otherwise(F.col("edge") - 1)
    plan = (targets.drop("budget").join(edge.select("of", last.alias("last")), F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of"), "source_size", "target", "rounds", "last")
            .checkpoint())  # stored, so that the join below can split the documents of a large source over tasks
    copies = F.col("rounds") + F.coalesce((_top_bits(LEVELS) <= F.col("last")).cast("long"), F.lit(0))
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))
