"""Exact deduplication against everything seen before, by a stored index of text digests.

The index is a table in buckets by digest, sorted inside each. A new batch is reduced to one row per digest, meets
the index bucket by bucket in a sort-merge anti-join that does not move the index, and what is left is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.lake import new_run_folder, shared_root

BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with each run of blanks written as one space; a null text is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), 256)


class DigestIndex:
    """The digests under ``folder`` with the doc_id that stays for each; new if there are none yet.

    ``buckets`` counts only for a new index, and is the session's number of shuffle partitions by default; choose it so that a bucket of
    the index at its full size fits a task. An index takes one batch at a time.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, buckets: int | None = None):
        shared_root(spark)
        self.spark = spark
        self.folder = (folder or new_run_folder(spark, "digest-index")).rstrip("/")
        settings = f"{self.folder}/settings"
        try:
            self.buckets = spark.read.parquet(settings).first()["buckets"]
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.parquet(settings)
        self.table = f"digest_index_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{self.folder}/digests'")

    def read(self) -> DataFrame:
        """(text_sha256, keep_id) of every text seen so far."""
        return self.spark.table(self.table)

    def unseen(self, groups: DataFrame) -> DataFrame:
        """Those rows of ``groups`` whose text_sha256 is not in the index."""
        return groups.join(self.read().hint("merge"), "text_sha256", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch against itself and all batches before it, and remember its texts.

        ``docs`` needs (doc_id, text); other columns are ignored. Returns one row per input row: doc_id, keep_id (of
        the row that stays: the smallest doc_id of the first batch that had the text), group_size (rows of this batch with the text), kept
        and text_sha256. Texts that differ only in runs of blanks are equal; null, empty and missing texts are, too.
        A null doc_id stays only if all of its group are null. Rows that repeat the doc_id that stays are all kept. Adding a
        batch again, as after a failure, gives the same rows and leaves the index as it is.
        """
        digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest("text").alias("text_sha256")).checkpoint()
        groups = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).checkpoint()
        # one task per bucket, so that a batch adds one file to each
        new = self.unseen(groups).select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256")
        new.write.insertInto(self.table)
        # stored, so that the join below can split a large group of copies over tasks
        known = groups.select("text_sha256", "group_size").join(self.read(), "text_sha256").checkpoint()
        return (digests.join(known, "text_sha256")
                .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
