"""Prepare a training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before it kept and returns documents again;
the last one returns their token ids. ``run`` stores each result as Parquet in the session's shared folder, so a
stage that fails or loses executors starts from stored input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import mixing, near_duplicates, pair_bpe, repeats, repetition
from orderlake.llm.queries import tokenizer_file
from orderlake.plans.lake import new_run_folder


ROW = "_row"


def _keyed(docs: DataFrame, *beside: str) -> DataFrame:
    """Each document as one value ``ROW``, beside the columns named and a key in place of its doc_id.

    The key is never null, and equal only where doc_id and text are. As the document is packed, none of its columns can clash with a stage's own.
    """
    key = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull())
    return docs.select(key.alias("doc_id"), *beside, F.struct(*[c for c in docs.columns if c != "text" or "text" not in beside]).alias(ROW))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much, and so those with a null, empty or blank text."""
    kept = repetition.repetition_rules(_keyed(docs, "text")).where("kept").select("doc_id")
    return _keyed(docs).join(kept, "doc_id", "left_semi").select(f"{ROW}.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, null ids last, and one of its rows if it is repeated.

    Texts without words are near duplicates of nothing and stay.
    """
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicates(_keyed(docs, "text")).groupBy("doc_id").agg(F.min("component_id").alias("group"), F.count("*").alias("rows"))
    ids = keyed.select("doc_id", F.col(f"{ROW}.doc_id").alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "doc_id", "rows"))
    kept = groups.join(ids, "doc_id").groupBy("group").agg(first.alias("first")).select("first.doc_id", "first.rows").checkpoint()
    # only repeated rows are brought together
    single = keyed.join(kept.where("rows = 1"), "doc_id", "left_semi")
    repeated = keyed.join(kept.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated).select(f"{ROW}.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that recur in the corpus out of the texts.

    A document that consists of such passages alone stays, with an empty text. One that loses nothing keeps its text as it is, null or not.
    """
    cut = repeats.remove_repeats(_keyed(docs, "text"), carried=("text", ROW))
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")),
               "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col(f"{ROW}.n_chars")) if "n_chars" in docs.columns else None}
    return cut.select(*[changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(ROW)[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources have their target weights. Those without words give nothing to the mix, whether they stay or not."""
    copies = mixing.mix_sources(_keyed(docs, "text", "source")).where("copies > 0").select("doc_id", "source", "copies").distinct()
    keyed = _keyed(docs)
    same = (keyed["doc_id"] == copies["doc_id"]) & keyed[ROW]["source"].eqNullSafe(copies["source"])
    return keyed.join(copies, same).select(ROW, F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(f"{ROW}.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to; a null text is empty."""
    return pair_bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
