"""Corpus jobs over a folder of tables: each reads its whole table and returns one row per document, page or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import digest_index, fill_in_middle, mixing, near_duplicates, ngram_trie, pair_bpe, repeats, repetition, token_counts, vector_search, warc


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    return pair_bpe.digest_texts(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document loses because a window of 35 words recurs in the corpus, and a digest of the rest."""
    return (repeats.remove_repeats(table(spark, base_dir, "documents"), size=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def find_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 % similarity of three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, base_dir, "documents"), shingle_words=3, percent=85)


def judge_repetition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return repetition.repetition_rules(table(spark, base_dir, "documents"))


def mix_to_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document enter a mix in which the sources have target weights."""
    return mixing.mix_sources(table(spark, base_dir, "documents")).drop("source", "copies")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as its WARC record was read back: size, digest, and the page it repeats."""
    return warc.archive(table(spark, base_dir, "pages"))


def search_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches by inner product for every 50th vector, on components in steps of 1/256."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    steps = (table(spark, base_dir, "embeddings").where(F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
             .select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")))
    return vector_search.search_vectors(steps, F.col("vec_id") % 50 == 0)


def score_with_trie(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probability of every document under a model of three words that a fixed tenth of them is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return ngram_trie.score_texts(table(spark, base_dir, "documents"), held_out)


def move_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example by lines, and the text rebuilt from it, as digests."""
    moved = fill_in_middle.fill_in_middle(table(spark, base_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def drop_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for each text, blanks aside, by a new digest index of the whole table."""
    return digest_index.DigestIndex(spark).add(table(spark, base_dir, "documents"))
