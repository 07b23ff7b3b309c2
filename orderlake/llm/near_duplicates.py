"""Near-duplicate documents: fast similarity sketches, banding and exact verification on whole shingle sets.

A sketch has a fixed number of coordinates. In each round every shingle is thrown into one
random bin and the smallest value of the earliest round stays; rounds end once no bin is empty,
which a large set reaches in a few rounds, and the last rounds fill one bin each for certain.

Copies of one text share one representative. Representatives that agree in a band meet in a
bucket, where all are compared with the bucket's smallest document. That joins most of a large family
in linear work. Where a bucket still holds several components, its family is compared in a grid of
bounded blocks: documents outside of the family's largest component against all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import find_words, mix, slices
from orderlake.operators.graph import smallest_reachable
from orderlake.plans.lake import shared_root

BANDS = 48
BLOCK = 128  # documents on either side of a block of comparisons
MISS = 1e-6  # chance that a pair just similar enough shares no band
_STEP = np.uint64(0xD6E8FEB86659FD93)
_EMPTY = np.uint64(2**64 - 1)


def band_rows(percent: int) -> int:
    """The most coordinates per band with which pairs of that similarity still meet almost surely."""
    return max(r for r in range(1, 20) if r == 1 or (1 - (percent / 100) ** r) ** BANDS <= MISS)


def shingles(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles; a shorter text is one shingle."""
    words = find_words(column, lower=True)
    hashes, first = words.hashes(), words.first
    rolling = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolling = rolling * _STEP + hashes[k:k + len(rolling)]
    rolling = mix(rolling)
    out = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= size:
            out.append(np.unique(rolling[begin:end - size + 1]))
        else:
            whole = np.full(min(1, end - begin), end - begin, np.uint64)
            for h in hashes[begin:end]:
                whole = whole * _STEP + h
            out.append(mix(whole))
    return out


def sketch(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of coordinates per set; two sets agree in a coordinate with their Jaccard similarity. Empty sets stay empty."""
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bins = np.full(len(sets) * coordinates, _EMPTY)
    for i in range(2 * coordinates):
        if not len(elements):
            break
        thrown = mix(elements + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64))
        to = ((thrown >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64) if i < coordinates else i - coordinates
        np.minimum.at(bins, row * coordinates + to, np.uint64(i << 32) | (thrown & np.uint64(0xFFFFFFFF)))
        left = (bins.reshape(len(sets), coordinates) == _EMPTY).any(axis=1)[row]
        elements, row = elements[left], row[left]
    return bins.reshape(len(sets), coordinates)


def _ids(batch: pa.RecordBatch) -> pa.Array:
    return batch["doc_id"].cast(pa.int64())


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values.view(np.int64)))


def _sketches(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingles(batch["text"], size)
            lengths = np.array([len(s) for s in sets])
            to = np.append(0, np.cumsum(lengths))
            elements = np.concatenate(sets)
            prints = []
            for seed in (1, 2):
                total = np.append(np.uint64(0), np.cumsum(mix(elements ^ np.uint64(seed))))
                prints.append((total[to[1:]] - total[to[:-1]]).view(np.int64))
            coordinates = sketch(sets, BANDS * rows).reshape(len(sets), BANDS, rows)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for k in range(rows):
                keys = mix(keys * _STEP + coordinates[:, :, k])
            yield pa.RecordBatch.from_arrays([_ids(batch), pa.array(lengths), *map(pa.array, prints), _lists(keys[lengths > 0].ravel(), BANDS * (lengths > 0))],
                                             ["doc_id", "n_shingles", "print1", "print2", "bands"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingles(batch["text"], size)
            yield pa.RecordBatch.from_arrays([_ids(batch), _lists(np.concatenate(sets), np.array([len(s) for s in sets]))], ["doc_id", "shingles"])

    return run


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the (a, b) pairs whose whole shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b") - shared).alias("all"))
            .where(100 * F.col("shared") >= percent * F.col("all")).select("a", "b"))


def _linked_components(percent: int):
    """Component pairs that a link joins, in a block of outside documents and members of their family."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        lists = block["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        component, outside = block["component"].to_numpy(), block["outside"].to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        values, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((outside.sum(), (~outside).sum()), np.float32)
        for begin in range(0, len(values), 8192):
            a, b = np.searchsorted(column, [begin, begin + 8192])
            part = np.zeros((len(sizes), 8192), np.float32)
            part[row[a:b], column[a:b] - begin] = 1
            shared += part[outside] @ part[~outside].T
        union = sizes[outside][:, None] + sizes[~outside][None, :] - shared
        a, b = np.nonzero(100 * shared.astype(np.float64) >= percent * union)
        found = np.unique(np.stack([component[outside][a], component[~outside][b]]), axis=1)
        found = found[:, found[0] != found[1]]
        return pa.table({"a": found[0], "b": found[1]})

    return run


def links_across(shared: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that meet in a bucket: pairs (a, b) of component labels.

    ``shared`` has (band, doc_id, first) of all buckets with more than one document.
    """
    labelled = shared.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    left = labelled.join(split, "band").select("doc_id", "first", "component").checkpoint()
    family = smallest_reachable(left.select("doc_id", "first")).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = left.select("doc_id", "component").distinct().join(family, "doc_id")
    parts = members.groupBy("family", "component").count()
    sizes = parts.groupBy("family").agg(F.sum("count").alias("n"), F.max(F.struct("count", "component"))["component"].alias("main"), F.max("count").alias("most")) \
        .where("n > 2")  # a family of two has been compared
    blocks = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("most")) / BLOCK)
    members = members.join(sizes.select("family", "main", blocks[0].alias("rows"), blocks[1].alias("columns")), "family").join(sets, "doc_id")
    own = [F.pmod(F.xxhash64("doc_id"), F.col(k)) for k in ("rows", "columns")]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(k) - 1)) for k in ("rows", "columns")]
    inside = members.select("family", own[0].alias("row"), every[1].alias("column"), "component", "shingles", F.lit(False).alias("outside"))
    outside = (members.where("component != main")
               .select("family", every[0].alias("row"), own[1].alias("column"), "component", "shingles", F.lit(True).alias("outside")))
    return inside.unionByName(outside).groupBy("family", "row", "column").applyInArrow(_linked_components(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of lower-cased word shingles have a similarity of ``percent`` or more.

    ``docs`` needs (doc_id, text); other columns are ignored. Returns one row per input row:
    doc_id, n_shingles (size of the set), component_id (smallest doc_id that links lead to, the
    document itself included) and kept (whether it is that document). A text shorter than a shingle
    is one shingle; a null, empty or blank one has none, links with nothing and is kept. Rows that
    repeat a doc_id are taken as one document. An empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    rows = band_rows(percent)
    sketches = texts.mapInArrow(_sketches(shingle_words, rows), "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>").checkpoint()
    prints = ["print1", "print2", "n_shingles"]
    # stored, so that the last join can split a large group of copies over tasks
    classes = sketches.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("copy_of")).checkpoint()
    bands = (classes.select(F.col("copy_of").alias("doc_id")).join(sketches.select("doc_id", "bands"), "doc_id")
             .select("doc_id", F.explode("bands").alias("band")))
    buckets = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    shared = bands.join(buckets.select("band", "first"), "band").checkpoint()
    sets = texts.join(shared.select("doc_id").distinct(), "doc_id").mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>").checkpoint()

    pairs = shared.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = similar_pairs(pairs, sets, percent).checkpoint()
    components = smallest_reachable(links).withColumnRenamed("node", "doc_id")
    links = links.unionByName(links_across(shared, components, sets, percent))
    components = smallest_reachable(links).withColumnRenamed("node", "copy_of")
    return (sketches.drop("bands").join(classes, prints, "left").join(components, "copy_of", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "copy_of", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
