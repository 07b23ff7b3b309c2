"""Remove passages that occur more than once in a corpus, found by expanding a suffix tree over words.

The tree of all suffixes is expanded prefix by prefix, and only where a prefix is shared. The
first prefixes are short and sampled: of every window, the smallest run of a few words, so equal windows agree
on it. Suffixes in windows whose run occurs once lie under no internal node and are dropped.
The others are divided by the longer prefix of a whole window; a prefix that at least two
suffixes share is an internal node at that depth, and the union of its windows is the repeat.
Counts are combined before they are shuffled, so a passage in a third of all texts is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.words import Words, find_words, mix, row_sums, slices

WINDOW = 50
RUN = 8
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _runs(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position."""
    rolling = np.zeros(len(at), np.uint64)
    for k in range(size):
        rolling = rolling * _STEP + hashes[at + k]
    return mix(rolling)


def _windows(words: Words, hashes: np.ndarray, size: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window of a row begins, where its smallest run begins, and the hashes of all runs."""
    runs = _runs(hashes, np.arange(max(0, len(hashes) - run + 1)), run)
    row = words.row()
    begin = np.arange(max(0, len(hashes) - size + 1))
    begin = begin[row[begin] == row[begin + size - 1]]
    # 32 bits of the hash, then the position: of equal runs, the first
    least = (runs >> np.uint64(32) << np.uint64(32)) | np.arange(len(runs), dtype=np.uint64)
    width, wanted = 1, size - run + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    smallest = np.minimum(least[begin], least[begin + wanted - width]) & np.uint64(0xFFFFFFFF)
    return begin, smallest.astype(np.int64), runs


def _first_prefixes(size: int, run: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch["text"])
            _, smallest, runs = _windows(words, words.hashes(), size, run)
            at = np.unique(smallest)
            row = np.searchsorted(words.first, at, "right") - 1
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].cast(pa.int64()).take(pa.array(row)),
                                              "at": (at - words.first[row]).astype(np.int32), "prefix": runs[at].view(np.int64)})

    return find


def _offsets_of(column: pa.Array, words: Words) -> np.ndarray:
    """Word positions that a list column names for each row."""
    counts = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first[:-1], counts)


def _long_prefixes(size: int, run: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch["text"])
            hashes = words.hashes()
            begin, smallest, _ = _windows(words, hashes, size, run)
            shared = np.zeros(len(hashes) + 1, bool)
            shared[_offsets_of(batch["shared"], words)] = True
            at = begin[shared[smallest]]
            row = np.searchsorted(words.first, at, "right") - 1
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].cast(pa.int64()).take(pa.array(row)),
                                              "at": (at - words.first[row]).astype(np.int32), "prefix": _runs(hashes, at, size).view(np.int64)})

    return find


def _cut(size: int, carried: tuple[str, ...]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch["text"])
            n = len(words.starts)
            at = _offsets_of(batch["repeated"], words)
            edges = np.bincount(at, minlength=n + 1)[:n + 1] - np.bincount(at + size, minlength=n + 1)[:n + 1]
            kept = np.cumsum(edges[:n]) == 0
            starts, ends, row = words.starts[kept], words.ends[kept], words.row()[kept]
            # a word keeps the blank behind it if another kept word of its row follows
            follows = np.append(row[1:] == row[:-1], False)[:len(row)]
            data = words.data.copy()
            data[ends[follows]] = 0x20
            marks = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends + follows, minlength=len(data) + 1)
            inside = np.cumsum(marks[:-1]) > 0
            offsets = np.append(0, np.cumsum(inside))[words.offsets]
            text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].cast(pa.int64()), "n_words": np.diff(words.first),
                                              "n_removed": row_sums(~kept, words.first), "kept_text": text} | {c: batch[c] for c in carried})

    return cut


def remove_repeats(docs: DataFrame, size: int = WINDOW, run: int = RUN, carried: tuple[str, ...] = ()) -> DataFrame:
    """Take out every word inside a window of ``size`` words that also starts anywhere else in the corpus.

    ``docs`` needs (doc_id, text); other columns are ignored. Returns one row per input row:
    doc_id, n_words, n_removed, kept_text (the other words, joined by one space) and the ``carried`` columns of ``docs`` as they are. All
    occurrences go, the first included. Texts with fewer words than a window, null and empty ones
    lose nothing. Rows that repeat a doc_id count as occurrences, and lose what any of them repeats.
    """
    texts = docs.select("doc_id", "text", *[c for c in carried if c != "text"])
    # both joins to the texts are the same outer join, so that one shuffle of the texts serves them
    found = texts.mapInArrow(_first_prefixes(size, run), "doc_id long, at int, prefix long")
    for name, next_step in (("shared", _long_prefixes(size, run)), ("repeated", None)):
        nodes = found.groupBy("prefix").agg(F.count("*").alias("suffixes")).where("suffixes > 1").select("prefix")
        below = found.join(nodes, "prefix").groupBy("doc_id").agg(F.collect_list("at").alias(name))
        marked = texts.join(below, "doc_id", "left")
        if next_step:
            found = marked.mapInArrow(next_step, "doc_id long, at int, prefix long")
    schema = T.StructType.fromDDL("doc_id long, n_words long, n_removed long, kept_text string")
    return marked.mapInArrow(_cut(size, carried), T.StructType([*schema, *[docs.schema[c] for c in carried]]))
