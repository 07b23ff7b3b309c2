"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it has had before.

Rolling hashes extend every word window by one word at a time. A window of n + 1 words
can only be repeated where both of its n-word windows are, so only the shortest length
looks at every window; the longer ones follow up what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import find_words, mix, row_sums, slices, span_hashes

#: Largest share of a text's characters inside n-grams that repeat earlier ones, by n (published web-text filtering limits).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 50
SHORT_WINDOW = 3
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "dup_line_chars long, " + ", ".join(f"dup_{n}gram_chars long" for n in NGRAM_LIMITS))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.concatenate([[True], twice[1:] != twice[:-1]])]
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def repeated_windows(hashes: np.ndarray, row: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the words inside windows that occur twice or more in their row.

    The shortest length covers every such window, the longer ones all but the first of each kind.
    """
    at = np.arange(max(0, len(hashes) - shortest + 1))
    at = at[row[at] == row[at + shortest - 1]]
    rolling = mix(row[at].astype(np.uint64) + np.uint64(1))
    for k in range(shortest - 1):
        rolling = rolling * _STEP + hashes[at + k]
    for n in range(shortest, longest + 1):
        rolling = rolling * _STEP + hashes[at + n - 1]
        twice = repeated(mix(rolling))
        at, rolling = at[twice], rolling[twice]
        shown = at
        if n > shortest:
            later = np.ones(len(at), bool)
            later[np.unique(rolling, return_index=True)[1]] = False
            shown = at[later]
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, shown, 1)
        np.add.at(edges, shown + n, -1)
        yield n, np.cumsum(edges[:-1]) > 0
        longer = at + n < len(hashes)
        longer[longer] = row[at[longer] + n] == row[at[longer]]
        at, rolling = at[longer], rolling[longer]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = find_words(batch["text"])
        rows = len(batch)
        row = words.row()
        # characters: every byte but those that continue a UTF-8 sequence
        chars_to = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        chars = chars_to[words.ends] - chars_to[words.starts]
        symbols_to = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
        out = {"doc_id": batch["doc_id"], "n_words": np.diff(words.first), "word_chars": row_sums(chars, words.first),
               "n_symbols": symbols_to[words.offsets[1:]] - symbols_to[words.offsets[:-1]]}

        breaks = np.flatnonzero(words.data == 10)
        starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
        starts = starts[starts < len(words.data)]
        line_row = np.searchsorted(words.offsets, starts, "right") - 1
        ends = np.append(starts[1:], len(words.data))[:len(starts)]  # a stretch of empty texts has no lines
        ends = ends - (words.data[ends - 1] == 10)
        word_at = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
        some = word_at[0] < word_at[1]
        starts, ends, line_row = starts[some], ends[some], line_row[some]
        keys = mix(span_hashes(words.data, starts, ends) + mix(line_row.astype(np.uint64) + np.uint64(1)))
        _, first_at = np.unique(keys, return_index=True)
        again = np.ones(len(keys), bool)
        again[first_at] = False
        chars_before = np.concatenate([[0], np.cumsum(chars)])
        line_chars = (chars_before[word_at[1]] - chars_before[word_at[0]])[some]
        out["n_dup_lines"] = np.bincount(line_row[again], minlength=rows)
        dup_line_chars = np.bincount(line_row[again], line_chars[again], minlength=rows).astype(np.int64)

        for n, covered in repeated_windows(words.hashes(), row, SHORT_WINDOW, max(NGRAM_LIMITS)):
            if n == SHORT_WINDOW:
                out["n_repeat_words"] = row_sums(covered, words.first)
                out["dup_line_chars"] = dup_line_chars
            if n in NGRAM_LIMITS:
                out[f"dup_{n}gram_chars"] = row_sums(chars * covered, words.first)
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) if isinstance(v, np.ndarray) else v.cast(pa.int64()) for k, v in out.items()})


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Measure the repetition of every text and decide whether to keep the document.

    ``docs`` needs (doc_id, text); other columns are ignored. Returns one row per input row,
    repeated rows included: counts of words, their characters, symbols, repeated lines and
    repeated 3-word windows, the characters inside lines and n-grams that repeat earlier ones, ``base_failed``
    (too short, or over half of the words repeated) and ``kept``. A null, empty or blank text
    has zero counts and is not kept.
    """
    measured = docs.select("doc_id", "text").mapInArrow(_measure, _SCHEMA)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = F.col("dup_line_chars") <= LINE_LIMIT * F.col("word_chars")
    for n, limit in NGRAM_LIMITS.items():
        fine &= F.col(f"dup_{n}gram_chars") <= limit * F.col("word_chars")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & fine)
