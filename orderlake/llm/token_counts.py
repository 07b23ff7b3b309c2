"""Count the tokens of every text with a public tokenizer, without making its ids.

In a byte-pair model whose pieces hold blanks only at their front, no token reaches from one
blank-separated stretch into the next. A text then has as many tokens as its pre-tokens (each
a stretch with the blanks before it). Each task counts the pieces of every distinct pre-token
once and joins the counts to its documents' pre-tokens by dictionary code. The join stays
inside the task, so nothing is shuffled and memory is bounded by the text worked on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import slices, text_bytes

CONTEXT_TOKENS = 4096
_SLICE_BYTES = 16 << 20
_BLANK = "▁"  # a space as pieces write it
_SPACE = 0x20


@cache
def _tokenizer(path: str):
    """The tokenizer in a sentencepiece file, and whether texts can be counted by pre-token."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    inner = any(_BLANK in model.id_to_piece(i).lstrip(_BLANK) for i in range(model.vocab_size()))
    keeps_blanks = "".join(model.encode(" a  b ", out_type=str)) == " a  b ".replace(" ", _BLANK).join([_BLANK, ""])
    return model, keeps_blanks and not inner


def _pretokens(data: np.ndarray, offsets: np.ndarray, split: bool) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens without their first blank, which the tokenizer puts before any text, and each one's row."""
    cut = np.zeros(len(data), bool)
    if split:
        blank = data == _SPACE
        sign = _BLANK.encode()  # in a text, it also counts as a blank
        blank[2:] |= (data[:-2] == sign[0]) & (data[1:-1] == sign[1]) & (data[2:] == sign[2])
        cut[1:] = (data[1:] == _SPACE) & ~blank[:-1]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = False
    at = np.flatnonzero(cut)
    starts = np.sort(np.concatenate([offsets[:-1], at + 1]), kind="stable")
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(at, offsets)) + 1)
    packed = np.append(starts - np.searchsorted(at, starts), len(data) - len(at))
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(packed), pa.py_buffer(data[~cut])), row


def _count(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, split = _tokenizer(path)
        for batch in slices(batches, "text", _SLICE_BYTES):
            data, offsets = text_bytes(batch["text"])
            words, row = _pretokens(data, offsets, split)
            coded = words.dictionary_encode()
            # an empty pre-token is a blank at the end of a text: one piece
            pieces = np.array([len(ids) or 1 for ids in model.encode(coded.dictionary.to_pylist(), num_threads=1)], np.int64)
            n_tokens = np.bincount(row, pieces[coded.indices.to_numpy()], len(batch)).astype(np.int64)
            n_bytes = np.diff(offsets)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].cast(pa.int64()), "n_bytes": n_bytes,
                                              "n_tokens": np.where(n_bytes > 0, n_tokens, 0)})

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens of every whole text under the sentencepiece model at ``model_path``.

    ``docs`` needs (doc_id, text); other columns are ignored. Returns one row per input row:
    doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens). A null or
    empty text has no bytes and no tokens. Executors read the model from the same path.
    """
    counted = docs.select("doc_id", "text").mapInArrow(_count(model_path), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
