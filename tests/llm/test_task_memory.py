"""Memory that a task needs for stretches of text, however many of them it reads."""

from __future__ import annotations

import tracemalloc
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from orderlake.llm import ngram_trie, pair_bpe
from orderlake.llm.queries import tokenizer_file


def made_up_batch(megabytes: int) -> pa.RecordBatch:
    """Texts of 100,000 bytes made up for these tests from random short words."""
    rng = np.random.default_rng(11)
    words = rng.choice(["a", "of", "the", "to", "and", "in"], (megabytes * 10, 40_000))
    texts = [" ".join(row)[:100_000] for row in words]
    return pa.RecordBatch.from_pydict({"doc_id": np.arange(len(texts)), "text": texts, "held_out": np.zeros(len(texts), bool)})


def peak(parts: Iterable[object]) -> float:
    """Megabytes in use at most while all parts are made, one after the other."""
    tracemalloc.start()
    for part in parts:
        del part
    most = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return most


def test_packing_n_grams_holds_one_stretch_at_a_time():
    batch = made_up_batch(24)
    one, three = (peak(ngram_trie._each_stretch(ngram_trie._pack, 3, 16)(iter([batch.slice(0, rows)]))) for rows in (80, 240))
    assert three < 1.05 * one


class Docs:
    """Hands out the function that a job would run in its tasks."""

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


def test_encoding_lays_out_a_few_texts_at_a_time():
    path = tokenizer_file("word_bpe_49k.json")
    pair_bpe.encoder(path)
    assert peak(pair_bpe.encode_texts(Docs(), path)(iter([made_up_batch(12)]))) < 110
