"""Trie scores against a plain model of the same order in Python."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import ngram_trie


class Plain:
    """Interpolated absolute discounting without quantised numbers."""

    def __init__(self, texts, order):
        self.order, self.counts = order, collections.defaultdict(collections.Counter)
        self.single = collections.Counter(w for t in texts for w in [*t, "</s>"])
        for t in texts:
            whole = ["<s>", *t, "</s>"]
            for j in range(1, len(whole)):
                for k in range(1, order):
                    if j - k >= 0:
                        self.counts[tuple(whole[j - k:j])][whole[j]] += 1

    def probability(self, context, word):
        if not context:
            return (self.single[word] + 0.1) / (self.single.total() + 0.1 * (len(self.single) + 1))
        shorter, seen = self.probability(context[1:], word), self.counts.get(context)
        if seen is None:
            return shorter
        return max(seen[word] - 0.75, 0) / seen.total() + 0.75 * len(seen) / seen.total() * shorter

    def score(self, text):
        whole = ["<s>", *text, "</s>"]
        return sum(np.log10(self.probability(tuple(whole[max(0, j - self.order + 1):j]), whole[j])) for j in range(1, len(whole)))


def made_up_texts(n):
    rng = np.random.default_rng(6)
    return [[f"w{int(x)}" for x in np.minimum(rng.geometric(0.15, rng.integers(0, 40)), 30)] for _ in range(n)]


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_are_close_to_those_of_a_plain_model(spark, order):
    texts = made_up_texts(300)
    plain = Plain([t for i, t in enumerate(texts) if i % 10], order)
    docs = spark.createDataFrame([(i, " ".join(t).upper() if i % 3 else " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3).checkpoint()
    for r in ngram_trie.score_texts(docs, F.col("doc_id") % 10 == 0, order).collect():
        assert r.score == pytest.approx(plain.score(texts[r.doc_id]), abs=0.005 * r.n_tokens)
        assert r.base_score == pytest.approx(sum(np.log10(plain.probability((), w)) for w in [*texts[r.doc_id], "</s>"]))


def test_probabilities_after_a_context_add_up_to_at_most_one():
    rng = np.random.default_rng(8)
    columns = [rng.integers(1, 9, 5000).astype(np.uint64), rng.geometric(0.05, 5000).astype(np.uint32), rng.integers(1, 60, 5000).astype(np.uint32)]
    parts = ngram_trie.build(columns, np.ones(5000, np.int64))
    levels, _ = ngram_trie._levels(columns)
    for k in (1, 2):
        spent = np.bincount((levels[k] >> np.uint64(32)).astype(np.int64), ngram_trie._VALUES[parts[f"probabilities{k}"]])
        whole = spent + ngram_trie._VALUES[parts[f"weights{k - 1}"]]
        assert (whole <= 1 + 1e-12).all() and (whole > 10 ** (-1 / ngram_trie._STEPS)).all()  # no more than one step is lost


def test_order_has_to_leave_a_context(spark):
    with pytest.raises(ValueError):
        ngram_trie.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True), 1)
