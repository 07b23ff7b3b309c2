"""Corpus operators against brute-force versions on small made-up texts, with nulls, ties, repeats and clashing columns."""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import mixing, near_duplicates, ngram_trie, pair_bpe, repeats, repetition, token_counts, vector_search, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, word string"


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    words = np.array(["ab", "cd", "é", "Xy", "it's", "12", "zz.", "漢字", "q", "#"])
    base = [" ".join(f"{w}{rng.integers(400)}" for w in rng.choice(words, 120)) for _ in range(12)]
    near = [b.replace(b.split()[60], "changed", 1) for b in base[:4]]
    shared = base[0].split()[10:70]
    return [None, "", " \n\t ", "one", "two words", "▁ a  b ", "aaaa aaa a", "x<|endoftext|>y", *base, *near, base[1], base[1].upper(),
            " ".join(["left", *shared, "right"]), "\n".join(["the same line of text here"] * 40), "long " * 30_000]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "c"][i % 4], None, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_repetition_counts(docs, texts):
    for i, row in by_id(repetition.repetition_rules(docs)).items():
        words = WORD.findall(texts[i] or "")
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(runs)
        inside = {k + d for k, r in enumerate(runs) if often[r] > 1 for d in range(3)}
        lines = [x for x in (texts[i] or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))
        assert not (row.base_failed and row.kept)


def test_near_duplicate_groups(docs, texts):
    low = {i: i + 32 for i in range(65, 91)}
    sets = []
    for t in texts:
        words = WORD.findall((t or "").translate(low))
        sets.append({tuple(words[k:k + 3]) for k in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = by_id(near_duplicates.near_duplicates(docs, 3, 85))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_repeated_windows_are_removed(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    often = collections.Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    for i, row in by_id(repeats.remove_repeats(docs, 35)).items():
        gone = {k + d for k in range(len(words[i]) - 34) if often[tuple(words[i][k:k + 35])] > 1 for d in range(35)}
        assert (row.n_words, row.n_removed) == (len(words[i]), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(words[i]) if k not in gone)


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r["size"] for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(t <= 3 * n for t, n in targets.values())
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_sources_come_near_their_targets(spark):
    """Targets by sharing out the words one limit after another, and sources within one document of them."""
    rng = np.random.default_rng(4)
    sizes = {None: 40, "a": 30, "b": 700, "c": 500, "d": 5, "Z": 0, "é": 260}
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 90) if s != "Z" else 0)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(max(1, n)))]
    words = collections.Counter()
    for _, text, source in rows:
        words[source] += len(text.split())
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(words.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 3 * words[s]}
        target |= {s: 3 * words[s] for s in full} if full else {s: weight[s] * level for s in free}
        left -= sum(3 * words[s] for s in full)
        free = free - full if full else set()
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for s in order:
        mine = [r for r in got if r.source == s]
        assert all(r.target == pytest.approx(target[s]) and r.source_size == words[s] for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= max(r["size"] for r in mine) / 2 + 1e-6


@needs_tokenizers
def test_tokenizers_agree(docs, texts):
    import sentencepiece
    from tokenizers import Tokenizer

    bpe, pieces = (os.path.join(TOKENIZERS, name) for name in ("word_bpe_49k.json", "piece_bpe_32k.model"))
    library, counter = Tokenizer.from_file(bpe), sentencepiece.SentencePieceProcessor(model_file=pieces)
    encoded, counted = by_id(pair_bpe.encode_texts(docs, bpe)), by_id(token_counts.count_tokens(docs, pieces))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (encoded[i].ids, encoded[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
        assert counted[i].n_tokens == len(counter.encode(text or ""))


def test_pages_survive_archives(spark):
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, None), (2, ""), (3, "a"), (4, "a"), (5, "x WARC/1.0\r\n y"), (6, record * 3 + "é"), (7, "WARC/1.0\r\nContent-Length: 9999\r\n\r\n"), (8, "a")]
    frame = spark.createDataFrame([(i, "http://x/ \r\nWARC/1.0\r\n", h) for i, h in pages], "page_id long, url string, html string").coalesce(1)
    last = {h or "": i for i, h in pages}
    for row in warc.archive(frame).collect():
        html = dict(pages)[row.page_id] or ""
        first = last[html]
        assert tuple(row) == (row.page_id, len(html.encode()), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
                              "response" if first == row.page_id else "revisit", None if first == row.page_id else first)
    assert warc.archive(frame).count() == len(pages)


def test_search_equals_brute_force(spark):
    vectors = np.random.default_rng(3).integers(-3, 4, (900, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (1000, None), (1001, []), (1002, [1, None, 1, 1, 1, 1])], "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in vector_search.search_vectors(frame, F.col("vec_id") % 50 == 0).collect())
    expected = []
    for q in range(0, 900, 50):
        scores = vectors @ vectors[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == expected


def test_word_pairs_predict_held_out_texts(spark):
    rng = np.random.default_rng(1)
    follows = rng.permutation(200)
    rows = []
    for i in range(300):
        word, words = int(rng.integers(200)), []
        for _ in range(50):
            words.append(f"w{word}")
            word = int(follows[word]) if rng.random() < 0.9 else int(rng.integers(200))
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, "never seen")]
    got = ngram_trie.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0).collect()
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in got if r.doc_id >= 300} == {300: (1, 1), 301: (3, 3)}


def test_equal_stretches_share_their_answers(spark):
    """Each of the four tasks has one text, and all texts are equal; three of them are learned from."""
    docs = spark.range(0, 4, 1, 4).select(F.col("id").alias("doc_id"), F.lit("a b A").alias("text"))
    counts, total = {"a": 6, "b": 3, "end": 3}, 12
    base = {t: (c + 0.1) / (total + 0.1 * 4) for t, c in counts.items()}
    pairs = [("a", 3, 3, 1), ("b", 3, 6, 2), ("a", 3, 3, 1), ("end", 3, 6, 2)]  # token, pair count, context count, successors
    score = sum(np.log10((n - 0.75) / c + 0.75 * kinds / c * base[t]) for t, n, c, kinds in pairs)
    got = ngram_trie.score_texts(docs, F.col("doc_id") == 3, order=2).collect()
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(i, i == 3, 4, 4, 12) for i in range(4)]
    assert all(abs(r.base_score - sum(np.log10(base[t]) for t, *_ in pairs)) < 1e-9 and abs(r.score - score) < 0.01 for r in got)


def test_scores_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = ngram_trie.score_texts(docs, F.lit(True)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in got) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert ngram_trie.score_texts(docs.limit(0), F.lit(False)).count() == 0


@needs_tokenizers
def test_stages_take_effect_and_accept_no_rows(spark, docs):
    for frame in (docs, docs.limit(0)):
        kept = frame
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, "").checkpoint()
            assert kept.columns == docs.columns
        assert corpus_pipeline.encode(spark, kept, "").count() == kept.count() <= 3 * frame.count()
