"""Stages of corpus preparation on repeated rows, null ids, clashing columns and stretches without text."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from orderlake.llm import digest_index, fill_in_middle, mixing, near_duplicates, ngram_trie, repeats, repetition

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int) -> str:
    """Text made up for these tests: different words, so that no rule rejects it."""
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 10**6, 120))


def through_stages(spark, rows, stages):
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA).repartition(3)
    for stage in stages:
        docs = stage(spark, docs, "").checkpoint()
    return sorted(((r.doc_id or 0, r.text) for r in docs.collect()))


BEFORE_MIX = [stage for _, stage in corpus_pipeline.STAGES[:3]]


def test_repeated_row_stays_once_with_its_text(spark):
    texts = [made_up_text(i) for i in range(4)]
    assert through_stages(spark, [(1, texts[1]), (1, texts[1]), (2, texts[2]), (3, texts[3]), (3, texts[3])], BEFORE_MIX) == [(i, texts[i]) for i in (1, 2, 3)]


def test_documents_without_id_stay(spark):
    texts = [made_up_text(i) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (2, texts[2]), (3, texts[3]), (3, texts[4])]
    kept = [(0, texts[0]), (0, texts[1]), (2, texts[2]), (3, texts[3]), (3, texts[4])]
    assert through_stages(spark, rows, BEFORE_MIX) == sorted(kept)
    assert through_stages(spark, rows, [*BEFORE_MIX, corpus_pipeline.mix_sources]) == sorted(kept)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_by_rules, corpus_pipeline.mix_sources])
def test_stages_do_not_multiply_repeated_rows(spark, stage):
    rows = [(1, made_up_text(1))] * 3 + [(None, made_up_text(2))] * 2
    assert len(through_stages(spark, rows, [stage])) == 5


def test_columns_named_like_those_of_the_stages_are_kept(spark):
    names = ["_key", "_row", "_doc_id", "_copies", "_source", "n_words", "n_removed", "kept_text", "shared", "repeated", "kept", "copies", "size", "rows", "group", "id"]
    passage = made_up_text(9)
    rows = [(i, f"{made_up_text(i)} {passage} {made_up_text(10 + i)}" if i < 2 else made_up_text(i), "en", "a", 7, *[f"{n} {i}" for n in names]) for i in range(4)]
    docs = spark.createDataFrame(rows, ", ".join([SCHEMA, *[f"{n} string" for n in names]]))
    for stage in BEFORE_MIX + [corpus_pipeline.mix_sources]:
        docs = stage(spark, docs, "").checkpoint()
    got = docs.collect()
    assert docs.columns[-len(names):] == names and sorted(r.doc_id for r in got) == [0, 1, 2, 3]
    for r in got:
        assert list(r)[5:] == [f"{n} {r.doc_id}" for n in names]
        assert r.text == (f"{made_up_text(r.doc_id)} {made_up_text(10 + r.doc_id)}" if r.doc_id < 2 else rows[r.doc_id][1])


def only_empty(spark):
    """A partition without any text, and one whose long text leaves a null one in a stretch of its own."""
    long = " ".join(f"word{i}" for i in range(600_000))
    rows = [(0, None), (1, ""), (2, None), (3, long), (4, None), (5, "")]
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA).coalesce(1).union(spark.createDataFrame([(6, None, "en", "a", 0)], SCHEMA))


@pytest.mark.parametrize("stage", BEFORE_MIX + [corpus_pipeline.mix_sources])
def test_stretches_without_text_pass_every_stage(spark, stage):
    left = {r.doc_id for r in stage(spark, only_empty(spark), "").select("doc_id").collect()}
    assert 3 in left and (left == {3} or stage is not corpus_pipeline.keep_by_rules)


@pytest.mark.parametrize("operator", [
    repetition.repetition_rules, near_duplicates.near_duplicates, repeats.remove_repeats, mixing.mix_sources, fill_in_middle.fill_in_middle,
    lambda docs: ngram_trie.score_texts(docs, docs["doc_id"] == 3), lambda docs: digest_index.DigestIndex(docs.sparkSession).add(docs)])
def test_stretches_without_text_pass_every_operator(spark, operator):
    assert sorted(r.doc_id for r in operator(only_empty(spark)).select("doc_id").collect()) == list(range(7))
