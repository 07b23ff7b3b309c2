"""Fill-in-the-middle examples against a plain version in Python."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from orderlake.llm.fill_in_middle import Markers, fill_in_middle, restore

TEXTS = [None, "", "\n", "\n\n\n", "one line", "two\nlines", "é\n漢字 \U0001f600\n\r\nlast\n", "has <S> in it\nand more", "ends with <\n<", "P>\nS>\n",
         "$1\n\\2\n{3}", "\n".join(str(i) for i in range(30_000)), "x" * 300_000 + "\nshort"]


def expected(doc_id, text, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in Markers()) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("options", [{}, {"percent": 40, "suffix_first": 0}])
def test_cuts_and_round_trip(spark, options):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 6)] + [(None, "no id\nbut text", "clash"), (3, "a second\nrow\n", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fill_in_middle(docs, **options).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(
        ((i, n, form, p, m, output) for i, text, _ in rows for n, form, p, m, output in [expected(i, text, **options)]), key=key)
    assert sorted(r.restored for r in got) == sorted(text or "" for _, text, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_words_as_units_and_other_markers(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a few  words\tand $more\n").alias("text"))
    markers = Markers("[PRE$]", "[SUF]", "[MID]")
    got = fill_in_middle(docs, unit=r"\S+\s*", markers=markers)
    assert {r[0] for r in got.select(restore(F.col("output"), F.col("form"), markers)).collect()} == {"a few  words\tand $more\n"}
    assert got.agg(F.max("n"), F.count_distinct("output")).first()[0] == 5


@pytest.mark.parametrize("markers", [Markers("<P>", "<P>", "<M>"), Markers("<P", "<P>", "<M>"), Markers("<<P>", "<S>", "<M>"), Markers("", "<S>", "<M>")])
def test_ambiguous_markers_are_refused(spark, markers):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), markers=markers)
