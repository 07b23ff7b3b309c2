"""Reorder texts for fill-in-the-middle training: a run of whole lines moves to the end, behind markers.

One regular expression cuts a text. ``regexp_count`` tells how many lines it has; then each row gets a
pattern of its own, whose counted groups of lines capture prefix, middle and suffix in one match. The groups
are possessive: they never give a line back, so they run as loops, whatever the length of the text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*\n|[^\n]+"


class Markers(NamedTuple):
    """What stands before each part. All begin with one character that none of them repeats."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _check(markers: Markers) -> None:
    """Such markers cannot arise where a part of the text and a marker meet."""
    first = {m[:1] for m in markers}
    if len(first) > 1 or first == {""} or any(m.rfind(m[0]) > 0 for m in markers):
        raise ValueError(f"markers have to begin with one character that none repeats: {markers}")
    if any(a != b and a.startswith(b) for a in markers for b in markers) or len(set(markers)) < 3:
        raise ValueError(f"no marker may begin another: {markers}")


def _parts(output: Column, markers: Markers) -> Column:
    """What follows each of the three markers, in the order of the output."""
    return F.slice(F.split(output, "|".join(re.escape(m) for m in markers), -1), 2, 3)


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that :func:`fill_in_middle` has turned into ``output``."""
    part = lambda i: F.get(_parts(output, markers), F.lit(i))
    return (F.when(form == "psm", F.concat(part(0), part(2), part(1)))
            .when(form == "spm", F.concat(part(1), part(2), part(0))).otherwise(output))


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7, unit: str = LINE,
                   markers: Markers = Markers()) -> DataFrame:
    """Move the middle of ``percent`` % of the texts to their end.

    ``docs`` needs (doc_id, text); other columns are ignored. Returns one row per input row: doc_id, n (units of the
    text, lines by default), form, prefix_chars, middle_chars and output. Of the texts that change, ``suffix_first`` %
    have the form ``spm`` (suffix, prefix, middle), the others ``psm``. All else is ``plain`` and stays as it is: texts
    that are empty or hold a marker, and those left out by ``percent``. A null text is empty. The cuts depend on ``seed`` and
    doc_id alone, so reruns agree and rows with one doc_id draw the same numbers, as do all with a null one.
    """
    _check(markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.lit(False)
    for m in markers:
        marked |= F.col("text").contains(m)
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= percent)
    drawn = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
             .select("doc_id", "text", F.regexp_count("text", F.lit(unit)).cast("long").alias("n"), draw(0).alias("one"), draw(1).alias("other"),
                     F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form")))
    cuts = [F.col(c) % (F.col("n") + 1) for c in ("one", "other")]
    begin, end = F.least(*cuts), F.greatest(*cuts)
    group = lambda n: [F.lit(f"((?:{unit}){{"), n.cast("string"), F.lit("}+)")]
    pattern = F.concat(F.lit(r"(?s)\A"), *group(begin), *group(end - begin), F.lit(r"(.*+)\z"))
    prefix, suffix, middle = (re.sub(r"([\\$])", r"\\\1", m) for m in markers)
    order = F.when(F.col("form") == "spm", f"{suffix}$3{prefix}$1{middle}$2").otherwise(f"{prefix}$1{suffix}$3{middle}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    changed = F.col("form") != "plain"
    chars = F.when(changed, F.transform(_parts(F.col("output"), markers), lambda x: F.char_length(x).cast("long")))
    return (drawn.select("doc_id", "n", "form", output.alias("output")).withColumn("chars", chars)
            .select("doc_id", "n", "form", F.get("chars", F.when(F.col("form") == "spm", 1).otherwise(0)).alias("prefix_chars"),
                    F.get("chars", F.lit(2)).alias("middle_chars"), "output"))
