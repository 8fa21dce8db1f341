"""Fingerprints of texts without line breaks or ends of sentences."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import merkle


def made_up(alphabet: str, seed: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=4000))


@pytest.mark.parametrize("alphabet", ["abcdefghij   ", "道路交通天気観測所、", "abcdefghijklmnop", "ab😀é "], ids=["words", "no spaces", "letters", "emoji"])
def test_edits_of_one_long_paragraph_are_located(spark, alphabet):
    text = made_up(alphabet, 1)
    edited = text[:2000] + made_up(alphabet, 2)[:2000]
    row = (
        spark.createDataFrame([(text, edited)], "text string, edited string")
        .select("text", merkle.leaves(F.col("text")).alias("leaves"), merkle.tree(F.col("text")).alias("own"), merkle.tree(F.col("edited")).alias("other"))
        .select("text", "leaves", "own", merkle.likeness(F.col("own"), F.col("other")).alias("near"), merkle.changed_sections(F.col("other"), F.col("own")).alias("changed"))
        .first()
    )
    assert "".join(row.leaves) == row.text and max(map(len, row.leaves)) <= merkle.LONG
    assert 0.35 < row.near < 0.65
    assert row.changed


def test_likeness_and_changed_sections_equal_plain_sets(spark):
    draw = random.Random(9)
    lines = ["".join(draw.choices("abcd ", k=12)) + "\n" for _ in range(60)]
    pairs = [("".join(draw.choices(lines, k=80)), "".join(draw.choices(lines[:40], k=50))) for _ in range(20)]
    pairs += [(text, text) for text, _ in pairs[:2]] + [("", None), ("a", None)]
    own, other = merkle.tree(F.col("a")), merkle.tree(F.col("b"))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", own.alias("own"), other.alias("other"))
    found = rows.select("*", merkle.likeness(F.col("own"), F.col("other")).alias("near"), merkle.changed_sections(F.col("own"), F.col("other")).alias("changed"))
    for row in found.collect():
        # A text that ends with a line break has an empty paragraph after it.
        left, right = (set((text or "").split("\n")) for text in (row.a, row.b))
        assert row.near == pytest.approx(1.0 if (row.a or "") == (row.b or "") else 2 * len(left & right) / (len(left) + len(right)))
        missing = [section for section in row.own.sections if section not in row.other.sections]
        assert row.changed == list(dict.fromkeys(missing))
