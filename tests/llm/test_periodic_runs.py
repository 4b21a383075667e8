"""Runs of repeated phrases against a plain search over all periods."""

import random

import pytest
from pyspark.sql import functions as F

from strata.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(24, 3 * period):
                found.setdefault((start, stop - start), period)  # the smallest period comes first
            start = max(start + 1, stop - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_equals_plain_search():
    rng = random.Random(4)
    for trial in range(600):
        words = []
        while len(words) < rng.randrange(200):
            phrase = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 20]))]
            words += phrase * rng.choice([1, 2, 3, 4, 9]) + phrase[: rng.randrange(len(phrase))]
        words = [w.encode() for w in words]
        assert find_runs(words) == plain_runs(words), words


def test_nested_and_long_runs():
    block = [b"a"] * 30 + [b"b"]
    assert find_runs(block * 3) == plain_runs(block * 3)
    assert find_runs([b"x"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([b"%d" % i for i in range(5000)]) == []


@pytest.mark.parametrize("text, n_words, runs, collapsed", [
    (None, 0, [], ""),
    ("", 0, [], ""),
    ("é b c", 2, [], "é b c"),
    ("go " * 24 + "on", 25, [(0, 24, 1)], "go on"),
    ("a b\n" * 11 + "a", 23, [], " ".join(["a b"] * 11 + ["a"])),
])
def test_texts(spark, text, n_words, runs, collapsed):
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y")], "doc_id long, text string, runs string")
    for row in docs.select("runs", periodic_runs(F.col("text")).alias("r")).collect():
        assert (row.r.n_words, [tuple(r) for r in row.r.runs], row.r.collapsed) == (n_words, runs, collapsed)


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs(F.col("text"))).count() == 0
