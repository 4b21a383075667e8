"""Removal of repeated word windows against a plain count of all windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from strata.llm import text_blocks
from strata.llm.repeated_words import remove_repeated_words


def plain(rows, size=35):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    counts = Counter(tuple(w[i : i + size]) for w in texts for i in range(len(w) - size + 1))
    out = []
    for (key, _), w in zip(rows, texts):
        gone = {j for i in range(len(w) - size + 1) if counts[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((key, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("vocabulary", [2, 30, 3000])
def test_equals_plain_count(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 3000)
    rng = random.Random(vocabulary)
    words = lambda n: [f"é{rng.randrange(vocabulary)}" for _ in range(n)]
    passages = [words(n) for n in (34, 35, 36, 50, 90)] + [["a"] * 40, ["a"] * 34, ["a", "b"] * 30]
    rows = [(0, None), (1, ""), (2, "one"), (3, "a " * 500)]
    for key in range(4, 70):
        parts = words(rng.randrange(40)) + rng.choice(passages) + words(rng.randrange(60)) + rng.choice(passages)
        rows.append((key, rng.choice([" ", "\n", "\t "]).join(parts)))
    rows += rows[10:13]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as block", "2 as codes")
    found = remove_repeated_words(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == plain(rows)


def test_empty_table(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_words_differ(spark):
    """The middle words have the same 32-bit checksum."""
    around = " ".join(map(str, range(20)))
    rows = [(i, f"{around} {word} {around}") for i, word in enumerate(["plumless", "buckeroo"])]
    assert [r.n_removed for r in remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0, 0]


def test_large_keys_beside_null(spark):
    keys = [None, 2**53 + 1, 2**53 + 2, 2**62 + 1]
    docs = spark.createDataFrame([(k, "a b") for k in keys], "doc_id long, text string")
    assert {r.doc_id for r in remove_repeated_words(docs).collect()} == set(keys)
