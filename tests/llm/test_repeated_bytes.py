"""Removal of repeated byte strings against a plain search."""

import hashlib
import random

import pytest

from strata.llm import text_blocks
from strata.llm.repeated_bytes import remove_repeated_bytes


def plain(rows, size=50):
    first = {}
    data = [(k, (t or "").encode()) for k, t in rows]
    for key, text in data:
        for i in range(len(text) - size + 1):
            first[text[i : i + size]] = min(key, first.get(text[i : i + size], key))
    out = []
    for key, text in data:
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            if first[text[i : i + size]] < key:
                gone[i : i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rest = bytes(b for b, g in zip(text, gone) if not g)
        out.append((key, len(text), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("letters", ["ab", "abcdefghé漢 \x00"])
def test_equals_plain_search(spark, monkeypatch, letters):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 3000)
    rng = random.Random(len(letters))
    some = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [some(n) for n in (20, 49, 50, 51, 75, 120, 300)] + ["a" * 60, "\x00" * 70, "ab" * 40]
    rows = [(0, None), (1, ""), (2, "x"), (900, "a" * 3000), (901, passages[5]), (902, passages[5])]
    for key in rng.sample(range(3, 800), 70):
        rows.append((key, some(rng.randrange(90)) + rng.choice(passages) + some(rng.randrange(70)) + rng.choice(passages)))
    rows += rows[8:11]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as block", "2 as codes")
    found = remove_repeated_bytes(docs).drop("kept").collect()
    assert sorted(map(tuple, found)) == plain(rows)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_keys_beside_null(spark):
    """A NULL key comes last; large keys stay exact."""
    text = "".join(map(chr, range(40, 110)))
    docs = spark.createDataFrame([(k, text) for k in (None, 2**53 + 2, 2**53 + 1)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in remove_repeated_bytes(docs).collect()} == {(None, 70), (2**53 + 1, 0), (2**53 + 2, 70)}
