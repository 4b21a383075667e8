"""Near-duplicate classes against a comparison of all pairs."""

import random

from strata.llm import near_duplicates
from strata.llm.near_duplicates import near_duplicate_classes, shingle_set


def plain(rows):
    sets = {k: set(shingle_set(t).tolist()) for k, t in rows}
    links = {k: {j for j in sets if j != k and sets[k] and 5 * len(sets[k] & sets[j]) >= 4 * len(sets[k] | sets[j])} for k in sets}
    label = {k: k for k in sets}
    for _ in sets:
        label = {k: min([label[k], *(label[j] for j in links[k])]) for k in sets}
    return sorted((k, label[k], len(links[k]), 1 + sum(sets[j] == sets[k] for j in links[k])) for k in sets)


def corpus(rng):
    word = lambda: f"w{rng.randrange(5000)}"
    rows = [(0, None), (1, ""), (2, "a b"), (3, "a b"), (4, "a b c")]
    line = [word() for _ in range(30)]
    for _ in range(25):
        base = line + [word() for _ in range(rng.choice([10, 80, 200]))]
        for _ in range(rng.choice([1, 1, 2, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    for name, value in (("BUCKET", 10), ("BLOCK", 5)):  # so that buckets split and groups need several blocks
        monkeypatch.setattr(near_duplicates, name, value)
    rows = corpus(random.Random(8))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as class_id", "2 as node")
    assert sorted(map(tuple, near_duplicate_classes(docs).collect())) == plain(rows)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
