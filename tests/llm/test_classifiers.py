"""Held-out accuracy of both classifiers on invented texts."""

import random

from pyspark.sql import functions as F

from strata.llm.quality_classifier import quality_score, statistics_column, train_quality_model
from strata.llm.toxicity import toxicity_score, train_toxicity_model


def _texts(rng, n, change):
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8)))
    return [(i, change(i, [word() for _ in range(rng.randint(20, 60))])) for i in range(n)]


def test_quality_model_tells_junk_from_prose(spark):
    texts = _texts(random.Random(1), 400, lambda i, w: " ".join(w) if i % 2 else "### ".join(w))
    docs = spark.createDataFrame([*texts, (1000, None), (1001, "")], "doc_id long, text string")
    rows = docs.select("doc_id", statistics_column(F.col("text")).alias("statistics"))
    model = train_quality_model(rows.where("doc_id < 300").withColumn("label", F.col("doc_id") % 2))
    found = {r[0]: r[1] for r in rows.select("doc_id", quality_score(F.col("statistics"), model)).collect()}
    assert all((found[i] >= 0.5) == bool(i % 2) for i in range(300, 400))
    assert 0 <= found[1000] == found[1001] <= 1


def test_toxicity_model_finds_insults_with_inserted_characters(spark):
    insult = lambda i: ["blockhead", "dunderpate"][i // 2 % 2]
    texts = _texts(random.Random(2), 400, lambda i, w: " ".join(w if i % 2 else [*w[:9], insult(i), *w[9:]]))
    docs = spark.createDataFrame([*texts, (1000, None), (1001, "la block.head"), (1002, "")], "doc_id long, text string")
    labels = spark.range(300).selectExpr("id as doc_id", "cast(1 - id % 2 as int) as label")
    model = train_toxicity_model(docs, labels)
    found = {r[0]: r[1] for r in docs.select("doc_id", toxicity_score(F.col("text"), model)).collect()}
    assert sum((found[i] >= 0.5) != bool(i % 2) for i in range(300, 400)) >= 97
    assert found[1001] > 0.5 > found[1000] == found[1002]
