"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

import os
import random

import pytest

from corpus_pipeline import run, STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
STAGE = dict(STAGES)


def prose(rng, n=60):
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, texts): even ids below 200 are junk; from 1000 on there is one case each."""
    rng = random.Random(5)
    labelled = [prose(rng, int(20 * 2 ** rng.uniform(0, 5))) for _ in range(200)]
    texts = {i: t if i % 2 else t.replace(" ", "### ") for i, t in enumerate(labelled)}
    item = prose(rng, 40)
    copied = prose(rng, 100)
    texts |= {
        1000: None, 1001: "", 1002: copied, 1003: copied, 1004: copied + " end", 1005: f"{prose(rng)} {item} {prose(rng)}",
        1006: prose(rng) + " password = hunter2hunter2 " + prose(rng), 1007: prose(rng, 40_000),
    }
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def after(spark, corpus, stage, repeated=False):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = STAGE[stage](spark, docs.unionAll(docs.where("doc_id > 1005")) if repeated else docs, corpus[0])
    assert kept.columns[:5] == docs.columns
    return kept


def test_quality_drops_junk_and_keeps_prose(spark, corpus):
    kept = {r.doc_id for r in after(spark, corpus, "quality").collect()}
    assert kept >= {1002, 1003, 1004, 1005, 1006} and not kept & set(range(0, 200, 2))
    assert len(kept & set(range(200))) >= 98


def test_one_document_of_each_class_stays(spark, corpus):
    kept = {r.doc_id for r in after(spark, corpus, "near duplicates").collect()}
    assert kept == set(corpus[1]) - {1003, 1004}


def test_documents_with_benchmark_items_go(spark, corpus):
    kept = [r.doc_id for r in after(spark, corpus, "decontamination", repeated=True).collect()]
    assert sorted(kept) == sorted([*(set(corpus[1]) - {1005}), 1006, 1007])


def test_secrets_are_hidden_and_counted_anew(spark, corpus):
    found = {r.doc_id: r for r in after(spark, corpus, "secrets").collect()}
    assert {i for i, r in found.items() if r.text != corpus[1][i]} == {1006}
    assert "hunter2" not in found[1006].text and found[1006].n_chars == len(found[1006].text)


def test_whole_run_and_empty_table(spark, corpus, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    kept = {r.doc_id: r for r in run(spark, corpus[0]).collect()}
    assert {1002, 1006} <= set(kept) and not {0, 1003, 1004, 1005} & set(kept)
    assert all(len(r.token_ids) > 0 for r in kept.values() if r.text)
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in STAGES[1:]:
        assert stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).count() == 0, name
