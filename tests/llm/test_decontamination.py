"""Benchmark passages in small documents."""

from strata.llm.decontamination import find_benchmark_passages


def test_exact_and_near_passages_are_found_and_others_are_not(spark):
    item = " ".join(f"q{i}" for i in range(40))
    near = item.replace("q39", "zz")
    half = " ".join(f"q{i}" for i in range(20)) + " " + " ".join(f"z{i}" for i in range(20))
    noise = " ".join(f"n{i}" for i in range(60))
    texts = [(1, f"{noise} {item} {noise}"), (2, f"{noise}\n{near}. {noise}"), (3, f"{noise} {half}"), (4, None), (5, ""), (6, noise), (7, item.upper())]
    docs = spark.createDataFrame(texts + texts[:1], "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as h")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "too short"), (13, "")], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 10), (2, 10), (7, 10)]
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
