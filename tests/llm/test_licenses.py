"""License notices: phrases against a plain search, and reworded notices."""

import random
import re

from strata.llm.licenses import license_spans, PHRASES


def found_in(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    return {r.doc_id: r for r in license_spans(docs).collect()}


def test_phrases_equal_plain_search(spark):
    rng = random.Random(2)
    parts = ["CC", "by", "cc-by ", "BY", "general", "Public", "License", "all", "rights", "reserved", "é", "K", ".", "cc by"]
    texts = [None, "", "...", "cc"] + [rng.choice(" -\n").join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]
    rows = found_in(spark, texts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted(
            (at, at + len(p.split()), p) for p in PHRASES for at in range(len(words)) if words[at : at + len(p.split())] == p.split()
        )
        assert rows[i].n_words == len(words)
        assert [(m.start, m.end, m.notice) for m in rows[i].found if m.notice in PHRASES] == places, text


def test_reworded_notices(spark):
    rows = found_in(spark, [
        "One. Licensed under the Apache License, Version 2.0.",
        "x Permission is hereby granted, without any charge, to every person obtaining a copy of this software and its documentation files y",
        "The license of the person who may use this file is free.",
        "Redistribution and use in binary forms, with or without small modification, are permitted provided that",
    ])
    labels = {i: {m.label for m in r.found} for i, r in rows.items()}
    assert labels == {0: {"apache"}, 1: {"mit"}, 2: set(), 3: {"bsd"}}
    assert [(m.start, m.end) for m in rows[0].found] == [(1, 9)]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "cc by"), (None, "cc by"), (None, None), (7, "cc by"), (7, "a b c")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_words, len(r.found)) for r in license_spans(docs).collect())
    assert rows == [(0, 0, 0), (0, 2, 1), (0, 2, 1), (7, 2, 1), (7, 3, 0)]
    assert license_spans(docs.limit(0)).count() == 0
