"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

from strata.llm import collocations as module
from strata.llm.collocations import collocations


def plain(rows, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often, found = {p for p in f if len(p) > 1 and f[p] >= 10}, []
        for p in often:
            a = f[p]
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * f[q] >= 50 * a for q in often):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(module, "RANGE_BYTES", 5000)
    rng = random.Random(8)
    words = ["The", "of", "É", "new", "york", "a\x00b", "漢字", "x-y", "\xa0", "don't", *map(str, range(40))]
    weights = [30, 20, 5, 9, 9, 3, 3, 3, 3, 3] + [1] * 40
    rows = [(None, "en"), ("", None), (" \t.", "en")]
    for _ in range(400):
        text = "".join(w + rng.choice([" "] * 9 + [", ", ".\n", "\t", " new york city ", "\r"]) for w in rng.choices(words, weights, k=rng.randrange(60)))
        rows += [(text, rng.choice(["en", "en", "fr", None]))] * rng.choice([1, 1, 3])
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as part", "'x' as phrase")
    for top in (5, 2000):
        assert sorted(map(tuple, collocations(docs, top).collect())) == plain(rows, top)


def test_shards_cut_anywhere(monkeypatch):
    """Phrases across the border of two shards count once."""
    import pandas as pd

    monkeypatch.setattr(module, "SHARD_WORDS", 7)
    rows = [("a b c d e " * n, "en") for n in (1, 2, 9)]
    parts = pd.concat(module._shards(iter([pd.DataFrame(rows, columns=["text", "lang"])]), 1))
    number = module._numbering()
    total = sum(module.loads(module.decompress(p)).phrases(number)[2].sum() for p in parts["automaton"])
    assert total == 60 + 57  # single words, and pairs with or without a third word


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
