"""Text statistics against plain Python."""

import random
import re
from collections import Counter

import pytest

from strata.llm.quality_rules import chi_square_limit, quality_verdicts


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = len({j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)})
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed


def test_statistics_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a " * 50, "é漢 \U0001f600\n" * 12]
    for _ in range(120):
        size = rng.choice([2, 8, 500])
        texts.append("".join(f"w{rng.randrange(size)}" + rng.choice([" ", " ", "\n", " # ", "\u000b"]) for _ in range(rng.randrange(60))))
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", None])) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as g", "2 as x", "3 as centre", "'own' as kept")
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(text), text
        assert not (r.base_failed and r.kept)
        assert (r.g, r.x, r.centre) == (1, 2, 3)


def test_limits_are_chi_square_quantiles():
    assert [chi_square_limit(p) for p in (0.5, 0.05, 0.0001)] == pytest.approx([3.3567, 9.4877, 23.5127], abs=1e-4)


def words(rng, n):
    """Random words; texts differ in how long theirs are."""
    most = rng.randint(6, 14)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, most))) for _ in range(n)]


def test_symbol_laden_texts_among_normal_ones_are_rejected(spark):
    rng = random.Random(4)
    normal = [(i, " ".join(words(rng, rng.randint(40, 200)))) for i in range(200)]
    menus = [(i, " | ".join(words(rng, rng.randint(20, 60)))) for i in range(200, 220)]
    docs = spark.createDataFrame(normal + menus, "doc_id long, text string").selectExpr("*", "'en' as lang", "'web' as source")
    found = quality_verdicts(docs).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == {i for i, _ in normal}


def test_small_groups_are_judged_within_their_language_and_without_a_jump(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, rng.randint(40, 200))), "en", "web") for i in range(200)]
    rows += [(i, " ".join("".join(pair) for pair in zip(*(words(rng, 60) for _ in range(4)))), "de", "web") for i in range(200, 230)]
    rows += [(i, " ".join(w[:4] for w in words(rng, rng.randint(40, 200))), "en", "chat") for i in range(230, 280)]
    rows += [(280, " | ".join(words(rng, 40)), "en", "mail")]
    found = []
    for size in (279, 280):  # 49 and 50 texts of chat
        docs = spark.createDataFrame(rows[:size] + rows[280:], "doc_id long, text string, lang string, source string")
        found.append({r.doc_id: r for r in quality_verdicts(docs).collect()})
    assert [i for i, r in found[1].items() if not r.kept] == [280]
    assert all(abs(found[0][i].distance - found[1][i].distance) < 1 for i in range(230, 279))
