"""Find word pairs and triples that occur together more often than their parts suggest.

Texts are read in shards. A shard sorts its phrases of up to three words and
builds a weighted acyclic automaton of them: arcs carry words and counts, and
states that would continue alike are kept once. Each automaton is cut into ranges
of phrase beginnings. The parts of one range are united and their counts added, so
every phrase is complete in one place. Candidates then look up their own parts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from pickle import dumps, loads
from zlib import compress, crc32, decompress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST = 10  # occurrences of a candidate
SHARD_WORDS = 1 << 20
RANGE_BYTES = 16 << 20  # of text for each range of phrases
WORD_BITS = 21  # enough for the words of a shard
BREAK = b"\xff"  # never part of a text
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * BREAK)
ARC = np.dtype([("word", "<u4"), ("count", "<i8")])
PART = "lang string, part int, automaton binary"
PHRASE = "lang string, phrase string, words int, count long"


def shard_words(text: str | None) -> list[bytes]:
    """Lower-case words with a break behind each piece of the text."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)
    return data.replace(BREAK, b" \xff ").split() + [BREAK]


def _packed(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return (first << 2 * WORD_BITS) | (second << WORD_BITS) | third


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct codes and the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    begins = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[begins], np.add.reduceat(counts[order], begins) if len(codes) else counts


class Automaton:
    """The phrases of one range with their counts. ``beginnings`` holds two words
    each (the second is 0 for a single word), ``states`` the state behind each, and
    a state is a run of ``arcs``: a third word, or 0 for the end, and its count."""

    def __init__(self, words: list[bytes], phrases: np.ndarray, counts: np.ndarray) -> None:
        """From ascending packed phrases. A state is registered once all its arcs are known."""
        mask = (1 << WORD_BITS) - 1
        pairs = phrases >> WORD_BITS
        begins = np.flatnonzero(np.diff(pairs, prepend=-1))
        used, numbers = np.unique(np.concatenate([pairs[begins] >> WORD_BITS, pairs[begins] & mask, phrases & mask]), return_inverse=True)
        self.words = [words[i] for i in used]
        numbers = numbers.astype(np.uint32)
        self.beginnings = numbers[: 2 * len(begins)].reshape(2, -1)
        arcs = np.empty(len(phrases), ARC)
        arcs["word"], arcs["count"] = numbers[2 * len(begins) :], counts
        data, register, size = arcs.tobytes(), {}, ARC.itemsize
        ends = np.append(begins[1:], len(phrases))
        states = [register.setdefault(data[b * size : e * size], len(register)) for b, e in zip(begins.tolist(), ends.tolist())]
        self.states = np.array(states, np.uint32)
        self.sizes = np.fromiter((len(s) // size for s in register), np.uint32, len(register))
        self.arcs = b"".join(register)

    def phrases(self, number: defaultdict) -> np.ndarray:
        """Rows of first two words (in one number), third word and count. ``number`` numbers the words."""
        own = np.fromiter(map(number.__getitem__, self.words), np.int64, len(self.words))
        ends = np.cumsum(self.sizes, dtype=np.int64)
        length = self.sizes[self.states].astype(np.int64)
        behind = np.cumsum(length)
        place = np.arange(behind[-1]) + np.repeat(ends[self.states] - behind, length)
        arcs = np.frombuffer(self.arcs, ARC)[place]
        first, second = own[self.beginnings]
        return np.stack([np.repeat(first << 32 | second, length), own[arcs["word"]], arcs["count"]])


def _numbering() -> defaultdict:
    """Numbers words by first use; 0 is the end of a phrase."""
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    number[BREAK]
    return number


def shard_automata(words: list[bytes], starts: int, ranges: int) -> Iterator[tuple[int, bytes]]:
    """(range, automaton) of the phrases that start at the first ``starts`` words
    of a shard. A phrase belongs to the range of its first two words."""
    number = _numbering()
    for word in sorted({*words} - {BREAK}):
        number[word]
    codes = np.fromiter(map(number.__getitem__, words + [BREAK, BREAK]), np.int64, len(words) + 2)
    first, second = codes[:starts], codes[1 : starts + 1]
    third = np.where(second > 0, codes[2 : starts + 2], 0)
    # A word alone, and with what follows it; the pair's own count is the sum of its continuations.
    single, pair = first > 0, (first > 0) & (second > 0)
    phrases = np.concatenate([_packed(first, 0, 0)[single], _packed(first, second, third)[pair]])
    phrases, counts = _summed(phrases, np.ones(len(phrases), np.int64))
    names = list(number)
    hashed = np.fromiter(map(crc32, names), np.int64, len(names))
    hashed[0] = 0
    mask = (1 << WORD_BITS) - 1
    part = (hashed[phrases >> 2 * WORD_BITS] * 31 + hashed[phrases >> WORD_BITS & mask]) % ranges
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    for chosen in np.split(order, cuts) if len(order) else []:
        yield int(part[chosen[0]]), compress(dumps(Automaton(names, phrases[chosen], counts[chosen])), 1)


def _shards(batches: Iterator[pd.DataFrame], ranges: int) -> Iterator[pd.DataFrame]:
    waiting: dict[str, list[bytes]] = defaultdict(list)

    def automata(lang: str, words: list[bytes], starts: int) -> pd.DataFrame:
        found = [(lang, part, body) for part, body in shard_automata(words, starts, ranges)]
        return pd.DataFrame(found, columns=["lang", "part", "automaton"])

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = waiting[lang]
            words += shard_words(text)
            while len(words) >= SHARD_WORDS + 2:  # two more words complete the last phrases
                yield automata(lang, words[: SHARD_WORDS + 2], SHARD_WORDS)
                del words[:SHARD_WORDS]
        if sum(map(len, waiting.values())) > 4 * SHARD_WORDS:  # many languages
            yield from (automata(lang, words, len(words)) for lang, words in waiting.items())
            waiting.clear()
    yield from (automata(lang, words, len(words)) for lang, words in waiting.items())


def _united(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Phrases of one range with their counts, and the number of its single words."""
    number = _numbering()
    pairs, thirds, counts = np.concatenate([loads(decompress(a)).phrases(number) for a in rows["automaton"]], axis=1)
    begun, pairs = np.unique(pairs, return_inverse=True)
    phrases, counts = _summed(pairs << 32 | thirds, counts)
    names, low = list(number), (1 << 32) - 1
    phrase = lambda *ids: b" ".join(names[i] for i in ids).decode("utf-8", "surrogatepass")
    begun_counts = np.zeros(len(begun), np.int64)
    np.add.at(begun_counts, phrases >> 32, counts)
    singles = begun & low == 0
    out = [("", 0, int(begun_counts[singles].sum()))]
    for i in np.flatnonzero(begun_counts >= LEAST).tolist():
        first, second = int(begun[i]) >> 32, int(begun[i]) & low
        out.append((phrase(first, second) if second else phrase(first), 2 if second else 1, int(begun_counts[i])))
    for code, count in zip(phrases[often := (counts >= LEAST) & (phrases & low > 0)].tolist(), counts[often].tolist()):
        pair = int(begun[code >> 32])
        out.append((phrase(pair >> 32, pair & low, code & low), 3, count))
    return pd.DataFrame(out, columns=["phrase", "words", "count"]).assign(lang=key[0])[["lang", "phrase", "words", "count"]]


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, words, count) of all phrases of one to three words that occur
    ten times or more, and, in rows with 0 words, parts of the number of all words."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = int(size // RANGE_BYTES) + 1
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    parts = rows.mapInPandas(lambda batches: _shards(batches, ranges), PART)
    return parts.groupBy("lang", "part").applyInPandas(_united, PHRASE)


def collocations(docs: DataFrame, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The best phrases of two or three words per language: lang, rank, phrase, a
    (its occurrences), l and r (those of its two parts), n (all words of the
    language) and score = floor(1000000 a² / (l r)) for the cut that scores lowest.

    Words are lower-cased (A-Z) and never joined across ``.,;:!?`` or line ends.
    Phrases with fewer than ten occurrences don't count; pairs of which half the
    occurrences lie in one triple give way to it. A NULL text is empty, a NULL
    language ``und``; repeated rows count as often as they occur. Ties go to the
    more frequent phrase, then to the lesser in UTF-8 order.
    """
    counts = phrase_counts(docs, text, lang).checkpoint()
    total = counts.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    known = counts.where("words > 0").select("lang", "phrase", "count")
    triples = counts.where("words = 3")
    inner = lambda which: F.substring_index("phrase", " ", which).alias("phrase")  # the first or last two words
    covered = triples.select("lang", inner(2), "count").unionAll(triples.select("lang", inner(-2), "count"))
    covered = covered.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    phrases = counts.where("words > 1").join(covered, ["lang", "phrase"], "left").where("words = 3 or longer is null or 100 * longer < 50 * count")

    cut = "struct({0} as k, substring_index(phrase, ' ', {0}) as left, substring_index(phrase, ' ', {0} - words) as right)"
    every = F.expr(f"explode(if(words = 3, array({cut.format(1)}, {cut.format(2)}), array({cut.format(1)})))")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), every.alias("cut"))
    part = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    scored = cuts.select("lang", "phrase", "a", "cut.*").join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = "cast(a as decimal(18, 0)) * a * 1000000 div (cast(l as decimal(18, 0)) * r)"
    lowest = scored.withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    return _ranked(lowest.select("lang", "phrase", "a", "best.l", "best.r", "best.score"), top).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` per language: first within shares of a language, then among their winners."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
