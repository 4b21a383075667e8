"""Score texts for insults with a subsequence-kernel support vector machine.

Two words are similar when they share runs of four characters in order, near
each other but not necessarily adjacent, so an insult with inserted characters still
resembles the plain one. Landmark words (Nystroem's method) make the kernel
machine linear. Its decision is then a weighted count of a word's subsequences,
which one table lookup each evaluates. A text scores as its worst word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.models import logistic_line

MAX_GAP = 1  # characters that may lie between neighbours of a subsequence
DECAY = 0.6  # weight of a subsequence per character that it skips
TABLE = 1 << 16
LANDMARKS = 256
CHUNK_CHARS = 1 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = ".,;:!?\"'()[]{}<>#*$%&|~_=+-/"
_STEPS = list(product(range(1, MAX_GAP + 2), repeat=3))


def word_list(text: str | None) -> list[str]:
    """Distinct words in lower case without punctuation and symbols at their edges."""
    return list({w.strip(_EDGES): None for w in _WORD.findall((text or "").lower())})


def _subsequences(words: list[str]):
    """Every four-character subsequence of every word, one gap pattern at a
    time: word index, table slot, weight. ``^`` and ``$`` mark a word's ends."""
    joined = "^" + "$^".join(words) + "$"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2)
    for steps in _STEPS:
        span = sum(steps)
        at = np.flatnonzero(word[span:] == word[:-span])
        slot, index = chars[at], at
        for step in steps:
            index = index + step
            slot = slot * np.uint64(0x9E3779B97F4A7C15) + chars[index]
        yield word[at], (slot * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64), DECAY ** (span - 3)


def _table_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """Each word's unit-length subsequence vector times the table's columns."""
    total = np.zeros((len(words), *table.shape[1:]))
    norm = np.full(len(words), 1e-9)
    for word, slot, weight in _subsequences(words):
        norm += np.bincount(word, minlength=len(words)) * weight**2
        if table.ndim == 1:
            total += np.bincount(word, table[slot] * weight, minlength=len(words))
        else:
            np.add.at(total, word, table[slot] * weight)
    return (total.T / np.sqrt(norm)).T


def _columns(words: list[str], mix: np.ndarray) -> np.ndarray:
    """Table columns, each the sum of the words' unit vectors weighted by a column of ``mix``."""
    norm = np.full(len(words), 1e-9)
    for word, _, weight in _subsequences(words):
        norm += np.bincount(word, minlength=len(words)) * weight**2
    table = np.zeros((TABLE, mix.shape[1]), np.float32)
    for word, slot, weight in _subsequences(words):
        np.add.at(table, slot, mix[word] * (weight / np.sqrt(norm[word]))[:, None])
    return table


def train_machine(words: list[str], labels: np.ndarray, weights: np.ndarray, landmarks: list[str], penalty: float = 1e-3):
    """Weights per table slot and the offset of a squared-hinge support vector
    machine over landmark features; both classes weigh the same."""
    kernel = _table_scores(landmarks, _columns(landmarks, np.eye(len(landmarks))))
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    keep = values > 1e-6 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    x = np.column_stack([_table_scores(words, _columns(landmarks, whiten)), np.ones(len(words))])
    y = np.where(labels, 1.0, -1.0)
    share = weights / np.where(labels, weights[labels].sum(), weights[~labels].sum())
    w = np.zeros(x.shape[1])
    for _ in range(30):
        miss = 1 - y * (x @ w) > 0
        active = x[miss] * share[miss, None]
        new = np.linalg.solve(active.T @ x[miss] + penalty * np.eye(len(w)), active.T @ y[miss])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return _columns(landmarks, (whiten @ w[:-1])[:, None])[:, 0].astype(np.float32), float(w[-1])


@dataclass(frozen=True)
class ToxicityModel:
    table: np.ndarray
    offset: float
    slope: float
    shift: float

    def margins(self, words: list[str]) -> np.ndarray:
        return _table_scores(words, self.table) + self.offset

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The highest margin of each text's words; a text without words counts as one empty word."""
        out, at = np.empty(len(texts)), 0
        while at < len(texts):
            names: dict[str, int] = {}
            codes, begins, size, first = [], [], 0, at
            while at < len(texts) and (at == first or size < CHUNK_CHARS):
                begins.append(len(codes))
                codes += [names.setdefault(w, len(names)) for w in word_list(texts[at]) or [""]]
                size += len(texts[at] or "")
                at += 1
            out[first:at] = np.maximum.reduceat(self.margins(list(names))[codes], begins)
        return out

    def probability(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.shift, -30, 30)))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
    sample: int = 3000, passes: int = 2,
) -> ToxicityModel:
    """Fit on a bounded sample: the texts of up to ``sample`` labelled keys of
    each class (1: toxic), chosen by a hash of the key. Only a text is labelled,
    not its words: the word that speaks most for the label stands for a toxic
    text, every word of a clean text is clean. Each pass picks these words anew
    with the machine so far. Without both classes every text scores the known
    class, or 0.5."""
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label in (0, 1)")
    counts = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("key"), "key").limit(sample) for k in (1, 0)]
    # At most twice ``sample`` keys, so the texts stay where they are.
    texts = docs.select(F.col(key).alias("key"), text).join(F.broadcast(chosen[0].unionAll(chosen[1])), "key")
    found = sorted((r["label"], r["key"], r[text] or "") for r in texts.collect())
    groups = [[t for k, _, t in found if k == of] for of in (1, 0)]
    if not groups[0] or not groups[1]:
        sure = 10.0 if groups[0] else -10.0 if groups[1] else 0.0
        return ToxicityModel(np.zeros(TABLE, np.float32), 0.0, 0.0, sure)
    toxic, clean = ([word_list(t) or [""] for t in g] for g in groups)
    return fit_on_words(toxic, clean, counts[0] / len(clean) / (counts[1] / len(toxic)), passes)


def fit_on_words(toxic: list[list[str]], clean: list[list[str]], clean_weight: float, passes: int) -> ToxicityModel:
    """Train on texts given as lists of distinct words."""
    seen: dict[str, list[int]] = {}
    for k, group in enumerate((toxic, clean)):
        for words in group:
            for w in words:
                seen.setdefault(w, [0, 0])[k] += 1
    names = list(seen)
    ids = {w: i for i, w in enumerate(names)}
    found = np.array(list(seen.values()), dtype=float)
    margin = np.log((found[:, 0] + 0.1) / len(toxic)) - np.log((found[:, 1] + 0.5) / len(clean))
    margin *= np.log1p(found[:, 0])
    toxic_ids, clean_ids = ([[ids[w] for w in words] for words in group] for group in (toxic, clean))
    only_toxic = found[:, 1] == 0
    rng = np.random.default_rng(11)
    in_clean = np.flatnonzero(found[:, 1] > 0)
    base = rng.choice(in_clean, min(4000, len(in_clean)), replace=False)
    hard = np.array([], dtype=int)
    table, offset = np.zeros(TABLE, np.float32), 0.0
    for _ in range(passes):
        witness = [max(words, key=lambda i: (only_toxic[i], margin[i])) for words in toxic_ids]
        chosen, often = np.unique(witness, return_counts=True)
        chosen = chosen[only_toxic[chosen]] if only_toxic[chosen].any() else chosen
        often = np.bincount(witness, minlength=len(names))[chosen]
        hard = np.union1d(hard, in_clean[np.argsort(-margin[in_clean], kind="stable")[:2000]]).astype(int)
        negatives = np.setdiff1d(np.union1d(base, hard), chosen)
        best = chosen[np.argsort(-often, kind="stable")[: LANDMARKS // 2]]
        other = negatives[np.argsort(-margin[negatives], kind="stable")[: LANDMARKS // 4]]
        rest = np.setdiff1d(negatives, other)
        marks = np.unique(np.concatenate([best, other, rng.choice(rest, min(LANDMARKS // 4, len(rest)), replace=False)]))
        words = [names[i] for i in np.concatenate([chosen, negatives])]
        labels = np.arange(len(words)) < len(chosen)
        weights = np.concatenate([often, np.ones(len(negatives))])
        table, offset = train_machine(words, labels, weights, [names[i] for i in marks])
        margin = np.concatenate([_table_scores(names[i : i + 50_000], table) for i in range(0, len(names), 50_000)]) + offset
    worst = np.array([margin[words].max() for words in toxic_ids + clean_ids])
    labels = np.arange(len(worst)) < len(toxic)
    slope, shift = logistic_line(worst, labels.astype(float), np.where(labels, 1.0, clean_weight))
    return ToxicityModel(table, offset, slope, shift)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic, 0 to 1; a NULL text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(list(texts)))

    return score(text)
