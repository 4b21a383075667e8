"""Score documents for quality with a kernel ridge classifier.

A text becomes a vector of statistics; random Fourier features approximate a
Gaussian kernel over it. Every partition sums its part of the normal equations,
so training sees all labelled rows and only sums of fixed size leave the
executors. Isotonic calibration turns ridge scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.models import isotonic_steps

STATISTICS = (
    "log_words", "word_length", "distinct_words", "top_word", "repeated_neighbours", "repeated_lines",
    "symbols", "marks", "digits", "capitals", "log_line_length", "words_with_marks",
)
FEATURES = 192
LEAST_SPREAD = 0.02  # so that a statistic that hardly varies in training does not decide alone
CALIBRATION_BINS = 1000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS, _MARKS, _DIGITS = rb"#*$%&|<>{}[]\^~_=+@", b"!?;:", b"0123456789"


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one text, in the order of STATISTICS; all 0 for a text
    without words."""
    words = _WORD.findall(text or "")
    if not words:
        return [0.0] * len(STATISTICS)
    n, chars = len(words), sum(map(len, words))
    lines = [line for line in text.split("\n") if line]
    data = text.encode("utf-8", "surrogatepass")

    def share(characters: bytes) -> float:
        return min(1.0, (len(data) - len(data.translate(None, characters))) / chars)

    counts = Counter(words)
    return [
        np.log1p(n),
        min(chars / n, 50.0),
        len(counts) / n**0.8,
        max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        np.sqrt(share(_SYMBOLS)),
        np.sqrt(share(_MARKS)),
        np.sqrt(share(_DIGITS)),
        sum(map(str.isupper, words)) / n,
        np.log1p(chars / len(lines)),
        1 - sum(map(str.isalnum, words)) / n,
    ]


def statistics_column(text: Column) -> Column:
    """``text_statistics`` of a text column, as array<double>."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return statistics(text)


@dataclass(frozen=True)
class QualityModel:
    """Everything scoring needs; its size does not depend on the training data."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    rates: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -4, 4)
        return np.column_stack([np.cos(z @ self.waves + self.phases), np.ones(len(x))])

    def ridge(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(x), self.steps, self.rates)


def train_quality_model(rows: DataFrame, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """Fit on all rows of (statistics, label) whose label is 0 or 1. ``width``
    is the Gaussian kernel's, in standard deviations of the statistics. Without
    any labelled row every text scores 0.5; with one class only, every text
    scores that class."""
    rows = rows.where("label in (0, 1)").select(F.col("statistics").alias("x"), F.col("label").cast("double").alias("y"))
    d = len(STATISTICS)
    sums = rows.agg(
        F.count("*").alias("n"),
        *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)],
        *[F.stddev_pop(F.col("x")[i]).alias(f"s{i}") for i in range(d)],
    ).first()
    rng = np.random.default_rng(7)
    known = sums["n"] > 0
    model = QualityModel(
        mean=np.array([sums[f"m{i}"] if known else 0.0 for i in range(d)]),
        spread=np.array([max(sums[f"s{i}"], LEAST_SPREAD) if known else 1.0 for i in range(d)]),
        waves=rng.normal(0, 1 / width, (d, FEATURES)),
        phases=rng.uniform(0, 2 * np.pi, FEATURES),
        weights=np.zeros(FEATURES + 1),
        steps=np.zeros(1),
        rates=np.full(1, 0.5),
    )
    if not known:
        return model

    def partial_sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for part in parts:
            if len(part):
                z = model.features(np.vstack(part["x"]))
                total += z.T @ np.column_stack([z, part["y"]])
        yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": part["line"][:1], "sums": [np.sum(np.vstack(part["sums"]), axis=0)]})

    schema = "line int, sums array<double>"
    lines = rows.mapInPandas(partial_sums, schema).groupBy("line").applyInPandas(add, schema).collect()
    total = np.vstack([r["sums"] for r in sorted(lines)])
    model = QualityModel(
        **{**vars(model), "weights": np.linalg.solve(total[:, :-1] + ridge * sums["n"] * np.eye(len(total)), total[:, -1])}
    )

    def binned(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                at = np.clip(model.ridge(np.vstack(part["x"])), -0.5, 1.5)
                yield pd.DataFrame({"bin": np.round(at * CALIBRATION_BINS).astype("int64"), "y": part["y"]})

    bins = (
        rows.mapInPandas(binned, "bin long, y double").groupBy("bin").agg(F.sum("y").alias("p"), F.count("*").alias("n"))
    ).toPandas().sort_values("bin")
    steps, rates = isotonic_steps(bins["bin"].to_numpy() / CALIBRATION_BINS, bins["p"].to_numpy(), bins["n"].to_numpy())
    return QualityModel(**{**vars(model), "steps": steps, "rates": rates})


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """The probability of good quality, 0 to 1, of a text's statistics. Empty
    and NULL texts get the score of a text without words."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.vstack(rows)) if len(rows) else [], dtype=float)

    return score(statistics)
