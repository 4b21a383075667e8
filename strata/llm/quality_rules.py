"""Quality rules for texts: fixed limits first, then robust outliers.

Texts that pass the limits are compared with others of their language and
source. The minimum covariance determinant estimates what is usual there from
the most central three quarters of the texts, so junk doesn't shape it; texts
at a large Mahalanobis distance are rejected. The fewer texts a source has, the
more the estimate leans on its whole language. Built-in column functions only.
"""

from __future__ import annotations

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

CORE_SHARE = 0.75  # of a group's texts that estimate its centre and spread
STEPS = 3
PRIOR_TEXTS = 50  # a language counts as much as so many texts in the estimate for each of its sources
OUTLIER_SHARE = 1e-5  # of normally distributed texts that would be rejected
#: Least spread assumed for each statistic, so that constant ones reject nothing by tiny differences.
LEAST_SPREAD = (0.3, 0.3, 0.05, 0.05)
#: Spread expected in a language of which little is known; counts as PRIOR_TEXTS texts too.
USUAL_SPREAD = (1.5, 1.5, 0.05, 0.05)
D = len(LEAST_SPREAD)

RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
FEW_GROUPS = 100_000  # a few hundred bytes each


def chi_square_limit(share: float) -> float:
    """The value that ``share`` of the chi-square distribution with four degrees
    of freedom exceeds: the root of exp(-x / 2) * (1 + x / 2) = share."""
    x = 4.0
    for _ in range(60):
        x = 2 * (log(1 + x / 2) - log(share))
    return x


CHI2_MEDIAN = chi_square_limit(0.5)
MAX_DISTANCE = chi_square_limit(OUTLIER_SHARE)  # squared, in units where the median text has CHI2_MEDIAN


def rule_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words of each text and ``base_failed``. A NULL text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    found = docs.withColumns(
        {
            "_words": F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
            "_lines": lines,
            "word_chars": F.length(F.translate(body, SPACES, "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        }
    )
    words = F.col("_words")
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    found = found.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])),
        }
    )
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    found = found.withColumn("_sorted", F.when(repeated, F.array_sort(placed)))
    same = lambda x, i: F.get(F.col("_sorted"), i)["h"] == x["h"]
    twice = F.filter("_sorted", lambda x, i: F.coalesce(same(x, i + 1), F.lit(False)) | F.coalesce((i > 0) & same(x, i - 1), F.lit(False)))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")),
    )["n"]
    found = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).drop("_words", "_lines", "_windows", "_sorted")


def _inverse(matrix: Column) -> Column:
    """Inverse of a positive definite D x D matrix, both as flat arrays (Gauss-Jordan elimination)."""

    def eliminate(a: Column, k: Column) -> Column:
        pivot = F.get(a, k * D + k)

        def cell(x: Column, at: Column) -> Column:
            i, j = F.floor(at / D).cast("int"), at % D
            rest = x - F.get(a, i * D + k) * F.get(a, k * D + j) / pivot
            return (
                F.when((i == k) & (j == k), 1 / pivot).when(i == k, x / pivot).when(j == k, -x / pivot).otherwise(rest)
            )

        return F.transform(a, cell)

    return F.aggregate(F.sequence(F.lit(0), F.lit(D - 1)), matrix, eliminate)


def _distance(x: Column, centre: Column, inverse: Column) -> Column:
    gap = [F.get(x, F.lit(i)) - F.get(centre, F.lit(i)) for i in range(D)]
    return reduce(lambda a, b: a + b, (gap[i] * gap[j] * F.get(inverse, F.lit(i * D + j)) for i in range(D) for j in range(D)))


def _spread(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centre, covariance and its inverse of ``x`` per group."""
    x = [F.get("x", F.lit(i)) for i in range(D)]
    cells = [F.covar_pop(x[i], x[j]) + (LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i in range(D) for j in range(D)]
    return rows.groupBy(*keys).agg(F.array(*map(F.avg, x)).alias("centre"), F.array(*cells).alias("cov")).select(
        *keys, "centre", "cov", _inverse(F.col("cov")).alias("inverse")
    )


def _blend(own: Column, prior: Column, n: Column) -> Column:
    """Mean of two arrays, by cell, where ``own`` stands for n texts and ``prior`` for PRIOR_TEXTS."""
    return F.zip_with(own, prior, lambda a, b: (n * a + PRIOR_TEXTS * b) / (n + PRIOR_TEXTS))


def _diagonal(values: list[float]) -> Column:
    return F.array(*[F.lit(values[i] if i == j else 0.0) for i in range(D) for j in range(D)])


def _broadcast_if_small(estimates: DataFrame) -> DataFrame:
    """A stored table of groups, sent to every task if it has few enough: texts of
    a large group then stay where they are. Otherwise Spark joins by group."""
    return F.broadcast(estimates) if estimates.count() <= FEW_GROUPS else estimates


def quality_verdicts(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: its own columns but the text, the statistics,
    ``base_failed``, ``distance`` (squared, NULL for texts that failed the
    limits) and ``kept``. NULL is a language or source like any other. Own columns
    with the name of a result give way to it."""
    own = [c for c in docs.columns if c != text and c not in RESULTS]
    apart = docs.select(F.struct(*own).alias("own"), F.col(text).alias("text"), F.col(language).alias("l"), F.col(source).alias("s"))
    rows = rule_statistics(apart, "text").drop("text")
    n, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    vector = F.array(F.log1p("n_words"), chars / n, F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_repeat_words") / n))
    # The texts are read once; all later steps work on a few numbers per document.
    rows = rows.withColumn("x", F.when(~F.col("base_failed"), vector)).checkpoint()
    # Every text counts for its language, [l], and for its source there, [l, s].
    one, both = F.array("l"), F.array("l", "s")
    everyone = rows.where(F.col("x").isNotNull()).select(F.explode(F.array(one, both)).alias("g"), "x")
    middle = everyone.groupBy("g").agg(*[F.percentile_approx(F.get("x", F.lit(i)), F.lit(0.5)).alias(f"m{i}") for i in range(D)])
    start = _diagonal([1 / (4 * s**2) for s in LEAST_SPREAD])
    known = middle.select("g", F.array(*[F.col(f"m{i}") for i in range(D)]).alias("centre"), start.alias("inverse")).checkpoint()
    for _ in range(STEPS):
        measured = everyone.join(_broadcast_if_small(known), "g").select("g", "x", _distance(F.col("x"), F.col("centre"), F.col("inverse")).alias("d"))
        core = measured.groupBy("g").agg(F.percentile_approx("d", F.lit(CORE_SHARE)).alias("limit"))
        known = _spread(measured.join(core, "g").where("d <= limit"), ["g"]).checkpoint()
    measured = everyone.join(_broadcast_if_small(known), "g").select("g", _distance(F.col("x"), F.col("centre"), F.col("inverse")).alias("d"))
    # The core is narrower than the whole: widen it until the median text is where it should be.
    scale = F.greatest(F.percentile_approx("d", F.lit(0.5)) / CHI2_MEDIAN, F.lit(1.0))
    sized = measured.groupBy("g").agg(F.count("*").alias("n"), scale.alias("scale"))
    known = known.join(sized, "g").select("g", "n", "centre", F.transform("cov", lambda c: c * F.col("scale")).alias("cov")).checkpoint()
    usual = _diagonal([s**2 for s in USUAL_SPREAD])
    languages = known.where(F.size("g") == 1).select(
        F.col("g").alias("l"), F.col("centre").alias("l_centre"), _blend(F.col("cov"), usual, F.col("n")).alias("l_cov")
    )
    blended = known.where(F.size("g") == 2).join(languages, F.slice("g", 1, 1) == F.col("l")).select(
        "g",
        _blend(F.col("centre"), F.col("l_centre"), F.col("n")).alias("centre"),
        _inverse(_blend(F.col("cov"), F.col("l_cov"), F.col("n"))).alias("inverse"),
    ).checkpoint()
    judged = rows.withColumn("g", both).join(_broadcast_if_small(blended), "g", "left")
    judged = judged.withColumn("distance", _distance(F.col("x"), F.col("centre"), F.col("inverse"))).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    )
    return judged.select(*[F.col("own").getField(c).alias(c) for c in own], *RESULTS)
