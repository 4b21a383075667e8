"""Find passages of benchmark items in documents.

Every stretch of a document that could match an item becomes a window of the
item's length with a 64-bit SimHash. Fingerprints within a Hamming radius are
found by a multi-index: of eight 8-bit blocks, at least one differs in two bits
or fewer. The pairs found are verified by the weighted similarity of their
five-word shingles. Built-in column functions only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 8, 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1  # every pair this close agrees nearly in some block
BROADCAST_ROWS = 2_000_000


def _if_small(frame: DataFrame) -> DataFrame:
    """Broadcast a benchmark table of counted size; a larger one is joined by shuffling."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(WORDS)])


def _fingerprinted(frame: DataFrame) -> DataFrame:
    """Adds ``shingles`` of the array ``words`` and ``bits``, the SimHash as 64
    signs: each shingle votes as often as it occurs."""
    starts = F.sequence(F.lit(0), F.size("words") - WORDS)
    votes = "aggregate(shingles, array_repeat(0, 64), (a, h) -> transform(a, (v, b) -> v + 2 * cast(shiftright(h, b) & 1 as int) - 1))"
    return frame.withColumn("shingles", F.transform(starts, lambda i: _shingle(F.col("words"), i))).withColumn("votes", F.expr(votes)).withColumn(
        "blocks",
        F.expr(f"transform(sequence(0, {BLOCKS - 1}), k -> aggregate(slice(votes, k * {BLOCK_BITS} + 1, {BLOCK_BITS}), 0, (a, v) -> a * 2 + if(v > 0, 1, 0)))"),
    ).drop("votes")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and item found in it: key, item, the best
    similarity and that window's first word and length. Texts of fewer than
    five words, empty and NULL texts match nothing; repeated keys count as one
    document."""
    items = benchmark.select(F.col(item).alias("item"), _words(F.col(text)).alias("words")).where(F.size("words") >= WORDS).distinct()
    items = _fingerprinted(items)
    places = items.select("item", F.size("words").alias("n"), F.posexplode("shingles").alias("q", "h"))
    # Two items that share a shingle at one offset and length ask for the same window.
    places = _if_small(places.select("h", "q", "n").distinct())
    stretches = docs.select(F.col(key).alias("key"), _words(F.col(text)).alias("all")).where(F.size("all") >= WORDS)
    stretches = stretches.select("key", "all", F.explode(F.sequence(F.lit(0), F.size("all") - WORDS)).alias("p"))
    # A window without any shingle of the benchmark has similarity 0, so only the others are made.
    start = F.greatest(F.least(F.col("p") - F.col("q"), F.size("all") - F.col("n")), F.lit(0))
    windows = (
        stretches.withColumn("h", _shingle(F.col("all"), F.col("p"))).join(places, "h")
        .select("key", start.alias("start"), "n", F.slice("all", start + 1, F.col("n")).alias("words"))
        .groupBy("key", "start", "n").agg(F.first("words").alias("words"))
        .withColumn("content", F.xxhash64("words")).checkpoint()
    )
    # A passage that many documents hold is fingerprinted and compared once.
    contents = _fingerprinted(windows.groupBy("content").agg(F.first("words").alias("words"))).drop("words")
    near = [sum(1 << b for b in flips) for r in range(BLOCK_RADIUS + 1) for flips in combinations(range(BLOCK_BITS), r)]
    variants = items.select("item", F.col("blocks").alias("item_blocks"), F.posexplode("blocks").alias("block", "value"))
    variants = variants.select("item", "item_blocks", "block", F.explode(F.transform(F.lit(near), lambda m: m.bitwiseXOR(F.col("value")))).alias("value"))
    distance = F.aggregate(F.zip_with("blocks", "item_blocks", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    pairs = (
        contents.select("content", "blocks", F.posexplode("blocks").alias("block", "value")).join(_if_small(variants), ["block", "value"])
        .where(distance <= RADIUS).select("content", "item").distinct()
    )
    counted = lambda frame, name: frame.select(name, F.explode("shingles").alias("h")).groupBy(name, "h").agg(F.count("*").alias(f"{name}_c"))
    shared = pairs.join(counted(contents, "content"), "content").join(_if_small(counted(items, "item")), ["item", "h"])
    shared = shared.groupBy("content", "item").agg(F.sum(F.least("content_c", "item_c")).alias("shared"))
    sizes = items.select("item", F.size("shingles").alias("item_n"))
    both = shared.join(contents.select("content", F.size("shingles").alias("content_n")), "content").join(_if_small(sizes), "item")
    found = both.withColumn("similarity", F.col("shared") / (F.col("item_n") + F.col("content_n") - F.col("shared"))).where(F.col("similarity") >= SIMILARITY)
    best = F.max_by(F.struct("start", "n"), F.struct("similarity", -F.col("start"))).alias("at")
    hits = windows.drop("words").join(found.select("content", "item", "similarity"), "content").groupBy("key", "item").agg(F.max("similarity").alias("similarity"), best)
    return hits.select(F.col("key").alias(key), F.col("item").alias(item), "similarity", F.col("at.start").alias("first_word"), F.col("at.n").alias("n_words"))
