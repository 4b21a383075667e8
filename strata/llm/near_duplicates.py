"""Join documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Chosen-path join: each run sends a document's set down the paths of a few of
its sampled tokens, so similar sets meet in a bucket; buckets that stay large
split again on further tokens. Runs repeat until the target recall. Small
buckets are compared by their tokens, which only groups candidates; the exact
sets of each candidate group are then compared once. Equal sets travel as one, and
large groups are compared in pairs of blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.word_codes import FACTOR, HALF, mixed, window_codes, word_codes

WORDS = 5
SIMILARITY = 0.8
TOKENS = 64  # minhash values that stand for a set on its paths
LEVELS = 3
RECALL = 0.999
BUCKET = 200  # larger buckets split again
CANDIDATE = 0.6  # share of equal tokens, four deviations under SIMILARITY
BLOCK = 1000  # sets compared at once
_SEEDS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64))


def runs_for(recall: float, levels: int = LEVELS) -> int:
    """A set takes 1 / SIMILARITY paths on average at each level; a pair at the
    threshold shares one. Runs until a pair was together at the last level in
    one of them with probability ``recall``."""
    met = 1.0
    for _ in range(levels):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct codes of a text's shingles, ascending. A text of one to four
    words is one shingle; one without words has none."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    return np.unique(window_codes(word_codes(words), min(WORDS, len(words)))) if words else np.empty(0, np.uint64)


def _tokens(shingles: np.ndarray) -> np.ndarray:
    return np.array([((shingles ^ s) * FACTOR).min() >> HALF for s in _SEEDS]).astype(np.uint32)


def _paths(tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Where a set goes from each node: on each token with probability 1 / (SIMILARITY * TOKENS)."""
    codes = mixed(mixed(tokens ^ _SEEDS) ^ nodes[:, None])
    return codes[mixed(codes) < np.uint64(2**64 / (SIMILARITY * TOKENS))]


def _sets(text: Column) -> Column:
    """Digest of the shingle set, its tokens and the first nodes."""
    roots = mixed(np.arange(101, 101 + runs_for(RECALL), dtype=np.uint64))

    @F.pandas_udf("digest binary, tokens binary, nodes array<long>")
    def sets(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            s = shingle_set(t)
            tokens = _tokens(s) if len(s) else s
            digest = np.array([len(s), s.sum(), mixed(s).sum()], np.uint64).tobytes()
            out.append((digest if len(s) else None, tokens.tobytes(), _paths(tokens, roots).view(np.int64) if len(s) else []))
        return pd.DataFrame(out, columns=["digest", "tokens", "nodes"])

    return sets(text)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _next_nodes(tokens: pd.Series, node: pd.Series) -> pd.Series:
    return pd.Series([_paths(np.frombuffer(t, np.uint32), np.array([n], np.int64).view(np.uint64)).view(np.int64) for t, n in zip(tokens, node)])


def _roots(similar: np.ndarray) -> np.ndarray:
    """Least member of each connected part of a symmetric relation."""
    label = np.arange(len(similar))
    while True:
        new = np.where(similar, label, len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Adds ``side`` and ``pair``: groups of more than BLOCK rows are dealt into
    blocks, and every pair of blocks meets once."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(sizes, group).withColumn("side", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other)
    return dealt.withColumn("pair", F.xxhash64(group, F.least("side", "other"), F.greatest("side", "other"))).withColumn("alone", F.col("side") == F.col("other")).drop("blocks")


def _each_pair(rows: pd.DataFrame):
    """The rows of each pair of blocks that a task got together."""
    order = np.argsort(rows["pair"].to_numpy(), kind="stable")
    begins = np.flatnonzero(np.diff(rows["pair"].to_numpy()[order], prepend=np.nan) != 0)
    for part in np.split(order, begins[1:]):
        if len(part) > 1:
            yield rows.iloc[part]


def _candidates(rows: pd.DataFrame) -> pd.DataFrame:
    """The sets of a bucket that are connected by pairs whose tokens agree
    often enough, each linked to one of them: never more links than sets."""
    found = [np.empty((0, 2), np.int64)]
    for part in _each_pair(rows):
        ids = part["set_id"].to_numpy()
        tokens = np.frombuffer(b"".join(part["tokens"]), np.uint32).reshape(-1, TOKENS)
        left = np.arange(len(ids))
        while len(left) > 1:
            root, left = left[0], left[1:]
            todo = [root]
            while todo and len(left):
                near = (tokens[left] == tokens[todo.pop()]).mean(axis=1) >= CANDIDATE
                found.append(np.column_stack([np.full(near.sum(), ids[root]), ids[left[near]]]))
                todo += left[near].tolist()
                left = left[~near]
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()


def _verified(rows: pd.DataFrame) -> pd.DataFrame:
    """For every set of a candidate group, how many documents its similar sets
    stand for, and the least set it is connected to here."""
    out = []
    for part in _each_pair(rows):
        sets = [shingle_set(t) for t in part["text"]]
        sizes = np.array([len(s) for s in sets])
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(codes, kind="stable")
        for at in range(0, len(names), 4096):  # some shingles at a time
            low, high = np.searchsorted(codes[order], [at, at + 4096])
            held = np.zeros((len(sets), 4096), np.float32)
            held[owner[order[low:high]], codes[order[low:high]] - at] = 1
            common += held @ held.T
        similar = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(similar, False)
        side, ids = part["side"].to_numpy(), part["set_id"].to_numpy()
        # Two different blocks: pairs inside one of them are counted where it is alone.
        counted = similar if part["alone"].iloc[0] else similar & (side[:, None] != side)
        links = counted @ part["copies"].to_numpy()
        out.append(pd.DataFrame({"a": ids, "b": ids[_roots(similar)], "links": links.astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")


def connected(links: DataFrame) -> DataFrame:
    """(set_id, group): the least member of the connected part of each linked
    set. Labels spread along links and jump to their own label's label, so few
    rounds suffice; each is written to the checkpoint folder."""
    # Both directions and each end itself, from one pass over the links.
    ends = [F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x in "ab" for y in "ab"]
    both = links.select(F.inline(F.array(*ends))).distinct().checkpoint()
    labels, total = both.groupBy("a").agg(F.min("b").alias("label")), None
    while True:
        up = labels.select(F.col("a").alias("label"), F.col("label").alias("up"))
        labels = labels.join(up, "label").select("a", F.col("up").alias("label")).checkpoint()
        new = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new == total or new is None:
            return labels.select(F.col("a").alias("set_id"), F.col("label").alias("group"))
        total = new
        spread = both.join(labels.select(F.col("a").alias("b"), "label"), "b")
        labels = spread.groupBy("a").agg(F.min("label").alias("label"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``class_id`` (the least key among
    the documents it is connected to), ``n_links`` (documents with a similarity
    of 0.8 or more, equal ones included) and ``n_copies`` (documents with an
    equal set, itself included). Texts without words are alone. Keys are
    integers; rows with equal keys are taken to have equal texts."""
    rows = docs.select(F.col(key).alias("key"), _sets(F.col(text)).alias("s")).select("key", "s.*").checkpoint()
    # A set is known by the least key that has it.
    sets = rows.where("digest is not null").groupBy("digest").agg(
        F.min("key").alias("set_id"), F.count("*").alias("copies"), F.first("tokens").alias("tokens"), F.first("nodes").alias("nodes")
    ).checkpoint()
    tokens = sets.select("set_id", "tokens")
    at = sets.select("set_id", F.explode("nodes").alias("node"))
    leaves = []
    for level in range(LEVELS):
        sizes = at.groupBy("node").count()
        last = level == LEVELS - 1
        small = sizes.where(F.col("count") > 1 if last else F.col("count").between(2, BUCKET)).select("node")
        leaves.append(at.join(small, "node"))
        if not last:
            large = at.join(sizes.where(F.col("count") > BUCKET).select("node"), "node").join(tokens, "set_id")
            at = large.select("set_id", F.explode(_next_nodes("tokens", "node")).alias("node")).checkpoint()
    buckets = leaves[0].unionAll(leaves[1]).unionAll(leaves[2]).join(tokens, "set_id")
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1) * 8
    together = lambda frame: frame.withColumn("task", F.pmod("pair", F.lit(tasks))).groupBy("task")
    groups = connected(together(_in_blocks(buckets, "node")).applyInPandas(_candidates, "a long, b long"))
    members = sets.select("set_id", "copies").join(groups, "set_id")

    texts = docs.select(F.col(key).alias("set_id"), F.col(text).alias("text"))
    full = members.join(texts, "set_id").dropDuplicates(["set_id"])
    compared = together(_in_blocks(full, "group")).applyInPandas(_verified, "a long, b long, links long").checkpoint()
    classes = connected(compared.select("a", "b")).withColumnRenamed("group", "class_id")
    counts = compared.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    known = sets.select("digest", "set_id", "copies").join(classes, "set_id", "left").join(counts, "set_id", "left")
    return rows.select("key", "digest").join(known, "digest", "left").select(
        F.col("key").alias(key),
        F.coalesce("class_id", "set_id", "key").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("n_copies"),
    )
