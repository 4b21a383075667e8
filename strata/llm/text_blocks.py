"""Exchange of codes between blocks of documents.

Documents are dealt into blocks of bounded size by a hash of their key. Every
block sends codes of its texts to buckets, a bucket sees which codes several
blocks hold, and the blocks get that answer back. A block sends each code once,
however often it holds it, so a passage in a third of all documents weighs no
more than one per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress

BLOCK_BYTES = 4 << 20
SENT = "block int, bucket int, codes binary, extra binary"
ANSWER = "block int, bucket int, codes binary"


def text_blocks(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """(block, key, text) shuffled once by block, and the number of blocks. A NULL
    text is empty. Keys become strings: beside a NULL, pandas would round large numbers."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = int(size // BLOCK_BYTES) + 1
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(key)), F.lit(count)).cast("int").alias("block"),
        F.col(key).cast("string").alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    return rows.repartition("block"), count


def sent_rows(
    block: int, buckets: int, codes: np.ndarray, extra: np.ndarray | None = None, by: np.ndarray | None = None
) -> pd.DataFrame:
    """Distinct codes of a block, one row per bucket. ``extra`` holds a row for
    each code, compressed; ``by`` are the codes that choose the buckets, if not the codes themselves."""
    target = ((codes if by is None else by) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    bucket = target[order]
    begins = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = np.split(order, begins[1:])
    return pd.DataFrame(
        {
            "block": block,
            "bucket": bucket[begins].astype("int32"),
            "codes": [codes[p].tobytes() for p in parts] if len(codes) else [],
            "extra": [b"" if extra is None else compress(extra[p].tobytes(), 3) for p in parts] if len(codes) else [],
        }
    ).astype({"block": "int32"})


def shared_by_blocks(sent: DataFrame) -> DataFrame:
    """For every block, those of its codes that another block sent too."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(c, np.uint64) for c in rows["codes"]]
        codes, counts = np.unique(np.concatenate(own), return_counts=True)
        shared = codes[counts > 1]
        return rows[["block", "bucket"]].assign(codes=[c[is_in(c, shared)].tobytes() for c in own])

    return sent.groupBy("bucket").applyInPandas(answer, ANSWER)


def is_in(codes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which codes an ascending array holds."""
    if not len(ordered):
        return np.zeros(len(codes), bool)
    return ordered[np.minimum(np.searchsorted(ordered, codes), len(ordered) - 1)] == codes


def answered(answers: pd.DataFrame) -> np.ndarray:
    """All codes of a block's answers, ascending."""
    return np.sort(np.frombuffer(b"".join(answers["codes"]), np.uint64))


def repeated(codes: np.ndarray) -> np.ndarray:
    """The codes that occur more than once, ascending."""
    codes, counts = np.unique(codes, return_counts=True)
    return codes[counts > 1]


def with_answers(blocks: DataFrame, answers: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``function(documents, answers)`` for every block, whether or not it got an answer."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(function, schema)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    length = 1
    while 2 * length <= width:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return values if length == width else np.minimum(values[: len(values) - (width - length)], values[width - length :])
