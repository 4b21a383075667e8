"""Remove long byte strings that an earlier document holds too.

Every 50-byte window belongs to an anchor inside it, the eight bytes with the
least code among those it may choose from, so equal windows have equal anchors
at equal places. Anchors whose surroundings occur once in the corpus are done.
The others meet, with the bytes around them, in the bucket of their
surroundings, where each window learns whether a smaller key holds it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import decompress

from strata.llm.text_blocks import (
    ANSWER, is_in, repeated, sent_rows, SENT, sliding_minimum, text_blocks, with_answers,
)
from strata.llm.word_codes import FACTOR, mixed, window_codes

WINDOW = 50
CHOICES = 27  # places at which a window may have its anchor: its first 27
ANCHOR = 8
CONTEXT = WINDOW - CHOICES + 1  # bytes from the anchor on that all its windows hold: three times ANCHOR
PIECE = WINDOW + CHOICES - 1  # bytes of all windows that an anchor may have
POSITION_BITS = np.uint64(28)
#: Codes of contexts travel with so many bytes, beside the number of their bucket. Two contexts with one
#: code only cost a needless comparison, and a bucket holds a few 100,000 of them at any size of the corpus.
CONTEXT_BYTES = 5
#: A code for each byte value at each place of a piece, and for its two limits.
CODES = mixed(np.arange(1, (PIECE + 2) * 256 + 1, dtype=np.uint64)).reshape(-1, 256)
NO_KEY = np.iinfo(np.int64).max
#: What an anchor sends: its piece, the first window inside the document and the one behind the last, the key.
RECORD = np.dtype([("piece", np.uint8, PIECE), ("low", np.uint8), ("high", np.uint8), ("key", "<i8")])


class _Block:
    """The bytes of a block's documents in one array, and their anchors."""

    def __init__(self, docs: pd.DataFrame, buckets: int) -> None:
        self.texts = [t.encode("utf-8", "surrogatepass") for t in docs["text"]]
        self.keys = np.array([NO_KEY if k is None else int(k) for k in docs["key"]], np.int64)
        sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.ends = np.cumsum(sizes)
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        last = np.maximum(sizes - WINDOW + 1, 0)
        inside = np.concatenate([[0], np.cumsum(last)])
        self.starts = np.arange(inside[-1]) + np.repeat(self.ends - sizes - inside[:-1], last)
        self.owner = self.anchors = self.anchor_of = np.empty(0, np.int64)
        self.context = np.empty(0, np.uint64)
        if len(self.starts):
            codes = self.data.astype(np.uint64) + np.uint64(1)
            short = window_codes(codes, ANCHOR)
            order = short >> POSITION_BITS << POSITION_BITS
            order |= np.arange(len(order), dtype=np.uint64)
            least = sliding_minimum(order, CHOICES)[self.starts]
            self.owner = (least & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
            # An anchor of two documents' windows can't be: it lies inside each of its windows.
            new = np.diff(self.owner, prepend=-1) != 0
            self.anchors, self.anchor_of = self.owner[new], np.cumsum(new) - 1
            context = np.zeros(len(self.anchors), np.uint64)
            for place in range(0, CONTEXT, ANCHOR):
                context = context * FACTOR + short[self.anchors + place]
            number, bucket = np.divmod(mixed(context), np.uint64(buckets))
            self.context = (number & np.uint64((1 << 8 * CONTEXT_BYTES) - 1)) * np.uint64(buckets) + bucket

    def records(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors (by index) whose context occurs again, their records and piece codes."""
        chosen = np.flatnonzero(is_in(self.context, np.union1d(shared, repeated(self.context))))
        at = self.anchors[chosen] - (CHOICES - 1)
        doc = np.searchsorted(self.ends, self.anchors[chosen], side="right")
        begins = np.concatenate([[0], self.ends])[doc]
        records = np.zeros(len(chosen), RECORD)
        records["low"] = np.maximum(begins - at, 0)
        records["high"] = np.minimum(self.ends[doc] - WINDOW + 1 - at, CHOICES)
        records["key"] = self.keys[doc]
        padded = np.pad(self.data, PIECE)
        piece = np.lib.stride_tricks.sliding_window_view(padded, PIECE)[at + PIECE]
        ends = self.ends[doc] if len(chosen) else at
        edge = np.flatnonzero((at < begins) | (at + PIECE > ends))
        place = at[edge, None] + np.arange(PIECE)
        piece[edge] *= (place >= begins[edge, None]) & (place < ends[edge, None])
        records["piece"] = piece
        code = np.zeros(len(chosen), np.uint64)
        for codes, column in zip(CODES, (*np.ascontiguousarray(piece.T), records["low"], records["high"])):
            code += codes[column]
        return chosen, records, code


def _packed(numbers: np.ndarray) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CONTEXT_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    numbers = np.zeros((len(data) // CONTEXT_BYTES, 8), np.uint8)
    numbers[:, :CONTEXT_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, CONTEXT_BYTES)
    return numbers.view("<u8").ravel()


def _shared_contexts(rows: pd.DataFrame) -> pd.DataFrame:
    """For every block, those of its contexts in this bucket that another block sent too."""
    own = [_unpacked(c) for c in rows["codes"]]
    shared = repeated(np.concatenate(own))
    return rows[["block", "bucket"]].assign(codes=[_packed(c[is_in(c, shared)]) for c in own])


def _contexts_in(answers: pd.DataFrame, buckets: int) -> np.ndarray:
    """The contexts that a block's answers name, ascending."""
    parts = [_unpacked(c) * np.uint64(buckets) + np.uint64(b) for b, c in zip(answers["bucket"], answers["codes"])]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def _first_holders(codes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal codes the index with the smallest key; and for every code the index of its holder."""
    order = np.lexsort((keys, codes))
    new = np.concatenate([[True], codes[order][1:] != codes[order][:-1]]) if len(codes) else np.empty(0, bool)
    holder = np.empty(len(codes), np.int64)
    holder[order] = order[new][np.cumsum(new) - 1]
    return order[new], holder


def _seen_before(rows: pd.DataFrame) -> pd.DataFrame:
    """For every record of a bucket, which of its windows a smaller key holds, as bits."""
    records = np.frombuffer(b"".join(map(decompress, rows["extra"])), RECORD)
    names = np.frombuffer(b"".join(rows["codes"]), np.uint64)
    low, high, keys = (records[name].copy() for name in ("low", "high", "key"))
    earlier = np.zeros(len(records), np.uint64)
    # Equal windows lie at equal places of their pieces, so each place is compared by itself.
    sums = np.zeros((PIECE + 1, len(records)), np.uint64)
    for place, column in enumerate(np.ascontiguousarray(records["piece"].T)):
        np.add(sums[place], CODES[place][column], out=sums[place + 1])
    for place in range(CHOICES):
        inside = np.flatnonzero((low <= place) & (place < high))
        if len(inside):
            codes = (sums[place + WINDOW] - sums[place])[inside]
            order = np.argsort(codes)
            codes, inside = codes[order], inside[order]
            begins = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            own = keys[inside]
            least = np.repeat(np.minimum.reduceat(own, begins), np.diff(begins, append=len(codes)))
            earlier[inside[least < own]] |= np.uint64(1 << place)
    out, at = [], 0
    for packed in rows["codes"]:
        part = slice(at, at + len(packed) // 8)
        some = earlier[part] > 0
        out.append(np.column_stack([names[part][some], earlier[part][some]]).tobytes())
        at = part.stop
    return rows[["block", "bucket"]].assign(codes=out)


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, n_bytes, n_removed, n_spans (runs
    of removed bytes), kept_sha256 and the remaining bytes (``kept``). A byte is
    removed if a 50-byte string that covers it also starts in a document with a
    smaller key. Keys are integers, and a NULL key comes last; rows with equal keys
    don't count as earlier for each other. A NULL text is empty."""
    key_type = docs.schema[key].dataType.simpleString()
    blocks, count = text_blocks(docs, key, text)

    def contexts(rows: pd.DataFrame) -> pd.DataFrame:
        sent = sent_rows(rows["block"].iloc[0], count, np.unique(_Block(rows, count).context))
        return sent.assign(codes=[_packed(np.frombuffer(c, np.uint64) // np.uint64(count)) for c in sent["codes"]])

    def pieces(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows, count)
        chosen, records, codes = block.records(_contexts_in(answers, count))
        first, _ = _first_holders(codes, records["key"])
        number = rows["block"].iloc[0] if len(rows) else 0
        return sent_rows(number, count, codes[first], records[first], by=block.context[chosen[first]])

    def cut(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows, count)
        kinds = answers["bucket"] < 0
        about_contexts = answers[kinds].assign(bucket=-1 - answers["bucket"][kinds])
        chosen, records, codes = block.records(_contexts_in(about_contexts, count))
        table = np.frombuffer(b"".join(answers["codes"][~kinds]), np.uint64).reshape(-1, 2)
        table = table[np.argsort(table[:, 0])]
        bits = np.zeros(len(block.anchors), np.uint64)
        if len(chosen):
            _, holder = _first_holders(codes, records["key"])
            own = np.zeros(len(chosen), np.uint64)
            if len(table):
                at = np.minimum(np.searchsorted(table[:, 0], codes), len(table) - 1)
                own = np.where(table[at, 0] == codes, table[at, 1], np.uint64(0))
            bits[chosen] = np.where(records["key"][holder] < records["key"], ~np.uint64(0), own)
        place = (block.starts - block.owner + CHOICES - 1).astype(np.uint64)
        again = block.starts[(bits[block.anchor_of] >> place & np.uint64(1)).astype(bool)]
        cover = np.zeros(len(block.data) + 1, np.int64)
        cover[again] += 1
        cover[again + WINDOW] -= 1
        gone, out, begin = np.cumsum(cover)[:-1] > 0, [], 0
        for name, data, end in zip(rows["key"], block.texts, block.ends):
            own = gone[begin:end]
            rest = block.data[begin:end][~own].tobytes() if own.any() else data
            spans = int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1))
            out.append((name, len(data), int(own.sum()), spans, hashlib.sha256(rest).hexdigest(), rest))
            begin = end
        return pd.DataFrame(out, columns=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    sent = blocks.groupBy("block").applyInPandas(contexts, SENT)
    shared = sent.groupBy("bucket").applyInPandas(_shared_contexts, ANSWER)
    seen = with_answers(blocks, shared, pieces, SENT).groupBy("bucket").applyInPandas(_seen_before, ANSWER)
    # The last step needs both answers; those about contexts are told apart by a negative bucket.
    both = shared.selectExpr("block", "-1 - bucket as bucket", "codes").unionAll(seen)
    schema = f"`{key}` string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return with_answers(blocks, both, cut, schema).withColumn(key, F.col(key).cast(key_type))
