"""Remove long runs of words that occur elsewhere in the corpus.

Texts are recompressed: rounds of the same local rules replace runs and pairs of
neighbouring symbols by new ones. Names are codes of what a symbol stands for,
so every task gives the same name, and equal passages get equal symbols inside
whatever surrounds them. Shared symbols show where repeats may be; windows
there are then verified against all others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text_blocks import (
    answered, is_in, repeated, sent_rows, SENT, shared_by_blocks, sliding_minimum, text_blocks, with_answers,
)
from strata.llm.word_codes import FACTOR, mixed, window_codes, word_codes

WINDOW = 35
#: Symbols cover up to 8 words, and what lies 8 or more words away never changes them.
LONGEST = MARGIN = 8
CONTEXT = WINDOW - (WINDOW - 2 * MARGIN - LONGEST + 1) + 1  # words around a symbol that all its windows hold
POSITION_BITS = np.uint64(28)


def recompress(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a word sequence and their first positions."""
    at = np.arange(len(codes))

    def merge(codes: np.ndarray, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = codes.copy()
        codes[first] = mixed(codes[first] * FACTOR + codes[first + 1])
        keep = np.ones(len(codes), bool)
        keep[first + 1] = False
        return codes[keep], at[keep]

    same = np.concatenate([[False], codes[1:] == codes[:-1], [False, False]])
    runs = np.flatnonzero(~same[:-3] & same[1:-2] & ~same[2:-1]) if len(codes) > 1 else at[:0]
    codes, at = merge(codes, at, runs)
    for level in (1, 2):
        side = mixed(codes + np.uint64(level)) & np.uint64(1)
        codes, at = merge(codes, at, np.flatnonzero((side[:-1] == 0) & (side[1:] == 1)))
    return codes, at


class _Block:
    """The words of a block's documents in one array."""

    def __init__(self, docs: pd.DataFrame) -> None:
        self.words = [t.encode("utf-8", "surrogatepass").split() for t in docs["text"]]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.codes = word_codes([w for words in self.words for w in words])
        doc = np.repeat(np.arange(len(self.words)), self.sizes)
        self.starts = np.flatnonzero(doc[WINDOW - 1 :] == doc[: max(len(doc) - WINDOW + 1, 0)])
        self.owner = self.context = np.empty(0, np.uint64)
        if len(self.starts):
            self._name_windows()

    def _name_windows(self) -> None:
        """Each window's owner is one of the symbols inside it, chosen by
        name. ``context`` codes the words around it: equal windows have equal ones."""
        symbols, at = recompress(self.codes)
        order = np.full(len(self.codes), ~np.uint64(0))
        order[at] = mixed(symbols) >> POSITION_BITS << POSITION_BITS | at.astype(np.uint64)
        least = sliding_minimum(order, WINDOW - 2 * MARGIN - LONGEST + 1)
        self.owner = (least[self.starts + MARGIN] & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
        self.context = window_codes(self.codes, CONTEXT)[self.owner - MARGIN]

    def context_codes(self) -> np.ndarray:
        return self.context[np.flatnonzero(np.diff(self.owner, prepend=-1))]

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and codes of the windows whose context occurs twice or more."""
        known = np.union1d(shared, repeated(self.context_codes()))
        starts = self.starts[is_in(self.context, known)]
        return starts, window_codes(self.codes, WINDOW)[starts]


def remove_repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, n_words, n_removed, kept_sha256
    and the kept words joined by spaces (``kept_text``). A word is removed if a
    window of 35 words that covers it starts anywhere else, in the same text
    too; repeated rows are texts of their own. NULL texts have no words."""
    key_type = docs.schema[key].dataType.simpleString()
    blocks, count = text_blocks(docs, key, text)

    def contexts(rows: pd.DataFrame) -> pd.DataFrame:
        return sent_rows(rows["block"].iloc[0], count, np.unique(_Block(rows).context_codes()))

    def windows(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return sent_rows(0, count, np.empty(0, np.uint64))
        return sent_rows(rows["block"].iloc[0], count, np.unique(_Block(rows).candidates(answered(answers))[1]))

    def kept(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows)
        # Candidates of this block alone need no answer; shared ones are in it.
        codes = window_codes(block.codes, WINDOW)[block.starts] if len(block.starts) else np.empty(0, np.uint64)
        again = block.starts[is_in(codes, np.union1d(answered(answers), repeated(codes)))]
        cover = np.zeros(len(block.codes) + 1, np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + WINDOW, -1)
        keep, out, at = np.cumsum(cover)[:-1] == 0, [], 0
        for name, words in zip(rows["key"], block.words):
            own = keep[at : at + len(words)]
            at += len(words)
            rest = b" ".join(words if own.all() else [w for w, k in zip(words, own) if k])
            out.append((name, len(words), int(len(own) - own.sum()), hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=[key, "n_words", "n_removed", "kept_sha256", "kept_text"])

    shared = shared_by_blocks(blocks.groupBy("block").applyInPandas(contexts, SENT))
    verified = shared_by_blocks(with_answers(blocks, shared, windows, SENT))
    schema = f"`{key}` string, n_words long, n_removed long, kept_sha256 string, kept_text string"
    return with_answers(blocks, verified, kept, schema).withColumn(key, F.col(key).cast(key_type))
