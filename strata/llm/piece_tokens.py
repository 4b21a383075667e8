"""Encode texts as vocabulary pieces and decode them again.

The vocabulary comes from a SentencePiece model file. Pieces lie in a
double-array trie over their bytes; the Viterbi algorithm finds the
segmentation with the highest sum of log probabilities. Characters without a piece
become byte pieces, so every text survives the round trip, except that a
literal ``▁`` comes back as the space it stands for.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # how far below the worst piece an unknown character scores
CACHED_CHUNKS = 200_000
TOGETHER = 256  # texts encoded at once
WINDOW = 1024  # places tried at once while the trie is built
#: Pieces of merge models have a rank instead of a probability. By the law of Zipf and
#: Mandelbrot, the piece of rank r is as frequent as 1 / (r + RANK_OFFSET).
RANK_OFFSET = 200


def default_model_path() -> str:
    """The byte-fallback model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def rank_log_scores(scores: np.ndarray) -> np.ndarray:
    """Log probabilities of pieces whose scores are negative ranks."""
    ranks = np.minimum(-scores, len(scores))
    return np.float32(-np.log((ranks + RANK_OFFSET) * np.log1p(len(scores) / RANK_OFFSET)))


class DoubleArrayTrie:
    """Byte strings to ids. The child of state ``s`` for byte ``b`` is
    ``base[s] + b + 1`` if ``check`` there says ``s``; ``ids`` is -1 inside."""

    def __init__(self, keys: dict[bytes, int]) -> None:
        tree: dict = {}
        for key, value in keys.items():
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = value
        base, check, ids = [0], [0], [-1]
        taken = np.ones(1, bool)
        todo, free, roomy = [(0, tree)], 257, 0

        def grow(size: int) -> None:
            nonlocal taken
            more = max(size, 2 * len(check)) - len(check)
            base.extend([0] * more)
            check.extend([-1] * more)
            ids.extend([-1] * more)
            taken = np.concatenate([taken, np.zeros(more, bool)])

        while todo:
            state, node = todo.pop()
            ids[state] = node.pop(-1, -1)
            if not node:
                continue
            offsets = [b + 1 for b in node]
            if len(offsets) == 1:  # any free place will do that every byte can reach
                while free < len(check) and taken[free]:
                    free += 1
                at = free - offsets[0]
            else:  # try many places at once, from where the last one was found
                at = roomy
                while True:
                    if at + WINDOW + 257 > len(check):
                        grow(at + WINDOW + 257)
                    clash = np.zeros(WINDOW, bool)
                    for offset in offsets:
                        clash |= taken[at + offset : at + offset + WINDOW]
                    if not clash.all():
                        at += int(clash.argmin())
                        break
                    at += WINDOW
                roomy = max(roomy, at - WINDOW // 2)
            if at + 257 > len(check):
                grow(at + 257)
            base[state] = at
            for b, child in node.items():
                check[at + b + 1] = state
                taken[at + b + 1] = True
                todo.append((at + b + 1, child))
        grow(len(check) + 257)
        self.base, self.check, self.ids = base, check, ids


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id. ``byte_ids`` are the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: list[float]
    ordinary: list[bool]
    byte_ids: list[int]
    unknown_id: int

    @staticmethod
    def load(path: str) -> Vocabulary:
        """From a SentencePiece model file, unigram or merges."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        scores = np.array([model.get_score(i) for i in ids])
        if scores.min() < -1000:  # no log probability
            scores = rank_log_scores(scores)
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        return Vocabulary(
            [model.id_to_piece(i) for i in ids],
            scores.tolist(),
            [not s for s in special],
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
            model.unk_id(),
        )


class PieceCodec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        v = self.vocabulary = vocabulary
        used = [i for i, ordinary in enumerate(v.ordinary) if ordinary]
        self.trie = DoubleArrayTrie({v.pieces[i].encode(): i for i in used})
        self.longest = max((len(v.pieces[i].encode()) for i in used), default=0)
        self.unknown_score = min((v.scores[i] for i in used), default=0.0) - UNKNOWN_PENALTY
        # Without a piece that has a space mark behind another character, no
        # piece crosses the gap before a word: words can be encoded one by one.
        self.by_word = not any(SPACE in v.pieces[i].lstrip(SPACE) for i in used)
        # Nor does one cross a line end or tab that is in no piece.
        gaps = "".join(c for c in "\t\n\r" if not any(c in v.pieces[i] for i in used))
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}{gaps}]+|{SPACE}+" + (f"|[{gaps}]+" if gaps else ""))
        self.cache: dict[str, bytes] = {}
        room = [-1] * 257  # the byte that ends a chunk leads nowhere
        self.arrays = [np.array(part + room, np.int32) for part in (self.trie.base, self.trie.check, self.trie.ids)]
        self.scores = np.array(v.scores)
        self.bytes_of = [p.replace(SPACE, " ").encode() if o else b"" for p, o in zip(v.pieces, v.ordinary)]
        for b, i in enumerate(v.byte_ids):
            self.bytes_of[i] = bytes([b])

    def _best(self, chunk: str) -> bytes:
        """Ids of the best segmentation, as packed 32-bit integers. Of equal
        ones, the longer last piece wins."""
        data, v = chunk.encode("utf-8", "surrogatepass"), self.vocabulary
        base, check, pieces, scores = self.trie.base, self.trie.check, self.trie.ids, v.scores
        none, size = float("-inf"), len(data)
        best, back = [none] * (size + 1), [(0, 0)] * (size + 1)
        best[0] = 0.0
        for at, so_far in enumerate(best):
            if so_far == none or at == size:  # inside a character
                continue
            lead = data[at]
            whole = at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            state, end, single = 0, at, False
            for byte in data[at : at + self.longest]:
                step = base[state] + byte + 1
                if check[step] != state:
                    break
                state = step
                end += 1
                piece = pieces[step]
                if piece >= 0:
                    if end == whole:
                        single = True
                    score = so_far + scores[piece]
                    if score > best[end]:
                        best[end] = score
                        back[end] = at, piece
            if not single and so_far + self.unknown_score > best[whole]:
                best[whole], back[whole] = so_far + self.unknown_score, (at, -1)
        at = size
        ids: list[int] = []
        while at:
            start, piece = back[at]
            ids += [piece] if piece >= 0 else [v.byte_ids[b] for b in reversed(data[start:at])]
            at = start
        return np.array(ids[::-1], dtype=np.int32).tobytes()

    def _best_of_all(self, chunks: list[str]) -> Iterator[bytes]:
        """``_best`` of many short chunks at once."""
        base, check, pieces = self.arrays
        encoded = [c.encode("utf-8", "surrogatepass") for c in chunks]
        data = np.frombuffer(b"\xff".join(encoded) + b"\xff", np.uint8)
        ends = np.flatnonzero(data == 0xFF)
        begins = np.concatenate([[0], ends[:-1] + 1])
        # All pieces at all places: walk the trie from every place at the same time.
        start = end = np.arange(len(data), dtype=np.int32)
        state, found = np.zeros(len(data), np.int32), []
        while len(state):
            step = base[state] + data[end] + 1
            on = check[step] == state
            start, end, state = start[on], end[on] + 1, step[on]
            piece = pieces[state]
            some = piece >= 0
            found.append((start[some], end[some], piece[some]))
        start, end, piece = map(np.concatenate, zip(*found))
        # A chunk with a character that is no piece of its own is left to ``_best``.
        width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        alone = (data & 0xC0 == 0x80) | (data == 0xFF)
        alone[start[end - start == width[start]]] = True
        whole = np.logical_and.reduceat(alone, begins)
        # Places at the same distance from their chunk's begin are settled together, left to right.
        distance = start - np.repeat(begins, ends - begins + 1)[start]
        order = np.argsort(distance.astype(np.int16), kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        best, back = np.full(len(data) + 1, -np.inf), np.zeros(len(data) + 1, np.int64)
        best[begins] = 0.0
        cuts = np.append(np.flatnonzero(np.diff(distance[order], prepend=-1)), len(order))
        for low, high in zip(cuts[:-1], cuts[1:]):
            score = best[start[low:high]] + self.scores[piece[low:high]]
            better = np.flatnonzero(score > best[end[low:high]])
            best[end[low + better]] = score[better]
            back[end[low + better]] = low + better
        at, chunk, path = ends[whole], np.flatnonzero(whole), []
        while len(at):
            last = back[at]
            path.append((chunk, piece[last]))
            at = start[last]
            on = at > begins[chunk]
            at, chunk = at[on], chunk[on]
        owner, ids = (np.concatenate(p[::-1]) for p in zip(*path)) if path else (np.empty(0, np.int64),) * 2
        packed = ids[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        behind = 4 * np.cumsum(np.bincount(owner, minlength=len(chunks)))
        low = 0
        for text, plain, high in zip(chunks, whole.tolist(), behind.tolist()):
            yield packed[low:high] if plain else self._best(text)
            low = high

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; a NULL or empty text has none. Different words
        are segmented once, together, and kept for the next texts."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        chunks = [(self.chunks.findall(m) if self.by_word else [m]) if m else [] for m in marked]
        cache, used = self.cache, set().union(*chunks)
        if len(cache) + len(used) > CACHED_CHUNKS:
            cache.clear()
        new = [c for c in used if c not in cache]
        short = [c for c in new if len(c) < 64]
        known = cache | {c: self._best(c) for c in new if len(c) >= 64} if len(short) < len(new) else cache
        found = dict(zip(short, self._best_of_all(short))) if short else {}
        cache.update(found)
        if known is not cache:
            known.update(found)
        return [np.frombuffer(b"".join(map(known.__getitem__, c)), np.int32) for c in chunks]

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the mark before its first word is dropped."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The same rows with one more column, ``ids``: array<int>. A column of that
    name is replaced."""
    kept = docs.drop(ids)
    codec = PieceCodec(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, rows = batch.column(text), []
            for at in range(0, len(column), TOGETHER):
                rows += codec.encode_all(column.slice(at, TOGETHER).to_pylist())
            ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            values = np.concatenate(rows) if rows else np.empty(0, np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    return kept.mapInArrow(encoded, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_pieces(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """The same rows with the text of their ids in column ``text``; NULL ids
    have the empty text."""
    kept = docs.drop(text)
    codec = PieceCodec(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (np.asarray(r.values, np.int32) if r.is_valid else np.empty(0, np.int32) for r in batch.column(ids))
            texts = pa.array([codec.decode(r) for r in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text])

    return kept.mapInArrow(decoded, T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())]))
