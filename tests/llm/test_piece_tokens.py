"""Piece encoding against the sentencepiece library and exhaustive search."""

import os
import random
import struct

import numpy as np
import pytest
import sentencepiece

from strata.llm.piece_tokens import PieceCodec, SPACE, Vocabulary, decode_pieces, default_model_path, encode_pieces


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabulary.load(default_model_path())


TEXTS = ["Hello world", " two  spaces ", "naïve café 漢字 \U0001f600!", "a\n\tb", "x" * 300, "the end. The end?", "\x00\x01"]


def unigram_model(vocabulary):
    """The library's model for the vocabulary's scores."""
    with open(default_model_path(), "rb") as file:
        proto = bytearray(file.read())
    at = 0
    for piece, score in zip(vocabulary.pieces, vocabulary.scores):
        size = len(piece.encode())
        # A piece is a short message: tag, length, then tag, length and text, then tag and score.
        assert proto[at] == 0x0A and proto[at + 1] < 128 and proto[at + 3] == size and proto[at + 4 + size] == 0x15
        proto[at + 5 + size : at + 9 + size] = struct.pack("<f", score)
        at += 2 + proto[at + 1]
    # The model type (field 3 behind the input name) is set from merges to the unigram search.
    assert proto.count(b"\x06tok_v0\x18\x02") == 1
    model = sentencepiece.SentencePieceProcessor()
    model.LoadFromSerializedProto(bytes(proto.replace(b"\x06tok_v0\x18\x02", b"\x06tok_v0\x18\x01")))
    return model


def test_ids_equal_those_of_the_library(vocabulary):
    model = unigram_model(vocabulary)
    codec, rng = PieceCodec(vocabulary), random.Random(3)
    texts = TEXTS + ["".join(rng.choice("abcdehilnorst é漢.,\n") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    texts += [p[1:] for p in vocabulary.pieces if p.rfind(SPACE) == 0 and len(p) > 4][:3000]
    for text in texts:
        assert codec.encode(text).tolist() == model.encode(text), text
        assert codec.decode(codec.encode(text)) == text


def test_best_score_equals_exhaustive_search():
    pieces = ["<unk>", *[f"<0x{b:02X}>" for b in range(256)], SPACE, "a", "b", "ab", "ba", "aba", SPACE + "a", "b" + SPACE]
    scores = [0.0] * 257 + [-2.0, -1.5, -1.2, -2.9, -2.2, -3.1, -2.5, -2.6]
    codec = PieceCodec(Vocabulary(pieces, scores, [i > 256 for i in range(len(pieces))], list(range(1, 257)), 0))

    def best(text):
        return max((scores[i] + best(text[len(p) :]) for i, p in enumerate(pieces) if i > 256 and text.startswith(p)), default=0.0 if not text else -1e9)

    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice("ab ") for _ in range(rng.randint(1, 9)))
        ids = codec.encode(text)
        assert np.isclose(sum(scores[i] for i in ids), best(SPACE + text.replace(" ", SPACE)))
        assert codec.decode(ids) == text


def test_frames_keep_rows_and_columns(spark, vocabulary):
    rows = [(1, None, "x"), (2, "", None), (3, "a text", "y"), (3, "a text", "y"), (4, "z" * 20000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = encode_pieces(docs, vocabulary)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    decoded = decode_pieces(encoded, vocabulary).orderBy("doc_id").collect()
    assert [r.decoded for r in decoded] == ["", "", "a text", "a text", "z" * 20000]
    assert decode_pieces(encode_pieces(docs.limit(0), vocabulary), vocabulary).count() == 0
