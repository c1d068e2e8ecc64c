"""Test the count-only Viterbi implementation against the SentencePiece and Hugging Face unigram tokenizers."""

import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer, models

from kitline.llm import queries
from kitline.llm.token_counts import UnigramCounter, unigram_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows
from tests.support import collect_sorted_rows


def build_unigram_model(scores, byte_fallback):
    """Build a serialized SentencePiece unigram model from synthetic pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *[encode_piece(text, score, 1) for text, score in scores.items()],
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback
    ]
    return b"".join(pieces) + encode_field(
        2, b"\x18\x01\x98\x02" + bytes([byte_fallback])
    )


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def count_by_encoding(model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    scores = unigram_scores(processor)
    special_tokens = ["<unk>", *[f"<0x{byte:02X}>" for byte in range(256)]]
    vocabulary = [
        *dict.fromkeys(special_tokens, min(scores.values())).items(),
        *scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    return lambda text: len(tokenizer.encode(processor.normalize(text)))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(1)
    for _ in range(60):
        suffix_chars = rng.choice(["abc", "abc▁"])
        pieces = {
            rng.choice("abc▁") + "".join(rng.choices(suffix_chars, k=rng.randrange(4)))
            for _ in range(30)
        }
        # Scores roughly proportional to piece length cause frequent ties between paths with different token counts.
        scores = {
            piece: -len(piece) / 2 - rng.choice([0, 0, 0.5]) for piece in sorted(pieces)
        }
        model_proto = build_unigram_model(scores, byte_fallback)
        counter, tokenizer = UnigramCounter(
            model_proto
        ), sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        texts = [
            "".join(rng.choices("aaabbbcc  é汉", k=rng.randrange(30)))
            for _ in range(100)
        ]
        assert [counter.count(text) for text in texts] == [
            len(tokenizer.encode(text)) for text in texts
        ]


def test_counts_match_sentencepiece_for_long_texts_with_fractional_scores(
    medium_plant, model
):
    rng = random.Random(1)
    scores = unigram_scores(sentencepiece.SentencePieceProcessor(model_proto=model))
    model_proto = build_unigram_model(
        {piece: score + rng.uniform(-0.5, 0.5) for piece, score in scores.items()}, True
    )
    counter = UnigramCounter(model_proto)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    texts = sorted(
        (row["text"] for row in read_rows(medium_plant, "documents")), key=len
    )[-20:]
    assert [counter.count(text) for text in texts] == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_edge_case_counts_match_encoded_length(model, count_by_encoding):
    counter = UnigramCounter(model)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["   wide      gaps  "]
    assert [counter.count(text) for text in texts] == [
        count_by_encoding(text) for text in texts
    ]


def test_sample_counts_match_unigram_and_approximate_bpe(
    spark, medium_plant, model, count_by_encoding
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_plant, "documents")}
    counts = dict(collect_sorted_rows(queries.document_tokens(spark, medium_plant)))
    assert counts == {doc_id: count_by_encoding(text) for doc_id, text in texts.items()}
    bpe_encodings = sentencepiece.SentencePieceProcessor(model_proto=model).encode(
        list(texts.values())
    )
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_encodings)), rel=0.03)
