"""Tests for tokenizer encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clickloom.llm.corpus import TOKENIZER_FILE
from clickloom.llm.piece_lattice import suffix_array
from clickloom.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

MODEL = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL)
TEXTS = [
    *(text or "" for text in EDGE_CASE_TEXTS),
    *(" " * length + "x" * length + "=" * length for length in range(1, 40)),
    "<s> <0x41> </s> <unk> ▁marked▁ ﬁ Ａ",
    Path(random.__file__).read_text(encoding="utf-8"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(MODEL)


def test_dataframe_encoding_matches_sentencepiece_and_round_trips(spark, tokenizer):
    texts = [None, *TEXTS, *TEXTS[:5], generate_text(1, 300_000, 10**6), "ab" * 5000]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded", "result")
    expected = [REFERENCE_TOKENIZER.encode(text or "") for text in texts]
    for result_df in (
        tokenizer.round_trip(docs),
        tokenizer.decode(tokenizer.encode(docs)),
    ):
        rows = by_id(result_df)
        assert [
            row.ids for row in rows
        ] == expected and result_df.columns == docs.columns
        assert [row.decoded for row in rows] == [
            (text or "").replace("▁", " ") for text in texts
        ]
    assert tokenizer.round_trip(documents(spark, [])).count() == 0


def test_merges_match_sentencepiece_for_all_pieces_and_random_sequences(tokenizer):
    pieces = list(tokenizer.pieces)
    rng = random.Random(0)
    texts = [
        *pieces,
        *("".join(rng.choices(pieces, k=3)).replace(" ", "") for _ in range(20_000)),
    ]
    assert tokenizer.encode_texts(
        pa.array(texts)
    ).to_pylist() == REFERENCE_TOKENIZER.encode([str(text) for text in texts])


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text() | st.text(" \n\0aet.-é▁"), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece_for_arbitrary_text(tokenizer, texts):
    ids = tokenizer.encode_texts(pa.array(texts))
    assert ids.to_pylist() == REFERENCE_TOKENIZER.encode(texts)
    assert tokenizer.decode_ids(ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) for row in ids.to_pylist()
    ]


def test_decodes_null_special_and_invalid_token_ids(spark, tokenizer):
    word_id, space_id, partial_utf8_id = (
        REFERENCE_TOKENIZER.piece_to_id(piece) for piece in ("▁the", "<0x20>", "<0xC3>")
    )
    id_sequences = [
        None,
        [],
        [1, word_id, None, word_id, 2],
        [0, word_id],
        [-1, 10**6],
        [space_id, word_id],
        [word_id, partial_utf8_id],
    ]
    decoded_df = tokenizer.decode(
        make_df(spark, list(enumerate(id_sequences)), "doc_id long, ids array<int>")
    )
    assert [row.decoded for row in by_id(decoded_df)] == [
        "",
        "",
        "the the",
        " ⁇  the",
        " ⁇  ⁇ ",
        "  the",
        "the\ufffd",
    ]


def test_unigram_segmentation_matches_sentencepiece():
    # Reuse the vocabulary as a unigram model that has no byte fallback and collapses extra whitespace.
    model = ModelProto.FromString(MODEL)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for index, piece in enumerate(model.pieces[3:]):
        piece.score = -4 - index % 97 / 8
    unigram = model.SerializeToString()
    ids = load_tokenizer(unigram).encode_texts(pa.array(TEXTS))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=unigram).encode(TEXTS)


def test_suffixes_are_sorted():
    text = np.random.default_rng(0).choice([0, 1, 2, 70_000], 500)
    assert list(suffix_array(text, 512)) == sorted(
        range(500), key=lambda start: list(text[start:])
    )
