"""Tests for BPE-dropout tokenization: round trips and parity with SentencePiece and a reference implementation."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cartflow.llm import pieces
from cartflow.llm.merges import is_skipped
from cartflow.llm.queries import token_ids
from tests.llm.texts import (
    make_documents_df,
    generate_text,
    make_df_from_tuples,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import collect_records, sample_dir, values

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a   b\n\tc ",
    " " * 100,
    "naïve 😀 ① 中文字 \x00",
    "<s> <0x41>",
    "a" * 3000,
    "the" * 500,
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def reference_bpe_encode(tokenizer, text, key, dropout):
    """Encode by greedily applying the best-scoring merge not dropped out. All characters must be in the vocabulary."""
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    while True:
        candidates = [
            (-tokenizer.get_score(piece_id), i)
            for i, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := tokenizer.piece_to_id(left + right))
            and not is_skipped(key, position, piece_id, dropout)
        ]
        if not candidates:
            return [tokenizer.piece_to_id(symbol) for _, symbol in symbols]
        _, i = min(candidates)
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]


def test_encoding_without_dropout_matches_sentencepiece(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, *load_sample_texts(spark).values()]
    encoded = pieces.encode_documents(
        make_documents_df(spark, enumerate(texts)), vocabulary, dropout=0
    )
    assert values(encoded, "token_ids") == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_encoding_with_dropout_matches_reference(vocabulary, library, dropout):
    texts = [generate_text(15, seed) for seed in range(20)] + [
        "internationalization" * 9,
        "a" + " " * 70 + "b",
    ]
    expected = [
        reference_bpe_encode(library, text, key, dropout)
        for key, text in enumerate(texts)
    ]
    assert (
        vocabulary.encode(texts, np.arange(len(texts)), dropout).to_pylist() == expected
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text(" ▁ab\n"), max_size=5), dropout=st.floats(0, 1)
)
def test_arbitrary_text_round_trips(vocabulary, texts, dropout):
    assert (
        vocabulary.decode(vocabulary.encode(texts, -np.arange(len(texts)), dropout))
        == texts
    )


def test_dropout_changes_sample_segmentation_but_decodes_with_sentencepiece(
    spark, library
):
    texts = load_sample_texts(spark)
    encoded = collect_records(token_ids(spark, sample_dir("sf0.01")))
    assert {row["doc_id"]: library.decode(row["token_ids"]) for row in encoded} == texts
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) for row in encoded
    )
    assert (
        np.mean(
            [
                row["token_ids"] != library.encode(texts[row["doc_id"]])
                for row in encoded
            ]
        )
        > 0.9
    )


def test_edge_case_encodings_round_trip_and_depend_only_on_text_seed_and_key(
    spark, vocabulary
):
    text = generate_text(200, 1)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, generate_text(150_000, 2)),
        (5, "a▁b"),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "token_ids", "key")
    encoded = pieces.encode_documents(docs, vocabulary)
    assert encoded.columns == [
        "doc_id",
        "key",
        "a.b",
        "token_ids",
        "n_tokens",
        "lossless",
    ]
    ids, decoded = zip(
        *values(encoded, "token_ids", pieces.decode_tokens("token_ids", vocabulary))
    )
    assert list(decoded) == [text or "" for _, text in rows]
    assert ids[0] == ids[1] != ids[2] and ids[4] == []
    assert values(
        pieces.encode_documents(docs.coalesce(1), vocabulary), "token_ids"
    ) == list(ids)
    assert values(
        pieces.encode_documents(docs.limit(1), vocabulary, seed=1), "token_ids"
    ) != [ids[0]]


def test_decoding_skips_control_and_invalid_token_ids(spark, vocabulary, library):
    rows = [
        (None,),
        ([1, *library.encode("hi"), None, -5, 99_999, 2],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    assert values(
        make_df_from_tuples(spark, rows, "ids array<int>"),
        pieces.decode_tokens("ids", vocabulary),
    ) == ["", "hi", "\ufffd"]
