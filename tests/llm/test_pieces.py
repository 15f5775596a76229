import os
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.errors import InputError
from tallyhouse.llm import merge_dropout, queries
from tallyhouse.llm.arrays import splitmix64
from tallyhouse.llm.merge_dropout import encode_texts, is_skipped
from tallyhouse.llm.pieces import (
    DEFAULT_MODEL_FILE,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tests.llm.support import make_documents, read_stored_rows, with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan, rows_of, table

ANY_TEXT = st.text(st.sampled_from("the ▁\n") | st.characters(codec="utf-8"))

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces   and\ttabs \n\r\n end ",
    " " * 150 + "indented",
    "<s> <unk> <0x41> \x00 ﬁ Ａ 😀 𠀀 e\u0301 梦",
    "internationalization" * 40,
    "a" * 1001,
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, DEFAULT_MODEL_FILE)
    )


def encode_to_lists(model, texts, dropout, first_key=0):
    keys = np.arange(first_key, first_key + len(texts))
    return encode_texts(model, pa.array(texts, pa.string()), keys, dropout).to_pylist()


def reference_bpe_encode(processor, word, key, dropout):
    """Encode a word with naive BPE-dropout, rescanning all unskipped adjacent pairs each step."""
    pieces = list(enumerate("▁" + word))
    skipped = set()
    for step in count():
        candidates = [
            (-processor.get_score(piece_id), position, (left, right))
            for position, (left, right) in enumerate(zip(pieces, pieces[1:]))
            if (piece_id := processor.piece_to_id(left[1] + right[1]))
            != processor.unk_id()
            and (left, right) not in skipped
        ]
        if not candidates:
            return [processor.piece_to_id(piece) for _, piece in pieces]
        _, position, (left, right) = min(candidates)
        if is_skipped(splitmix64(np.array([key])), step, dropout)[0]:
            skipped.add((left, right))
        else:
            pieces[position : position + 2] = [(left[0], left[1] + right[1])]


def test_token_ids_match_sentencepiece_without_dropout(model, library, corpus_folder):
    texts = [
        text for (text,) in read_stored_rows(corpus_folder, "documents", "text")
    ] + EDGE_CASE_TEXTS
    assert encode_to_lists(model, texts, 0.0) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_implementation(model, library, dropout):
    words = [
        "the",
        "unbelievable",
        "aaaaaaaaa",
        "internationalization" * 2,
        "station" * 25,
    ] * 20
    expected = [
        reference_bpe_encode(library, word, key, dropout)
        for key, word in enumerate(words)
    ]
    assert encode_to_lists(model, words, dropout) == expected


@pytest.mark.parametrize("limit", [("_WIDTHS", (0,)), ("_BYTES_AT_ONCE", 10)])
def test_encoding_is_independent_of_merge_batching(model, monkeypatch, limit):
    expected = encode_to_lists(model, EDGE_CASE_TEXTS, 0.3)
    monkeypatch.setattr(merge_dropout, *limit)
    assert encode_to_lists(model, EDGE_CASE_TEXTS, 0.3) == expected


@settings(deadline=None, database=None)
@given(st.lists(ANY_TEXT), st.floats(0, 1))
def test_round_trip_is_lossless_for_any_text(model, library, texts, dropout):
    pieces = encode_to_lists(model, texts, dropout)
    decoded = model.decode(pa.array(pieces, pa.list_(pa.int32())))
    assert [text.decode() for text in decoded.to_pylist()] == texts
    assert [library.decode(ids) if ids else "" for ids in pieces] == texts


def test_dropout_varies_per_occurrence_and_is_independent_of_other_rows(model):
    text = "the same sentence again " * 50
    lengths = [
        len(encode_to_lists(model, [text], dropout)[0])
        for dropout in (0.0, 0.1, 0.5, 1.0)
    ]
    assert lengths == sorted(set(lengths)) and lengths[-1] == len(text) + 1
    assert (
        encode_to_lists(model, ["before", text], 0.1)[1]
        == encode_to_lists(model, [text], 0.1, first_key=1)[0]
    )


def test_edge_case_rows_round_trip_without_shuffle(model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (7, None), (7, None), (None, "no id")]
    rows.append((8, "long ▁ " * 400_000))
    encoded_df = encode_pieces(with_clashing_columns(make_documents(rows)), model)
    decoded_df = decode_pieces(encoded_df, model)
    assert_same_rows(
        rows_of(decoded_df, "doc_id", "text"), [(n, text or "") for n, text in rows]
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert rows_of(decode_pieces(encode_pieces(make_documents([]), model), model)) == []


def test_segmentation_depends_on_seed_but_not_partitioning(model):
    documents_df = make_documents(
        (n, "unbelievable internationalization " * 9) for n in range(20)
    )
    baseline = sorted(rows_of(encode_pieces(documents_df, model)))
    assert len({tuple(pieces) for _, pieces in baseline}) == 20
    assert (
        sorted(rows_of(encode_pieces(documents_df.repartition(3), model))) == baseline
    )
    assert sorted(rows_of(encode_pieces(documents_df, model, seed=1))) != baseline


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(model, library):
    rows = [
        (None,),
        ([1, *library.encode("hi"), None, 2],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    decoded_df = decode_pieces(table("pieces array<int>", rows), model)
    assert rows_of(decoded_df, "text") == [("",), ("hi",), ("\ufffd",)]


def test_load_model_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        load_piece_model()


def test_sample_corpus_encoding_is_lossless(spark, corpus_folder, library):
    texts = dict(read_stored_rows(corpus_folder, "documents", "doc_id", "text"))
    actual = rows_of(queries.piece_round_trip(spark, corpus_folder))
    assert {doc_id: library.decode(pieces) for doc_id, _, _, pieces in actual} == texts
    assert all(
        lossless and n_pieces == len(pieces) for _, n_pieces, lossless, pieces in actual
    )
