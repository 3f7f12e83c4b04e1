"""Test token counts and SentencePiece token IDs against the reference libraries."""

import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meshwatch.llm import queries
from meshwatch.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from meshwatch.llm.token_counts import count_tokens
from meshwatch.llm.vocabularies import JsonTokenizer, resolve_tokenizer_path
from meshwatch.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_document_texts,
)
from tests.support import normalize_rows

BYTES = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
PIECES = resolve_tokenizer_path(queries.PIECE_MODEL)
# Concatenated protobuf messages merge, so these suffixes override the model type and extra-whitespace handling.
UNIGRAM = b"\x12\x02\x18\x01"
SQUEEZED = b"\x1a\x02\x20\x01"

fragments = st.sampled_from(
    [*" \n\t'.-=▁  é日😀07", "  ", "'s", "the", "ing", "aa", "<|endoftext|>"]
)
texts = st.lists(
    st.lists(fragments | st.text(max_size=3), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTES)


@pytest.fixture(scope="module")
def memoized():
    return JsonTokenizer(Path(BYTES).read_bytes())


@pytest.fixture(
    scope="module", params=[b"", UNIGRAM + SQUEEZED], ids=["bpe", "unigram"]
)
def codecs(request):
    model_bytes = Path(PIECES).read_bytes()
    if request.param:
        # SentencePiece sums scores in float32, where the huge whitespace score would round away all others.
        model_bytes = (
            model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
            + request.param
        )
    return PieceCodec(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


def get_reference_token_counts(tokenizer, rows):
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(texts)
def test_per_word_encoding_matches_full_text_encoding(library, memoized, texts):
    token_ids, offsets = memoized.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert pa.LargeListArray.from_arrays(offsets, token_ids).to_pylist() == expected


def test_token_counts_match_reference_on_dataset(spark, data_dir, library):
    expected = [
        (*row, row[2] > 512)
        for row in sorted(
            get_reference_token_counts(library, read_document_texts(data_dir).items())
        )
    ]
    assert normalize_rows(queries.token_counts(spark, data_dir)) == expected


def test_chunked_counts_are_exact_when_chunks_are_merged_or_expanded(spark, library):
    adversarial_texts = [
        "a" * 9_000,
        " " * 3_000 + "x",
        "日本語。" * 400,
        "😀" * 500 + " end",
        "<|endoftext|>" * 200,
        "it's " * 300,
    ]
    adversarial_texts += [
        generate_text(300, 1) + "7" * 2_000 + generate_text(300, 2),
        "".join(EDGE_CASE_TEXTS[1:]) * 30,
        generate_text(5_000, 3),
    ]
    adversarial_texts += [
        "ab " * 33 + "c" * suffix_length for suffix_length in range(30)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + adversarial_texts),
        (100, adversarial_texts[6]),
        (100, adversarial_texts[6]),
        (None, adversarial_texts[7]),
    ]
    counts_df = count_tokens(
        create_documents_df(spark, rows, clashing=True),
        BYTES,
        chunk_bytes=101,
        overlap=1,
    )
    assert normalize_rows(counts_df) == get_reference_token_counts(library, rows)


def test_skips_chunking_for_tokenizer_without_safe_boundaries(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(400, 1)]))
    counts_df = count_tokens(create_documents_df(spark, rows), path, chunk_bytes=100)
    assert normalize_rows(counts_df) == get_reference_token_counts(
        Tokenizer.from_file(path), rows
    )


@settings(deadline=None, max_examples=200, derandomize=True)
@given(texts)
def test_lattice_codec_matches_sentencepiece(codecs, texts):
    codec, reference = codecs
    token_ids = codec.encode(pa.array(texts, pa.large_string()))
    assert token_ids.to_pylist() == reference.encode(texts)
    assert codec.decode(token_ids).to_pylist() == [
        reference.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_sentencepiece_ids_match_reference_on_dataset(spark, data_dir):
    reference = SentencePieceProcessor(model_file=PIECES)
    expected = {
        doc_id: reference.encode(text)
        for doc_id, text in read_document_texts(data_dir).items()
    }
    rows = queries.sentence_pieces(spark, data_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)


def test_edge_cases_and_long_words_round_trip(spark):
    reference = SentencePieceProcessor(model_file=PIECES)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a" * 5_001,
                " " * 999,
                "acgt" * 900,
                generate_text(50_000, 1),
            ]
        ),
        (99, "x"),
        (99, "x"),
    ]
    encoded_df = encode_pieces(create_documents_df(spark, rows, clashing=True), PIECES)
    assert normalize_rows(encoded_df) == [
        (doc_id, reference.encode(text or ""), True) for doc_id, text in rows
    ]
    assert normalize_rows(decode_pieces(encoded_df, PIECES)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert (
        not encode_pieces(create_documents_df(spark, [(None, "a▁b")]), PIECES)
        .first()
        .lossless
    )


def test_decodes_special_and_invalid_token_ids(spark):
    reference = SentencePieceProcessor(model_file=PIECES)
    word_id = reference.piece_to_id("▁the")
    byte_id = reference.piece_to_id("<0xE6>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [byte_id, byte_id, word_id],
        [0, None, -5, 10**6],
    ]
    decoded_df = decode_pieces(
        create_small_df(
            spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
        ),
        PIECES,
    )
    assert [text for _, text in normalize_rows(decoded_df)] == [
        "",
        "",
        "the the",
        "�� the",
        " ⁇ " * 4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, []), BYTES).collect() == []
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), PIECES), PIECES
        ).collect()
        == []
    )
