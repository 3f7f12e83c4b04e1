"""Test that every token is packed exactly once, within the token, segment and loss-token limits."""

import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meshwatch.llm import queries
from meshwatch.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split,
    fill_sequences,
    pack,
)
from meshwatch.llm.vocabularies import resolve_tokenizer_path
from meshwatch.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    group_rows,
    generate_text,
    read_document_texts,
)

TOKENIZER = resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_documents(docs_df):
    return pack(queries.tokenize_documents(docs_df), queries.SEQUENCE_LIMITS)


def get_contiguous_length(segments, position_col):
    sorted_segments = sorted(segments, key=lambda segment: segment[position_col])
    end_offsets = list(
        itertools.accumulate(segment.length for segment in sorted_segments)
    )
    assert [segment[position_col] for segment in sorted_segments] == [
        0,
        *end_offsets[:-1],
    ]
    return end_offsets[-1]


def test_packs_dataset_and_edge_cases_losslessly_with_minimal_padding(
    spark, data_dir, encode
):
    texts = read_document_texts(data_dir) | dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1), "a" + " a" * 1_022], -20)
    )
    segments = pack_documents(
        create_documents_df(spark, texts.items(), clashing=True)
    ).collect()
    segments_by_doc = group_rows(segments, "doc_id")
    for doc_id, text in texts.items():
        token_ids = np.array([*encode(text), 0], "<u4")
        assert get_contiguous_length(segments_by_doc[doc_id], "start") == len(token_ids)
        for segment in segments_by_doc[doc_id]:
            assert (segment.doc_tokens, segment.ids_crc32) == (
                len(token_ids),
                zlib.crc32(token_ids[segment.start :][: segment.length]),
            )
    sequence_lengths = [
        get_contiguous_length(sequence, "offset")
        for sequence in group_rows(segments, "sequence_id").values()
    ]
    assert max(sequence_lengths) == 1_024 and np.mean(sequence_lengths) > 0.99 * 1_024


def test_packing_is_independent_of_input_order_and_partitioning(spark, small_data_dir):
    expected_df = queries.packed_sequences(spark, small_data_dir)
    reversed_df = create_documents_df(
        spark, reversed(read_document_texts(small_data_dir).items())
    )
    assert sorted(expected_df.collect()) == sorted(
        pack_documents(reversed_df).select(expected_df.columns).collect()
    )


def test_instruction_packing_respects_limits_and_round_trips(spark, encode):
    # The prompts and answers are synthetic.
    rng = random.Random(0)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=96)
    rows = [
        (n, generate_text(rng.randint(0, 50), n), generate_text(rng.randint(0, 45), -n))
        for n in range(300)
    ]
    rows += [
        (300, None, None),
        (301, generate_text(400, 1), "Yes."),
        (None, "Who?", "Nobody."),
    ]
    examples_df = create_small_df(
        spark, rows, "doc_id long, question string, text string"
    )
    packed_df = pack(
        tokenize_and_split(examples_df, TOKENIZER, limits, 50_256, prompt="question"),
        limits,
        pool_size=150,
    )
    unpacked = []
    for sequence in assemble_sequences(packed_df, limits, pad_id=7).collect():
        token_ids, segments = (
            np.frombuffer(sequence.ids, "<u4").tolist(),
            sequence.segments,
        )
        assert (
            len(token_ids) == 256
            and len(segments) <= 4
            and sum(segment.loss_tokens for segment in segments) <= 96
        )
        assert set(token_ids[get_contiguous_length(segments, "offset") :]) <= {7}
        unpacked += [
            (
                segment.doc_id,
                segment.start,
                segment.loss_tokens,
                token_ids[segment.offset :][: segment.length],
            )
            for segment in segments
        ]
    for doc_id, question, answer in rows:
        _, _, loss_token_counts, token_chunks = zip(
            *sorted(segment for segment in unpacked if segment[0] == doc_id)
        )
        assert sum(token_chunks, []) == [*encode(question), *encode(answer), 50_256]
        assert sum(loss_token_counts) == len(encode(answer)) + 1


def test_dot_product_heuristic_pairs_complementary_segments():
    demands = np.array([[60, 1, 10]] * 5 + [[40, 1, 40]] * 5)
    sequence_ids, _ = fill_sequences(demands, np.array([100, 4, 50]))
    assert sorted(sequence_ids[:5]) == sorted(sequence_ids[5:]) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError, match="exceeds"):
        fill_sequences(demands, np.array([100, 4, 39]))


def test_packing_preserves_duplicate_rows_and_handles_empty_input(spark):
    segments = pack_documents(create_documents_df(spark, [(1, "a")] * 2)).collect()
    assert sorted(row.offset for row in segments) == [0, 2]
    assert pack_documents(create_documents_df(spark, [])).collect() == []
