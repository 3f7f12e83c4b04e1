"""Test the CRF line classifier against brute-force enumeration and its scores against held-out labels."""

import itertools
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from meshwatch.llm import crf, quality, queries
from meshwatch.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_document_texts,
)
from tests.support import normalize_rows

# Synthetic low-quality text.
SPAM_TEXT = "BUY!! NOW!! CHEAP!! " * 40


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.train_quality_model(spark, data_dir)


def test_marginals_match_brute_force_enumeration():
    emissions = np.random.default_rng(0).normal(size=10)
    coupling = 1.3
    offsets = np.array([0, 0, 6, 7, 10, 10])
    forward, backward = crf.forward_backward(emissions, coupling, offsets)
    for start, end in itertools.pairwise(np.unique(offsets)):
        labels = np.array(list(itertools.product((0, 1), repeat=end - start)))
        weights = np.exp(
            labels @ emissions[start:end]
            + coupling * (np.diff(labels) == 0).sum(axis=1)
        )
        log_odds = np.log((weights @ labels) / (weights @ (1 - labels)))
        np.testing.assert_allclose(
            (forward + backward - emissions)[start:end], log_odds
        )


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(2, size=300), 10)
    features = np.clip(0.35 + 0.3 * labels + rng.normal(0, 0.2, 3_000), 0, 1)[:, None]
    crf_model = crf.fit(
        features[:2_000],
        labels[:2_000],
        np.arange(0, 2_001, 100),
        penalty=0.3,
        steps=100,
    )
    accuracy_with_context, accuracy_without_context = (
        np.mean(
            (crf_model.good_chances(features[2_000:], offsets) > 0.5) == labels[2_000:]
        )
        for offsets in (np.array([0, 1_000]), np.arange(1_001))
    )
    assert (
        crf_model.coupling > 1
        and accuracy_with_context > 0.88 > accuracy_without_context
    )


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    scores_pdf = queries.quality_scores(spark, data_dir).toPandas()
    assert (
        sorted(scores_pdf.doc_id) == sorted(read_document_texts(data_dir))
        and scores_pdf.score.between(0, 1).all()
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(queries.LABELS.path(data_dir))
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.93


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, model, tmp_path):
    labels_pdf = pd.read_parquet(queries.LABELS.path(data_dir))
    is_held_out = np.array(
        [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels_pdf.doc_id]
    )
    labels_pdf.assign(
        quality=(labels_pdf.quality ^ is_held_out).astype("int32")
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(queries.DOCUMENTS.path(data_dir))
    assert np.array_equal(
        queries.train_quality_model(spark, str(tmp_path)).weights, model.weights
    )


def test_score_is_weighted_by_line_length(model):
    clean = generate_text(3_000, 1)
    spam = "\n".join([SPAM_TEXT] * (len(clean) // len(SPAM_TEXT)))
    scores = quality.score_texts(
        model, pa.array([clean, f"{clean}\n{SPAM_TEXT}", f"{clean}\n{spam}", spam])
    )
    assert scores[0] > scores[1] > 0.7 > scores[2] > 0.3 > scores[3]


def test_scores_edge_cases_and_drops_low_quality_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(100_000, 1)),
        (21, SPAM_TEXT),
        *[(None, generate_text(200, 2))] * 2,
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    scores = [
        score for _, score in normalize_rows(quality.score_quality(docs_df, model))
    ]
    assert (
        scores[:4] == [0] * 4
        and all(0 <= score <= 1 for score in scores)
        and len(scores) == len(rows)
    )
    filtered_df = quality.filter_by_quality(
        docs_df.where("doc_id IS NULL OR doc_id NOT BETWEEN 4 AND 19"), model
    )
    assert filtered_df.columns == docs_df.columns
    assert normalize_rows(filtered_df.select("doc_id", "text", "score")) == [
        (*rows[i], "score") for i in (-4, -2, -1)
    ]


def test_untrained_model_keeps_all_non_blank_texts(spark):
    docs_df = create_documents_df(spark, [(1, SPAM_TEXT), (2, None)])
    untrained_model = quality.fit_quality(
        docs_df, create_small_df(spark, [(1, None), (None, 0)], queries.LABELS.schema)
    )
    assert normalize_rows(quality.filter_by_quality(docs_df, untrained_model)) == [
        (1, SPAM_TEXT)
    ]
    assert (
        quality.filter_by_quality(
            create_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
