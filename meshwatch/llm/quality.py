"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when, xxhash64

from meshwatch.llm import crf
from meshwatch.llm.batches import (
    Columns,
    binary_array,
    flatten_bytes,
    map_texts,
    offsets_to_segment_ids,
    rewrite_texts,
    repartition_small_input,
    wrap_documents,
)
from meshwatch.llm.frames import utf8_bytes
from meshwatch.llm.line_features import FEATURE_NAMES, line_features
from meshwatch.workspace import scratch_table

DEFAULT_QUALITY_THRESHOLD = 0.7

_LINE_BYTES = 4 * len(FEATURE_NAMES)
_DOCUMENTS_PER_CHAIN = 4


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 100_000,
    penalty: float = 0.3,
    steps: int = 120,
) -> crf.LineCrf:
    """Fit the CRF on whole documents whose ``quality`` in ``labels`` is 0 or 1.

    Samples up to ``max_documents`` documents by id hash, with at most ``max_lines`` lines in total.
    Line features are collected to the driver; the text stays on the executors. Lines inherit their
    document's label, and several documents are concatenated per chain so that the CRF sees label
    transitions. Conflicting labels for an id resolve to the minimum. With no labels, the model accepts
    every text that contains a word.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample_hash = xxhash64(col("doc_id").cast("long"))
    sampled_labels = broadcast(
        valid_labels.select("doc_id", "quality", sample_hash.alias("lot"))
        .orderBy("lot")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", utf8_bytes("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    featurized = map_texts(
        texts, _extract_features, "lot long, quality int, lines long, features binary"
    )
    with scratch_table(
        featurized.where(col("lines").between(1, max_lines // 2))
    ) as materialized:
        cumulative_lines = F.sum("lines").over(Window.orderBy("lot"))
        hash_cutoff = materialized.select(
            when(cumulative_lines <= max_lines, col("lot")).alias("lot")
        ).agg(F.max("lot"))
        sample = (
            materialized.where(col("lot") <= hash_cutoff.first()[0])
            .toArrow()
            .sort_by("lot")
        )

    data, offsets = flatten_bytes(sample["features"].combine_chunks())
    features = data.view("<f4").reshape(-1, len(FEATURE_NAMES)).astype(float)
    offsets = offsets // _LINE_BYTES
    line_labels = np.repeat(sample["quality"].to_numpy(), np.diff(offsets))
    return crf.fit(
        features,
        line_labels,
        np.append(offsets[:-1:_DOCUMENTS_PER_CHAIN], offsets[-1]),
        penalty,
        steps,
    )


def score_quality(docs: DataFrame, model: crf.LineCrf) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``: the byte-weighted mean probability that a line is good.

    The score depends only on the text, which is never truncated. Null texts and texts without words
    score 0. Rows are scored independently, even if their ids are duplicated or null.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "score": score_texts(model, batch["text"])}

    return map_texts(
        repartition_small_input(
            docs.select("doc_id", utf8_bytes("text").alias("text"))
        ),
        score_batch,
        "doc_id long, score double",
    )


def filter_by_quality(
    docs: DataFrame, model: crf.LineCrf, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents with a quality score of at least ``threshold``."""
    scored = rewrite_texts(
        repartition_small_input(wrap_documents(docs)),
        lambda batch: {"score": score_texts(model, batch["text"])},
        "score double",
    )
    return scored.where(col("score") >= threshold).select("document.*")


def score_texts(model: crf.LineCrf, texts: pa.Array) -> np.ndarray:
    """Return the quality score of each text."""
    features, line_sizes, offsets = line_features(texts)
    good_bytes, total_bytes = (
        np.bincount(offsets_to_segment_ids(offsets), weights, len(texts))
        for weights in (line_sizes * model.good_chances(features, offsets), line_sizes)
    )
    return good_bytes / np.maximum(total_bytes, 1)


def _extract_features(batch: pa.RecordBatch) -> Columns:
    features, _, offsets = line_features(batch["text"])
    packed = binary_array(features.astype("<f4").ravel(), offsets * len(FEATURE_NAMES))
    return {
        "lot": batch["lot"],
        "quality": batch["quality"],
        "lines": np.diff(offsets),
        "features": packed,
    }
