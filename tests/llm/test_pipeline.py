"""Test that each corpus pipeline stage processes the output of the previous stage."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meshwatch.llm.queries import BYTE_TOKENIZER, DOCUMENTS, LABELS
from meshwatch.llm.vocabularies import resolve_tokenizer_path
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, split_words
from tests.support import append


def test_each_stage_matches_brute_force_on_its_input(spark, data_dir, tmp_path):
    # Inject synthetic duplicates and spam.
    injected_texts = [
        generate_text(300, 1),
        generate_text(300, 1),
        generate_text(300, 1) + " More.",
        f"{generate_text(200, 2)}\n{generate_text(80, 1)}",
        "AD!! " * 90,
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*injected_texts, *EDGE_CASE_TEXTS], 10**6)
    ]
    append(tmp_path / "input", DOCUMENTS, pq.read_table(DOCUMENTS.path(data_dir)))
    docs_df = spark.read.parquet(append(tmp_path / "input", DOCUMENTS, rows))
    stage_inputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        stage_inputs.append(dict(docs_df.select("doc_id", "text").collect()))
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")

    raw, filtered, exact_deduped, near_deduped, substring_deduped = stage_inputs
    assert filtered.items() <= raw.items() and 0.8 < len(filtered) / len(raw) < 0.95
    assert [doc_id in filtered for doc_id in range(10**6, 10**6 + 7)] == [
        True
    ] * 4 + [False] * 3
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(filtered.items(), reverse=True)
    }
    assert set(exact_deduped) == set(min_id_by_text.values())
    assert set(near_deduped) == {
        row[0]
        for row in support.brute_force_near_duplicates(exact_deduped, 5)
        if row[3]
    }
    expected_words = support.remove_duplicate_spans(near_deduped, 50)
    assert {
        doc_id: split_words(text) for doc_id, text in substring_deduped.items()
    } == {doc_id: words for doc_id, words in expected_words.items() if words}
    assert (
        substring_deduped[10**6] == injected_texts[0]
        and len(split_words(substring_deduped[10**6 + 3])) <= 201
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    segments_by_doc = support.group_rows(docs_df.orderBy("start").collect(), "doc_id")
    assert segments_by_doc.keys() == substring_deduped.keys()
    for doc_id, text in substring_deduped.items():
        token_ids = np.frombuffer(
            b"".join(segment.ids for segment in segments_by_doc[doc_id]), "<u4"
        )
        assert token_ids.tolist() == [*tokenizer.encode(text).ids, 0]


def test_interrupted_job_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    def failing_stage(*_):
        raise InterruptedError

    rows = [
        (doc_id, generate_text(40, doc_id % 3), None, None, None) for doc_id in range(5)
    ]
    append(DOCUMENTS.path(str(tmp_path)), DOCUMENTS, rows)
    dedup_stage = corpus_pipeline.STAGES[1]
    packing_stage = corpus_pipeline.STAGES[-1]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [dedup_stage, ("packing", failing_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.prepare(spark, str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("exact_dedup", failing_stage), packing_stage]
    )
    counts = corpus_pipeline.prepare(spark, str(tmp_path), f"{tmp_path}/out")
    assert counts == {"documents": 5, "exact_dedup": 3, "packing": 3, "sequences": 1}
    assert len(spark.read.parquet(f"{tmp_path}/out/sequences").first().ids) == 4 * 1_024


def test_pipeline_handles_empty_input(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        append(table.path(str(tmp_path)), table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
