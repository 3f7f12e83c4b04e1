"""Test exact, near-duplicate and substring deduplication against brute-force references."""

import random

import pytest
from pyspark.sql.functions import lit

from meshwatch.llm import queries, queries_sql
from meshwatch.llm.components import connected_components
from meshwatch.llm.exact_dedup import drop_copies, find_exact_duplicates
from meshwatch.llm.frames import scratch_tables
from meshwatch.llm.minhash import SimilarityConfig
from meshwatch.llm.near_dedup import drop_near_copies, cluster_near_duplicates
from meshwatch.llm.substring_dedup import cut_repeats
from meshwatch.sources.tables import create_small_df
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_sql,
    read_document_texts,
    split_words,
)
from tests.support import append, assert_same_rows, normalize_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DEDUP_SQL),
        (queries.repeated_passages, queries_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["exact", "passages"],
)
def test_dedup_matches_sql_on_dataset_and_edge_cases(
    spark, small_data_dir, tmp_path, query, statement
):
    whitespace_cases = [
        "a b",
        "ab",
        "a\tb",
        " a\nb",
        "a b",
        f" {generate_text(60, 1)}\n\n",
        f"x\x0b{generate_text(60, 1)} \ty",
    ]
    texts = [
        *read_document_texts(small_data_dir).values(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *whitespace_cases,
    ]
    rows = [(2**40 - 7 * i, text, None, None, None) for i, text in enumerate(texts)]
    append(queries.DOCUMENTS.path(str(tmp_path)), queries.DOCUMENTS, rows)
    assert_same_rows(query(spark, str(tmp_path)), run_sql(tmp_path, statement))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = create_documents_df(
        spark, enumerate(["one", "two", "one", "three", "two", *["hot"] * 200])
    )
    expected = [
        (0, 0, 2),
        (1, 1, 2),
        (2, 0, 2),
        (4, 1, 2),
        *((doc_id, 5, 200) for doc_id in range(5, 205)),
    ]
    assert (
        normalize_rows(find_exact_duplicates(docs_df, digest=lambda _: lit(bytes(16))))
        == expected
    )


def test_exact_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    long_text = generate_text(200_000, 1)
    rows = [
        (5, "a"),
        (3, "a"),
        (3, "a"),
        (4, None),
        (2, ""),
        (None, "a"),
        (7, long_text),
        (8, long_text),
        (9, long_text + "."),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    deduped_df = drop_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert normalize_rows(deduped_df.select("doc_id", "digest")) == [
        (doc_id, "digest") for doc_id in (2, 3, 7, 9, None)
    ]
    assert "Python" not in deduped_df._jdf.queryExecution().toString()


def test_exact_dedup_preserves_distinct_texts_with_duplicate_ids(spark):
    rows = [
        (3, "a"),
        (5, "a"),
        (5, "b"),
        (7, "b"),
        (3, "c"),
        (7, "d"),
        (None, "a"),
        (None, "a"),
    ]
    expected = [(3, "a"), (3, "c"), (5, "b"), (7, "d"), (None, "a"), (None, "a")]
    assert normalize_rows(drop_copies(create_documents_df(spark, rows))) == expected


def test_connected_components_on_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 300) for leaf in range(100, 500) if leaf != 300),
        (-1, -2),
    ]
    with scratch_tables() as store:
        result = connected_components(
            create_small_df(spark, edges, "a long, b long"), store
        ).collect()
    components = sorted(
        sorted(row.doc_id for row in rows)
        for rows in support.group_rows(result, "component").values()
    )
    assert components == [[-2, -1], list(range(40)), list(range(100, 500))]


def test_near_dedup_matches_brute_force_on_dataset(spark, data_dir):
    expected = support.brute_force_near_duplicates(read_document_texts(data_dir), 4)
    assert normalize_rows(queries.near_duplicates(spark, data_dir)) == expected


def test_near_dedup_has_full_recall_on_dense_clusters_chains_and_threshold_cases(spark):
    rng = random.Random(1)
    base_words = split_words(generate_text(120, 0))
    boilerplate = generate_text(60, 1)
    mutated = [
        " ".join(
            rng.choice(["x", f"new{i}"]) if rng.random() < i / 4_000 else word
            for word in base_words
        )
        for i in range(20, 200)
    ]
    shared_footer = [
        f"{generate_text(rng.randint(1, 40), seed)} {boilerplate}"
        for seed in range(2, 150)
    ]
    overlapping = [
        " ".join(map(str, range(start, start + 104))) for start in range(0, 90, 9)
    ]
    threshold_cases = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (104, 84, 104, 83))
    ]
    short_texts = [
        "Hello World",
        "hello  world",
        "hello world !",
        "École",
        "école",
        "a b " * 40,
        "b a " * 9,
    ]
    texts = [
        *mutated,
        *shared_footer,
        *overlapping,
        *threshold_cases,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(90_000, 0),
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts.items()))
    assert normalize_rows(clusters_df) == support.brute_force_near_duplicates(texts, 5)


def test_near_dedup_preserves_null_id_rows_and_columns(spark):
    text = generate_text(200, 1)
    docs_df = create_documents_df(
        spark,
        [(2, text), (1, text + " more"), (2, text), (None, text), (None, text)],
        True,
    )
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns and normalize_rows(
        deduped_df.select("doc_id")
    ) == [(1,), (None,), (None,)]


def test_half_key_count_increases_as_similarity_threshold_decreases():
    assert SimilarityConfig().half_keys == 24 < SimilarityConfig(percent=70).half_keys
    assert SimilarityConfig(percent=100).half_keys == 2


@pytest.mark.parametrize("window", [1, 9, 50])
def test_substring_dedup_matches_brute_force_on_skewed_and_repetitive_texts(
    spark, window
):
    rng = random.Random(2)
    shared_span = generate_text(70, 0)
    skewed_texts = [
        f"{generate_text(rng.randint(0, 60), seed)}\n{shared_span} {generate_text(seed % 7, -seed)}"
        for seed in range(1, 400)
    ]
    repetitive_texts = [
        " ".join(rng.choices("ab", [30, 1], k=rng.randint(1, 150))) for _ in range(60)
    ]
    boundary_cases = [
        " ".join(split_words(generate_text(50, 999))[:count])
        for count in (49, 50, 50, 49)
    ]
    texts = [
        *skewed_texts,
        *repetitive_texts,
        *boundary_cases,
        *EDGE_CASE_TEXTS,
        "z " * 3_000,
        "z " * 700,
        (generate_text(60, 998) + " ") * 500,
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    expected = support.remove_duplicate_spans(texts, window)
    rows = cut_repeats(create_documents_df(spark, texts.items()), window).collect()
    assert {
        row.document.doc_id: split_words(row.document.text) for row in rows
    } == expected
    for (doc_id, text), n_words, n_removed in rows:
        assert (
            n_words
            == len(split_words(texts[doc_id]))
            == n_removed + len(expected[doc_id])
        )
        assert n_removed or text == texts[doc_id]


def test_substring_dedup_preserves_whitespace_columns_and_null_id_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "Top\n\na b c\n  end\n"), (None, "a b c")]
    docs_df = create_documents_df(spark, rows, clashing=True)
    deduped_df = cut_repeats(docs_df, 3).select("document.*")
    assert deduped_df.columns == docs_df.columns and deduped_df.first().spans == "spans"
    assert normalize_rows(deduped_df.select("doc_id", "text")) == [
        *rows[:2],
        (2, "Top\n\nend\n"),
        rows[3],
    ]


@pytest.mark.parametrize("operator", [drop_copies, drop_near_copies, cut_repeats])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
