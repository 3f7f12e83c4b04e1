"""Small corpora, made up for the tests, and plain-Python versions of what the operators compute."""

import itertools
import random
import re
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meshwatch.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "it's  two\n\n\nlines \r\n end ",
    "naïve café  wide　 gap\u0085 next 日本語のテキスト。 😀😀 é",
    "before  <|endoftext|> after\n<|endoftext|><|endoftext| <s> </s>",
    "nul\x00byte \x1c 12345678901234567890",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score others document spans content digest rank listed word bits keep_id group_size n_words a.b"


def generate_text(num_words: int, seed: int) -> str:
    """Generate random sentences with occasional line breaks, totaling ``num_words`` words."""
    rng = random.Random(seed)
    syllables = "ta re mi on en sé lu ka the ing or al".split()
    sentences = []
    while num_words > 0:
        length = min(rng.randint(4, 14), num_words)
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def create_documents_df(spark, rows, clashing=False):
    """Create a three-partition DataFrame from (doc_id, text) pairs."""
    docs_df = create_small_df(
        spark, list(rows), "doc_id long, text string"
    ).repartition(3)
    extra_cols = (
        [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS.split()]
        if clashing
        else []
    )
    return docs_df.selectExpr(*extra_cols[:2], "doc_id", "text", *extra_cols[2:])


def read_document_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "embeddings"):
            if table_name in sql:
                connection.register(
                    table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
                )
        return pa.table(connection.sql(sql))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def brute_force_near_duplicates(texts, shingle_size):
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in itertools.combinations(
            shingles.items(), 2
        )
        if 5 * min(len(shingles_a), len(shingles_b))
        >= 4 * max(len(shingles_a), len(shingles_b))
        > 0
        and 9 * len(shingles_a & shingles_b) >= 4 * (len(shingles_a) + len(shingles_b))
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def remove_duplicate_spans(texts, window_size):
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        ngrams = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                removed_positions.update(range(i, i + window_size))
        seen.update(ngrams)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups
