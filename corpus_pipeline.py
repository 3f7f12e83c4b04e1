"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the input documents and the table directory. Its output is
materialized as Parquet and read back by the next stage, so an executor failure recomputes at most one stage.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meshwatch.llm.exact_dedup import drop_copies
from meshwatch.llm.frames import scratch_tables
from meshwatch.llm.near_dedup import drop_near_copies
from meshwatch.llm.packing import assemble_sequences, pack
from meshwatch.llm.quality import filter_by_quality
from meshwatch.llm.queries import (
    DOCUMENTS,
    END_ID,
    SEQUENCE_LIMITS,
    tokenize_documents,
    train_quality_model,
)
from meshwatch.llm.substring_dedup import cut_repeats
from meshwatch.session import build_session
from meshwatch.sources import files
from meshwatch.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a line-level quality classifier trained on the labels in ``sf_dir``."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate byte-identical documents, keeping the one with the lowest id."""
    return drop_copies(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the lowest id per cluster."""
    return drop_near_copies(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur in a lower-id document, dropping documents this empties."""
    deduped_df = (
        cut_repeats(docs)
        .where("n_removed = 0 OR n_removed < n_words")
        .select("document.*")
    )
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, including token ids, into 1,024-token sequences."""
    return pack(tokenize_documents(docs), SEQUENCE_LIMITS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Use ``packing.assemble_sequences`` to get padded rows."""
    docs = DOCUMENTS.load(spark, sf_dir)
    with scratch_tables() as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_parquet(STAGES[-1][1](spark, docs, sf_dir))


def prepare(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Run all stages, writing each to ``output/<name>`` and the padded rows to ``output/sequences``.

    Tables are written atomically and existing tables are skipped, so an interrupted job resumes at
    the first incomplete stage. Use a different ``output`` for different input.
    Returns the row count of each table.
    """

    def write_stage(stage, df: DataFrame, path: str) -> None:
        stage(spark, df, sf_dir).write.parquet(path)

    df = DOCUMENTS.load(spark, sf_dir)
    row_counts = {"documents": df.count()}
    for name, stage in [*STAGES, ("sequences", _build_padded_sequences)]:
        files.create_once(spark, f"{output}/{name}", partial(write_stage, stage, df))
        df = spark.read.parquet(f"{output}/{name}")
        row_counts[name] = df.count()
    return row_counts


def _build_padded_sequences(
    spark: SparkSession, placed: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(placed, SEQUENCE_LIMITS, END_ID)


def main() -> None:
    """Prepare the corpus given on the command line and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage; finished stages are skipped",
    )
    args = parser.parse_args()
    for name, count in prepare(build_session(), args.tables, args.output).items():
        print(f"{name}: {count} rows")


if __name__ == "__main__":
    main()
