"""Exact-size holdouts, folds, samples and class balancing.

All randomness comes from hashing the row id with a seed. Results are therefore independent of the
table's physical layout, and a retried task samples the same rows.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from meshwatch.operators.ordering import (
    RANGE,
    Ordered,
    build_first_k_predicates,
    assign_equal_buckets,
)
from meshwatch.session import get_shuffle_partitions
from meshwatch.workspace import materialize_as_parquet

SEED = 42
FOLDS = 5
ONE_FIFTH = Fraction(1, 5)
THREE_TENTHS = Fraction(3, 10)

_RUN = 50_000


def random_key(salt: str, seed: int = SEED, *extra_cols: str) -> Column:
    """Return a pseudo-random bigint per row, independent across salts. Distinct ids never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), *extra_cols, col("row_id").cast("bigint"))


class Holdout(NamedTuple):
    """A train/test split: the test set predicate and the row counts of both sets."""

    is_test: Column
    train_rows: int
    test_rows: int


def make_holdouts(
    rows: DataFrame, test_fractions: Sequence[Fraction], seed: int = SEED
) -> list[Holdout]:
    """Return a random holdout per fraction, with exactly that fraction of the rows, rounded up."""

    def get_test_sizes(count: int) -> list[int]:
        return [math.ceil(count * fraction) for fraction in test_fractions]

    count, predicates = build_first_k_predicates(
        rows, random_key("holdout", seed), get_test_sizes
    )
    return [
        Holdout(is_test, count - size, size)
        for is_test, size in zip(predicates, get_test_sizes(count))
    ]


def holdout(
    rows: DataFrame, test_fraction: Fraction = ONE_FIFTH, seed: int = SEED
) -> Holdout:
    """Return a random holdout of exactly ``test_fraction`` of the rows, rounded up."""
    return make_holdouts(rows, [test_fraction], seed)[0]


def assign_random_folds(
    rows: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> Column:
    """Assign each row a random fold, numbered from 1. Fold sizes differ by at most one row."""
    return assign_equal_buckets(rows, random_key("fold", seed), num_folds)


def stratified_sample(
    rows: DataFrame, label: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, preserving the proportions of labels 0 and 1."""
    count, positive_count = rows.agg(F.count("*"), count_if(col(label) == 1)).first()
    if count <= size:
        return rows
    positive_quota = math.floor(Fraction(size * positive_count, count) + Fraction(1, 2))

    def is_sampled(label_value: int, quota: int) -> Column:
        in_class = col(label) == label_value
        _, predicates = build_first_k_predicates(
            rows.where(in_class), random_key("sample", seed), lambda _: [quota]
        )
        return in_class & predicates[0]

    return rows.where(
        is_sampled(0, size - positive_quota) | is_sampled(1, positive_quota)
    )


def with_balanced_copies(
    rows: DataFrame, label: str, keys: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add ``copies``, the number of times each row is sampled to balance the classes within its key.

    The target size is the mean of the largest and smallest class sizes, rounded down. Larger classes
    are undersampled to their first rows in hash order, so whole ranges are kept or dropped unsorted.
    Only the boundary range and the smaller classes, which are oversampled by position, need row numbers.
    """
    ranged_df = Ordered.by_hash(
        rows.withColumn("_order", random_key("balance", seed, *keys)), "_order"
    ).rows
    range_keys = [*keys, label, RANGE]
    range_stats_df = materialize_as_parquet(_class_cells(ranged_df, label, keys))
    joined_df = ranged_df.join(range_stats_df, range_keys)
    needs_position = expr(
        "_size < _target OR (_before < _target AND _target < _through)"
    )
    whole_ranges_df = joined_df.where(~needs_position).withColumn(
        "copies", expr("int(_through <= _target)")
    )

    position = col("_before") + row_number().over(
        Window.partitionBy(*range_keys).orderBy("_order")
    )
    ranked_df = joined_df.where(needs_position).withColumn("_place", position)
    sampled_df = ranked_df.join(
        _count_oversampling_draws(range_stats_df, [*keys, label], seed),
        [*keys, label, "_place"],
        "left",
    )
    copies = expr(
        "int(if(_size < _target, coalesce(_draws, 0), int(_place <= _target))) AS copies"
    )
    return whole_ranges_df.select(*rows.columns, "copies").union(
        sampled_df.select(*rows.columns, copies)
    )


def _class_cells(ranged_df: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    """Return exclusive and inclusive running counts, class size and target size per key, class and range."""
    key_window = Window.partitionBy(*keys)
    class_window = Window.partitionBy(*keys, label)
    counts_df = ranged_df.groupBy(*keys, label, RANGE).count()
    stats_df = counts_df.withColumns(
        {
            "_through": F.sum("count").over(class_window.orderBy(RANGE)),
            "_size": F.sum("count").over(class_window),
        }
    )
    target = shiftright(
        F.max("_size").over(key_window) + F.min("_size").over(key_window), 1
    )
    return stats_df.withColumns(
        {"_before": col("_through") - col("count"), "_target": target}
    ).drop("count")


def _count_oversampling_draws(
    range_stats_df: DataFrame, class_keys: Sequence[str], seed: int
) -> DataFrame:
    """Sample ``_target`` positions with replacement for each class below it, and count draws per position."""
    minority_df = range_stats_df.where("_size < _target AND _through = _size")
    chunks_df = _explode_index_ranges(minority_df, "_target").repartition(
        get_shuffle_partitions(range_stats_df.sparkSession), *class_keys, "_first"
    )
    draws_df = chunks_df.withColumn("row_id", explode(sequence("_first", "_last")))
    position = pmod(random_key("redraw", seed, *class_keys), "_size") + 1
    return draws_df.groupBy(*class_keys, position.alias("_place")).agg(
        F.count("*").alias("_draws")
    )


def _explode_index_ranges(rows: DataFrame, end: str) -> DataFrame:
    """Split the indices from 1 to column ``end`` into chunks (``_first`` to ``_last``) that fit in an array."""
    chunks_df = rows.withColumn("_first", explode(sequence(lit(1), end, lit(_RUN))))
    return chunks_df.withColumn("_last", least(col("_first") + (_RUN - 1), end))


def balance(
    rows: DataFrame, label: str, keys: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Resample the rows to equal class sizes, with ``copy_no`` numbering each row's copies from 1."""
    chunks_df = _explode_index_ranges(
        with_balanced_copies(rows, label, keys, seed).where("copies > 0"), "copies"
    )
    return chunks_df.select(
        *rows.columns, explode(sequence("_first", "_last")).alias("copy_no")
    )


def build_balanced_folds(
    rows: DataFrame,
    label: str,
    folds: Sequence[int],
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``is_test`` and the number of ``copies`` after class balancing for each listed fold and row.

    Classes are balanced after the test fold is held out, so no test row leaks into training.
    Test rows have one copy. Fold 0 has no test rows and balances the full dataset.
    """
    fold_rows_df = rows.select(
        explode(lit(list(folds))).alias("fold"),
        "row_id",
        label,
        assign_random_folds(rows, num_folds, seed).alias("_tested_in"),
    ).select("fold", "row_id", label, expr("fold = _tested_in AS is_test"))
    train_df = with_balanced_copies(
        fold_rows_df.where("NOT is_test"), label, ["fold"], seed
    )
    return train_df.unionByName(
        fold_rows_df.where("is_test").withColumn("copies", lit(1))
    )
