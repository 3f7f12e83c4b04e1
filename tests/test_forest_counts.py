"""Tests that forest class histograms are exact and memory-efficient on large blocks."""

import operator
from functools import reduce

import numpy as np
import pytest

from meshwatch.learning import forest
from meshwatch.learning.binning import Binning
from meshwatch.learning.blocks import BINS, HELD_OUT, Block
from meshwatch.learning.fits import BlockTrainer, Fit, IncrementalEvaluator
from meshwatch.learning.forest import Forest
from tests.support import measure_peak_memory, make_random_block

CANDIDATE_FEATURES = np.array([[3, 0, 2, 1]])


def test_counting_a_tree_level_does_not_copy_rows():
    block = make_random_block(1_000_000, 4)
    aggregator = Forest(bootstrap=False).tally(block, range(1))
    assert measure_peak_memory(lambda: aggregator.answer(CANDIDATE_FEATURES)) < 4 * len(
        block
    )


def test_per_block_counts_sum_to_global_counts():
    block = make_random_block(60_000, 4)
    block.copies[0, ::7] = 1_000_000
    chunks = [
        block.take(indices)
        for indices in np.split(np.arange(len(block)), np.arange(70) ** 2)
    ]
    partial_counts = (
        Forest(bootstrap=False).tally(chunk, range(1)).answer(CANDIDATE_FEATURES)
        for chunk in chunks
    )
    cells, counts = reduce(operator.add, partial_counts).summed()
    codes = 2 * block.values[CANDIDATE_FEATURES[0]] + block.labels.astype(int)
    assert cells.tolist() == list(range(CANDIDATE_FEATURES.size * BINS * 2))
    assert (
        counts.tolist()
        == np.concatenate(
            [np.bincount(feature, block.copies[0]) for feature in codes]
        ).tolist()
    )


def assert_equal_fields(actual, expected):
    assert all(map(np.array_equal, vars(actual).values(), vars(expected).values()))


@pytest.mark.parametrize(
    "recipe", [Forest(3), Forest(3, bootstrap=False, random_cuts=True)]
)
def test_identical_rows_are_deduplicated_without_changing_results(recipe, monkeypatch):
    block = make_random_block(20_000, 24)
    fit = Fit("", recipe, tuple(range(24)))
    block.values[:-1], block.values[-1] = block.values[0] % 8, block.values[-1] % 4
    block.copies[0, ::7], block.copies[0, ::3] = 300, HELD_OUT
    binning, tree_range = Binning(block, 2), range(3)
    encoded = binning.encode(block)
    trees = BlockTrainer(encoded, binning).train_parts(fit, [tree_range]).result
    evaluator = IncrementalEvaluator(fit, [tree_range], encoded, binning)
    assert_equal_fields(
        evaluator.add(tree_range, trees), fit.test(encoded, binning, trees)
    )
    assert (
        len(recipe.tally(binning.binned(encoded, 0), tree_range)._block)
        == len(evaluator._scores.outputs())
        == 64
    )

    monkeypatch.setattr(Block, "kinds", None)
    assert_equal_fields(
        trees, BlockTrainer(encoded, binning).train_parts(fit, [tree_range]).result
    )


@pytest.mark.parametrize(
    "recipe", [Forest(2), Forest(2, bootstrap=False, random_cuts=True, classes=3)]
)
def test_histogram_subtraction_skips_larger_child_without_changing_trees(
    recipe, monkeypatch
):
    block = make_random_block(60_000, 4)
    fit = Fit("", recipe, (0, 1, 2, 3))
    rows_counted = []
    block.labels[:] = (block.values[0] > 50) * (recipe.classes - 1)
    block.labels[::997], block.copies[0, ::7] = 1, 300
    binning = Binning(block, recipe.classes)
    original_pool_entries = forest.ClassTally._pool_entries
    trainer = BlockTrainer(binning.encode(block), binning)

    def spy_pool_entries(aggregator, candidates):
        rows_counted[-1] += len(aggregator._slots)
        return original_pool_entries(aggregator, candidates)

    def train_trees():
        rows_counted.append(0)
        return trainer.train([fit])[0].result

    monkeypatch.setattr(forest.ClassTally, "_pool_entries", spy_pool_entries)
    trees_with_subtraction = train_trees()
    monkeypatch.setattr(forest, "_CROWD_ROWS", len(block) + 1)
    assert_equal_fields(trees_with_subtraction, train_trees())
    assert rows_counted[0] < rows_counted[1] / 3


def test_random_splits_with_many_classes_avoid_dense_histogram():
    recipe = Forest(random_cuts=True, classes=40)
    candidates = CANDIDATE_FEATURES.repeat(200, axis=0)
    keys = np.arange(200, dtype=np.uint64)
    bin_ids = np.arange(candidates.size * BINS)
    edges = np.tile(np.arange(BINS - 1.0), (4, 1))
    counts = forest.Counts.of(
        40 * len(bin_ids), 40 * bin_ids + bin_ids % BINS // 2, np.ones_like(bin_ids)
    )
    _, cuts, _, left_counts, total_counts = recipe._best_splits(
        counts, candidates, keys, edges, 1
    )
    assert left_counts.T.tolist() == [
        np.bincount(np.arange(cut + 1) // 2, minlength=40).tolist() for cut in cuts
    ]
    assert (total_counts.T == [2] * 32 + [0] * 8).all()
    assert (
        measure_peak_memory(
            lambda: recipe._best_splits(counts, candidates, keys, edges, 1)
        )
        < 4 * counts.size
    )


@pytest.mark.parametrize("size", [1 << 10, 1 << 50])
def test_sparse_counts_sum_exactly_with_large_indices_and_counts(size):
    first = forest.Counts.of(size, np.array([0, size - 1]), np.array([1, 1 << 40]))
    second = forest.Counts.of(size, np.array([7, size - 1]), np.array([2, 3]))
    assert [column.tolist() for column in (first + second).summed()] == [
        [0, 7, size - 1],
        [1, 2, 2**40 + 3],
    ]
