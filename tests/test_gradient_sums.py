"""Tests that gradient boosting histograms are exact and memory-efficient on large blocks."""

import numpy as np
import pytest

from meshwatch.learning.blocks import BINS, HELD_OUT
from meshwatch.learning.boosting import Boosting, HistogramRequest
from meshwatch.learning.histograms import Histograms
from meshwatch.learning.recipes import RECIPES
from meshwatch.learning.training_set import Learner
from meshwatch.operators.partials import to_list_array
from tests.support import (
    make_arrow_examples,
    measure_peak_memory,
    make_classification_data,
    make_random_block,
)


@pytest.mark.parametrize("width", [1, 4, 5])
def test_histograms_match_bincount_for_large_small_and_empty_nodes(width):
    block = make_random_block(40_000, width)
    block.copies[0, ::3] = 5
    first_feature = block.values[0]
    weights = block.copies[0]
    node_masks = {
        0: first_feature >= 0,
        1: first_feature <= 2,
        3: first_feature > 2,
        4: first_feature >= BINS,
    }
    channels = (0.5 - block.labels) * weights, weights, 0.25 * weights
    aggregator = Boosting().tally(block, range(1, 2))
    splits = [(0, 0, 2), (2, 0, BINS - 1)]
    for nodes in [0], [1, 3, 4]:
        expected = [
            [
                [np.bincount(bins[mask], values[mask], BINS) for bins in block.values]
                for values in channels
            ]
            for mask in map(node_masks.get, nodes)
        ]
        assert np.array_equal(
            aggregator.answer(HistogramRequest(1, splits, nodes)), expected
        )


def test_root_histogram_does_not_copy_rows():
    block = make_random_block(1_000_000, 4)
    aggregator = Boosting().tally(block, range(1, 2))
    assert measure_peak_memory(
        lambda: aggregator.answer(HistogramRequest(1, [], [0]))
    ) < 4 * len(block)


def test_memory_does_not_grow_with_tree_depth():
    block = make_random_block(300_000, 2)
    aggregator = Boosting().tally(block, range(1, 2))
    splits = [(2 * depth, 0, depth) for depth in range(30)]
    assert measure_peak_memory(
        lambda: aggregator.answer(HistogramRequest(1, splits, [59]))
    ) < 16 * len(block)


@pytest.mark.parametrize("rows", [5, 50, 200, 580])
@pytest.mark.parametrize("classes", [(0, 1), ()])
def test_batched_feature_subsets_match_individual_fits_on_small_tables(
    rows, classes, monkeypatch
):
    values, labels = make_classification_data(rows)
    weights = np.resize([HELD_OUT, 1, 1, 2, 1, HELD_OUT, 0, 1, 3, 1], (rows, 1))
    examples = make_arrow_examples(
        values, labels if classes else 40 * values[:, 3], copies=to_list_array(weights)
    )
    learner = Learner.in_task(examples, "abcde", RECIPES, classes)
    fits = [
        learner.fit("BoostedRegressor", subset)
        for subset in [(4,), (0, 2), (1, 2, 3), range(5)]
    ]
    individual_errors = [
        learner.trainer.train_parts(fit.as_test(), fit.recipe.parts(rows)).result
        for fit in fits
    ]
    monkeypatch.delattr(Boosting, "grow")
    for (errors, _), expected in zip(
        learner.errors(fits), individual_errors, strict=True
    ):
        assert all(map(np.array_equal, vars(errors).values(), vars(expected).values()))


def test_regressor_computes_root_row_counts_only_once(monkeypatch):
    block = make_random_block(20_000, 3)
    aggregated = []
    original = Histograms.of_all
    aggregator = Boosting(regression=True).tally(block, range(1, 2))
    aggregator.answer(HistogramRequest(0, [], [0]))
    monkeypatch.setattr(
        Histograms,
        "of_all",
        lambda self, arrays: aggregated.extend(arrays) or original(self, arrays),
    )
    channels = -block.labels, block.copies[0]
    expected = [
        [
            [np.bincount(bins, values, BINS) for bins in block.values]
            for values in channels
        ]
    ]
    assert np.array_equal(aggregator.answer(HistogramRequest(1, [], [0])), expected)
    assert [values.dtype for values in aggregated] == [float]
