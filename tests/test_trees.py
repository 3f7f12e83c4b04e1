"""Tests that compare tree growth with exhaustive search and check consistency across trainers."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from meshwatch.learning import ensemble, groups, resident, row_parallel
from meshwatch.learning.binning import Binning
from meshwatch.learning.blocks import BINS, HELD_OUT, Block
from meshwatch.learning.boosting import Boosting
from meshwatch.learning.ensemble import LEAF, Ensemble
from meshwatch.learning.exchange import Exchange
from meshwatch.learning.fits import BlockTrainer, Fit
from meshwatch.learning.forest import Forest
from meshwatch.learning.recipes import ENSEMBLES, RECIPES
from meshwatch.learning.training_set import Learner, TrainingSet, train
from meshwatch.operators import partials
from meshwatch.session import MIN_LEAF_SHARE, RESIDENT_ROWS, TASK_ROWS
from meshwatch.sources.model_store import ModelStore
from meshwatch.sources.tables import create_small_df
from tests.support import (
    make_arrow_examples,
    make_examples,
    normalize_rows,
    make_classification_data,
)

FITS = [
    Fit("forest", Forest(trees=3, min_leaf_share=0.04), (0, 1, 2, 3)),
    Fit(
        "extra",
        Forest(trees=3, min_leaf_share=0.1, bootstrap=False, random_cuts=True),
        (4, 1, 0),
        view=1,
    ),
    Fit(
        "sampled",
        Boosting(trees=2, max_leaves=5, row_share=0.8, feature_share=0.7),
        (0, 1, 2),
    ),
    Fit("regressor", Boosting(trees=3, max_depth=2, regression=True), (1, 3), view=1),
]


def make_binned_block(values, labels, **extra_columns):
    """Build a block of binned examples for which further binning is a no-op."""
    block = Block.of(make_arrow_examples(values, labels, **extra_columns))
    binned = Binning(block, 2).encode(block)
    return Binning(binned, 2).encode(binned)


def make_learner(values, labels, sample_weights):
    examples = make_arrow_examples(
        values, labels, copies=partials.to_list_array(sample_weights)
    )
    return Learner.in_task(
        examples, [f"f{index:02}" for index in range(values.shape[1])], RECIPES
    )


def grow(recipe, block, parts=None):
    fit = Fit("model", recipe, tuple(range(len(block.values))))
    return (
        BlockTrainer(block, Binning(block, 2))
        .train_parts(fit, parts or recipe.parts(len(block)))
        .result
    )


def outputs(recipe, block):
    return grow(recipe, block).outputs(block.values.T, recipe.link)


def enumerate_splits(bins, rows):
    return [
        (rows[feature_bins <= threshold], rows[feature_bins > threshold])
        for feature_bins in bins[:, rows]
        for threshold in range(BINS - 1)
    ]


def boost_by_exhaustive_search(recipe, bins, labels):
    mean = labels.mean()
    margins = np.full(
        len(labels), mean if recipe.regression else np.log(mean / (1 - mean))
    )
    for _ in range(recipe.trees):
        predictions = margins if recipe.regression else 1 / (1 + np.exp(-margins))
        gradient = predictions - labels
        hessian = (
            np.ones_like(margins)
            if recipe.regression
            else predictions * (1 - predictions)
        )
        for rows in leaves_by_exhaustive_search(recipe, bins, gradient, hessian):
            margins[rows] -= (
                recipe.rate * gradient[rows].sum() / (hessian[rows].sum() + recipe.l2)
            )
    return margins


def leaves_by_exhaustive_search(recipe, bins, gradient, hessian):
    def compute_leaf_score(rows):
        weight = hessian[rows].sum() if recipe.second_order else len(rows)
        return gradient[rows].sum() ** 2 / (weight + recipe.l2)

    def meets_min_leaf_size(rows):
        return (
            len(rows) >= recipe.min_rows and hessian[rows].sum() >= recipe.min_curvature
        )

    leaves = [(np.arange(len(gradient)), 0)]
    while len(leaves) < recipe.max_leaves:
        candidate_splits = [
            (
                compute_leaf_score(left)
                + compute_leaf_score(right)
                - compute_leaf_score(rows),
                index,
                left,
                right,
            )
            for index, (rows, depth) in enumerate(leaves)
            for left, right in enumerate_splits(bins, rows)
            if depth < recipe.max_depth
            and meets_min_leaf_size(left)
            and meets_min_leaf_size(right)
        ]
        gain, index, *children = max(
            candidate_splits, key=lambda split: split[0], default=(0, 0)
        )
        if gain <= 1e-9:
            break
        leaves[index : index + 1] = [
            (child, leaves[index][1] + 1) for child in children
        ]
    return [rows for rows, _ in leaves]


@pytest.mark.parametrize(
    "name",
    ["GradientBoosting", "RegularizedBoosting", "LeafwiseBoosting", "BoostedRegressor"],
)
def test_boosting_splits_highest_gain_leaf_first(name):
    values, labels = make_classification_data(600, width=3)
    block = make_binned_block(
        values + np.random.default_rng(5).normal(0, 2.5, values.shape), labels
    )
    recipe = replace(RECIPES[name], trees=3, max_leaves=9)
    expected = boost_by_exhaustive_search(recipe, block.values, block.labels)
    np.testing.assert_allclose(
        grow(recipe, block).outputs(block.values.T, "sum"), expected, atol=1e-6
    )


def test_decision_tree_selects_split_with_lowest_impurity():
    block = make_binned_block(*make_classification_data(300))

    def compute_impurity(rows):
        return 2 * block.labels[rows].var() * len(rows) if len(rows) else 0

    rows = np.arange(len(block))
    best_gain = max(
        compute_impurity(rows) - compute_impurity(left) - compute_impurity(right)
        for left, right in enumerate_splits(block.values, rows)
    )
    assert grow(RECIPES["DecisionTree"], block).value[0] == pytest.approx(best_gain)
    assert (outputs(RECIPES["DecisionTree"], block) == block.labels).all()


@pytest.mark.parametrize("name", RECIPES)
def test_every_recipe_learns_synthetic_signal(name):
    values, labels = make_classification_data(900)
    sample_weights = np.where(np.arange(900) < 600, 1, HELD_OUT)[:, None]
    learner = make_learner(values, labels, sample_weights)
    assert (
        len(learner.models([learner.fit(name)])[0].trees.roots) == RECIPES[name].trees
    )
    assert learner.errors([learner.fit(name)])[0].result.accuracy > 0.94


def test_held_out_rows_do_not_affect_bin_edges_or_trees_of_their_view():
    values, labels = make_classification_data(900)
    held_out = np.arange(900) % 3 == 0
    sample_weights = np.column_stack(
        [np.ones(900, int), np.where(held_out, HELD_OUT, 1)]
    )
    fits = [replace(fit, view=1) for fit in FITS]
    baseline_models = make_learner(values, labels, sample_weights).models(fits)
    perturbed_models = make_learner(
        values + held_out[:, None], labels ^ held_out, sample_weights
    ).models(fits)
    for baseline, perturbed in zip(baseline_models, perturbed_models):
        assert all(
            map(
                np.array_equal,
                vars(baseline.trees).values(),
                vars(perturbed.trees).values(),
            )
        )


@pytest.mark.parametrize("shift", [100, -100, 9])
def test_rare_threats_are_detected_in_either_tail(shift):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(20_000, 17))
    labels = (rng.random(20_000) < 0.005).astype(int)
    values[:, 1] += shift * labels
    learner = make_learner(
        values, labels, np.where(np.arange(20_000) % 5, 1, HELD_OUT)[:, None]
    )
    scores = [
        errors.class_scores()[2, 1]
        for errors, _ in learner.errors(list(map(learner.fit, ENSEMBLES)))
    ]
    assert min(scores) >= 0.85


def test_trees_split_until_leaves_are_pure_or_features_are_identical():
    values = np.arange(60.0)[:, None]
    block = make_binned_block(
        np.vstack([values, values[:1]]), np.append(np.arange(60) % 2, 1)
    )
    assert outputs(RECIPES["DecisionTree"], block).tolist() == [
        0.5,
        *np.arange(1, 60) % 2,
        0.5,
    ]


@pytest.mark.parametrize("name", ENSEMBLES)
@pytest.mark.parametrize(("rows", "label"), [(1, 1), (40, 0), (40, 1)])
def test_model_trained_on_single_class_always_predicts_it(name, rows, label):
    block = make_binned_block(make_classification_data(rows)[0], np.full(rows, label))
    assert (outputs(ENSEMBLES[name], block).round() == label).all()


def test_sample_weights_match_repeated_rows_and_constant_features_are_never_split():
    values, labels = make_classification_data(200)
    values[:, 2] = 3.0
    sample_weights = np.random.default_rng(2).integers(0, 4, 200)
    block = make_binned_block(
        values, labels, copies=partials.to_list_array(sample_weights[:, None])
    )
    rows = np.repeat(np.arange(200), sample_weights)
    repeated_block = Block(
        block.ids[rows],
        block.values[:, rows],
        block.labels[rows],
        np.ones((1, len(rows)), int),
    )
    trees = grow(Boosting(trees=10), block)
    np.testing.assert_allclose(
        trees.value, grow(Boosting(trees=10), repeated_block).value, atol=1e-5
    )
    assert 2 not in trees.feature[trees.left != LEAF]


def test_forest_is_independent_of_tree_grouping():
    block = make_binned_block(*make_classification_data(200))
    recipe = Forest(trees=6)
    regrouped_trees = grow(recipe, block, [range(0, 1), range(1, 4), range(4, 6)])
    assert np.array_equal(
        regrouped_trees.outputs(block.values.T, "mean"), outputs(recipe, block)
    )


def assert_same_models(training_set, reference_learner, fits, values):
    for actual, expected in zip(
        training_set.models(fits), reference_learner.models(fits), strict=True
    ):
        assert np.array_equal(actual.predict(values), expected.predict(values))
    for (actual, _), (expected, _) in zip(
        training_set.errors(fits[-2:]), reference_learner.errors(fits[-2:]), strict=True
    ):
        assert (
            actual.weighted_scores() == expected.weighted_scores()
            and actual.mse == pytest.approx(expected.mse)
        )


def test_distributed_training_matches_single_block_training(spark):
    rng = np.random.default_rng(3)
    labels = make_classification_data(30_000)[1]
    values = rng.normal(2.5 * labels[:, None], size=(30_000, 4))
    sample_weights = rng.integers(HELD_OUT, 3, (30_000, 2))
    examples = make_examples(
        spark, values, labels, copies=partials.to_list_array(sample_weights)
    )
    with TrainingSet(examples, views=2) as training_set:
        assert isinstance(training_set.trainer, resident.InMemoryTrainer)
        fits = [
            training_set.fit(name, view=index % 2)
            for index, name in enumerate(reversed(RECIPES))
        ]
        assert_same_models(
            training_set, make_learner(values, labels, sample_weights), fits, values
        )


@pytest.mark.parametrize(
    ("rows", "models", "slots"), [(2, 1, 8), (5_000, 40, 8), (10**9, 30, 900)]
)
def test_no_task_gets_all_rows(rows, models, slots):
    jobs = [[resident._Job(index, FITS[3], range(1))] for index in range(models)]
    plan, workers_per_group = resident._plan_worker_groups(jobs, rows, slots)
    assert 2 <= workers_per_group <= slots / len(plan) and sorted(sum(plan, [])) == sum(
        jobs, []
    )


def test_multilevel_reduce_delivers_sums_to_receivers(tmp_path):
    def run_worker(rank):
        exchange = Exchange(str(tmp_path), rank, 40)
        exchange.announce(0, rank)
        return exchange.reply(
            0,
            {
                receiver: {"sum": rank + exchange.hear(0, receiver)}
                for receiver in (3, 38)
            },
        )

    with ThreadPoolExecutor(40) as pool:
        assert list(filter(None, pool.map(run_worker, range(40)))) == [
            {"sum": 780 + 3 * 40},
            {"sum": 780 + 38 * 40},
        ]


def test_training_recovers_from_task_failure(spark, tmp_path):
    class FailOnceBoosting(Boosting):
        def tally(self, block, part):
            if (
                TaskContext.get().partitionId() == 1
                and not (tmp_path / "failed").exists()
            ):
                (tmp_path / "failed").touch()
                raise OSError("a failure made up for the test")
            return super().tally(block, part)

    values, labels = make_classification_data(400)
    with TrainingSet(make_examples(spark, values, labels)) as training_set:
        retried_model, baseline_model = (
            training_set.models([Fit("", recipe_cls(trees=5), (0, 1))])[0]
            for recipe_cls in (FailOnceBoosting, Boosting)
        )
    assert (tmp_path / "failed").exists() and np.array_equal(
        retried_model.predict(values), baseline_model.predict(values)
    )


def test_row_parallel_training_matches_single_block_training(
    spark, setting, monkeypatch
):
    values, labels = make_classification_data(400)
    sample_weights = (
        np.random.default_rng(3).integers(HELD_OUT, 3, (400, 2)).astype(np.int32)
    )
    setting(RESIDENT_ROWS, 0)
    monkeypatch.setattr(row_parallel, "_PASSES_PER_SNAPSHOT", 3)
    examples = make_examples(
        spark, values, labels, copies=partials.to_list_array(sample_weights)
    )
    with TrainingSet(examples, views=2) as training_set:
        assert isinstance(training_set.trainer, row_parallel.RowParallelTrainer)
        # Simulate losing all executors: the blocks must be recomputed from their lineage.
        spark.catalog.clearCache()
        assert_same_models(
            training_set, make_learner(values, labels, sample_weights), FITS, values
        )


def test_min_leaf_share_limits_forest_size_and_oversized_forest_is_not_broadcast(
    spark, setting, monkeypatch
):
    setting(MIN_LEAF_SHARE, 0.25)
    examples = make_examples(spark, *make_classification_data(400))
    (forest,) = train(examples, "ExtraTrees")
    assert 100 < np.sum(forest.trees.left == LEAF) <= 400
    monkeypatch.setattr(ensemble, "_MAX_BROADCAST_BYTES", 1_000)
    with pytest.raises(ValueError, match=MIN_LEAF_SHARE):
        forest.score(examples.rows)


def test_tree_reduce_of_partial_results_recovers_from_task_failure(spark):
    def count_rows(batches):
        yield sum(batch.num_rows for batch in batches)
        if (
            TaskContext.get().partitionId() == 3
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("a failure made up for the test")

    partition_counts = partials.map_partitions(
        spark.range(1000, numPartitions=20), count_rows
    )
    assert (
        partials.merge(partition_counts, 20, lambda left, right: left + right) == 1000
    )


def test_model_store_preserves_predictions_and_overwrites_by_name(spark, tmp_path):
    values, labels = make_classification_data(300)
    forest, boosted = train(
        make_examples(spark, values, labels), "RandomForest", "GradientBoosting"
    )
    store = ModelStore(spark, str(tmp_path))
    store.save(replace(boosted, model_name="RandomForest"), boosted)
    store.save(forest)
    for model in forest, boosted:
        loaded = store.load(model.model_name)
        assert loaded.features == model.features
        assert np.array_equal(loaded.predict(values), model.predict(values))
    assert sum(forest.importances().values()) == pytest.approx(1)
    with pytest.raises(LookupError):
        store.load("ExtraTrees")

    features_df = create_small_df(
        spark,
        [([9.0, -9, 0, 0, 0],), ([9.0, None, 0, 0, 0],)],
        "features array<double>",
    )
    assert [row.prediction for row in forest.score(features_df).collect()] == [1, None]


def test_trains_one_model_per_group_regardless_of_size(
    spark, setting, monkeypatch, tmp_path
):
    setting(TASK_ROWS, 100)
    monkeypatch.setattr(groups, "_SCORED_PER_TASK", 50)
    monkeypatch.setattr(groups, "_ROWS_PER_PIECE", 25)
    values = np.tile([[0.0], [1.0]], (150, 1))
    clients = np.array(["hot"] * 200 + ["reversed"] * 60 + ["calm"] * 20 + ["new"] * 20)
    labels = np.select(
        [clients == "hot", clients == "reversed"], [values[:, 0], 1 - values[:, 0]]
    )
    examples_df = make_examples(
        spark, values, labels.astype(np.int32), client=clients
    ).rows
    train_df = examples_df.where(col("client") != "new")
    models_df = groups.train_by_group(
        train_df, ["client"], lambda _: ["x"], ["RandomForest"], f"{tmp_path}/m"
    )
    scored = groups.score_by_group(examples_df, models_df, ["client"]).toPandas()

    expected_train_rows = {"hot": 200, "reversed": 60, "calm": 20, "new": 0}
    assert (
        len(scored) == 300
        and (scored.train_rows == scored.client.map(expected_train_rows)).all()
    )
    assert ((scored.prediction == scored.label) | (scored.client == "new")).all()
    assert scored.prediction[scored.client == "new"].isna().all()
    assert len(list(tmp_path.glob("m/large-*"))) == 1
    chunk_counts_df = models_df.groupBy("client").agg(count("*"), F.sum(size("roots")))
    assert normalize_rows(chunk_counts_df) == [
        ("calm", 1, 100),
        ("hot", 1, 100),
        ("reversed", 3, 100),
    ]


def test_client_model_is_identical_for_single_task_and_distributed_training(
    spark, setting, tmp_path
):
    labels = make_classification_data(12_000)[1]
    values = np.random.default_rng(4).normal(2.0 * labels[:, None], size=(12_000, 3))
    examples_df = make_examples(spark, values, labels, client=["c"] * 12_000).rows
    probabilities = []
    for row_limit in 12_000, 11_999:
        setting(TASK_ROWS, row_limit)
        models_df = groups.train_by_group(
            examples_df,
            ["client"],
            lambda _: "xyz",
            ["RandomForest"],
            f"{tmp_path}/{row_limit}",
        )
        probabilities.append(
            Ensemble.from_rows(models_df.toArrow()).predict(values + 0.1)
        )
    assert [path.parent.name for path in tmp_path.glob("*/large-*")] == [
        "11999"
    ] and np.array_equal(*probabilities)
