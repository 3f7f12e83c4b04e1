"""Tests for barrier trainer scheduling: data reuse, parallelism and stage planning."""

import uuid
import weakref
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from meshwatch.learning import resident, training_set
from meshwatch.learning.binning import Binning
from meshwatch.learning.blocks import HELD_OUT
from meshwatch.learning.boosting import Boosting
from meshwatch.learning.exchange import Exchange
from meshwatch.learning.fits import BlockTrainer, Fit, IncrementalEvaluator
from meshwatch.learning.forest import Forest
from meshwatch.learning.training_set import TrainingSet
from tests.support import make_examples, make_classification_data, make_random_block

BOOSTED_FIT = Fit("boosted", Boosting(trees=2), (0, 1))


def test_rows_are_binned_once_across_search_rounds(spark, monkeypatch, tmp_path):
    class RecordingBinning(Binning):
        def encode(self, block):
            np.save(tmp_path / uuid.uuid4().hex, block.ids)
            return super().encode(block)

    monkeypatch.setattr(training_set, "Binning", RecordingBinning)
    with TrainingSet(make_examples(spark, *make_classification_data(400))) as training:
        for _ in range(3):
            training.models([BOOSTED_FIT])
    assert sum(len(np.load(path)) for path in tmp_path.iterdir()) == 400


def test_many_models_use_small_worker_groups_and_single_model_uses_all_slots():
    jobs = [
        [resident._Job(fit_index, BOOSTED_FIT.as_test(), range(1))]
        for fit_index in range(40)
    ]
    plan, group_size = resident._plan_worker_groups(jobs, 800_000, 8)
    assert (list(map(len, plan)), group_size) == ([10] * 4, 2)
    assert resident._plan_worker_groups(jobs[:1], 800_000, 8) == (jobs[:1], 8)


def test_cross_validation_load_is_balanced_across_worker_groups():
    estimators = [Forest(classes=4)] * 2 + [Boosting(classes=4)] * 3
    fits = [
        Fit("", estimator, (0, 1), view, only_tested=view > 0)
        for estimator in estimators
        for view in range(6)
    ]
    jobs = [
        [resident._Job(n, fit, part) for part in fit.recipe.parts(800_000)]
        for n, fit in enumerate(fits)
    ]
    loads = list(
        map(resident._count_passes, resident._plan_worker_groups(jobs, 800_000, 8)[0])
    )
    assert len(loads) == 4 and max(loads) < 1.01 * min(loads)


@pytest.mark.parametrize(
    "recipe", [Forest(3), Forest(3, classes=3), Boosting(2, classes=3)]
)
def test_incremental_evaluation_matches_full_evaluation_and_releases_trees(recipe):
    block = make_random_block(600, 2)
    fit = Fit("", recipe, (0, 1))
    parts = recipe.parts(10**6)
    block.labels[:], block.copies[0, ::4] = np.arange(600) % recipe.classes, HELD_OUT
    binning = Binning(block, recipe.classes)
    encoded = binning.encode(block)
    trainer = BlockTrainer(encoded, binning)
    evaluator = IncrementalEvaluator(fit, parts, encoded, binning)
    tree_refs = []

    def train_and_evaluate(part):
        trees = trainer.train_parts(fit, [part]).result
        tree_refs.append(weakref.ref(trees))
        return evaluator.add(part, trees)

    assert (
        train_and_evaluate(parts[1]) is None
        and train_and_evaluate(parts[0]) is None
        and not any(ref() for ref in tree_refs)
    )
    errors = train_and_evaluate(parts[2])
    expected = trainer.train_parts(fit.as_test(), parts).result
    assert all(map(np.array_equal, vars(errors).values(), vars(expected).values()))


def make_forest_worker(num_trees, exchange):
    block = make_random_block(200, 2)
    fit = Fit("", Forest(num_trees), (0, 1))
    binning = Binning(block, 2)
    jobs = [resident._Job(0, fit, part) for part in fit.recipe.parts(10**6)]
    return resident._Worker(binning.encode(block), binning, exchange, jobs)


def test_worker_yields_each_tree_as_soon_as_it_is_trained(tmp_path):
    worker = make_forest_worker(5, Exchange(str(tmp_path), 0, 1))
    reports = worker.work(10**9)
    assert list(next(reports)) == [("trees", 0, range(1))] and worker._tallies
    assert [
        key[2].start for report in reports for key in report if key[0] == "trees"
    ] == [1, 2, 3, 4]


def test_every_worker_selects_splits_on_large_table(tmp_path):
    split_selector_ranks = set()

    class RecordingExchange(Exchange):
        def announce(self, step, message):
            if not step:
                split_selector_ranks.add(self.member)
            super().announce(step, message)

    with ThreadPoolExecutor(8) as pool:
        workers = [
            make_forest_worker(8, RecordingExchange(str(tmp_path), rank, 8))
            for rank in range(8)
        ]
        assert all(pool.map(lambda worker: list(worker.work(800_000)), workers))
    assert split_selector_ranks == set(range(8))


def test_multi_stage_training_bounds_stage_size_and_preserves_predictions(
    spark, monkeypatch
):
    fit = Fit("forest", Forest(), (0, 1))
    jobs = [[resident._Job(0, fit, part) for part in fit.recipe.parts(10**6)]]
    for num_rows in 20_000_000, 80_000_000:
        stages = resident._plan_stages(jobs, num_rows, 11)
        assert (
            sum(sum(stages, []), []) == jobs[0]
            and max(map(len, stages)) * num_rows < 1.6e9
        )

    values, labels = make_classification_data(2_000)
    with TrainingSet(make_examples(spark, values, labels)) as training:
        baseline_models = training.models([fit, BOOSTED_FIT])
        monkeypatch.setattr(resident, "_ROWS_PER_STAGE", 1)
        for staged, baseline in zip(
            training.models([fit, BOOSTED_FIT]), baseline_models, strict=True
        ):
            assert np.array_equal(staged.predict(values), baseline.predict(values))
