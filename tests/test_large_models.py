"""Tests for scoring, storing and distributing models with many nodes."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from meshwatch.learning import groups
from meshwatch.learning.ensemble import Ensemble, Trees
from meshwatch.sources.model_store import ModelStore
from tests.support import measure_peak_memory, normalize_rows


def make_full_forest(num_trees, depth, link="mean", classes=(0, 1)):
    """Build an ensemble of complete binary trees with random thresholds and leaf values."""
    rng = np.random.default_rng(0)
    trees = []
    n_splits = 2**depth - 1
    for _ in range(num_trees):
        tree = Trees.of_leaves(1, 2 * n_splits + 1)
        tree.left[:n_splits], tree.feature[:n_splits] = 2 * np.arange(
            n_splits
        ) + 1, rng.integers(2, size=n_splits)
        tree.threshold[:], tree.value[:] = rng.random((2, len(tree.left)))
        trees.append(tree)
    return Ensemble(
        "Full", ["a", "b"], list(classes), link, 1.5, Trees.concatenate(trees)
    )


def test_batch_scoring_reads_only_nodes_on_decision_paths():
    model = make_full_forest(8, 16)
    values = np.random.default_rng(1).random((50, 2))
    trees = model.trees

    def get_leaf_value(row, node):
        while trees.left[node] >= 0:
            node = trees.left[node] + (row[trees.feature[node]] > trees.threshold[node])
        return trees.value[node]

    expected = [
        np.mean([get_leaf_value(row, root) for root in trees.roots]) for row in values
    ]
    np.testing.assert_allclose(model.predict(values), expected, rtol=1e-14)
    assert measure_peak_memory(lambda: model.predict(values)) < len(trees.left) / 4


@pytest.mark.parametrize("binned", [False, True])
def test_columnar_scoring_of_small_trees_matches_tree_traversal(binned, monkeypatch):
    trees = Trees.concatenate([make_full_forest(2, depth).trees for depth in (0, 1, 6)])
    trees.threshold[:] = np.floor(64 * trees.threshold)
    bins = np.random.default_rng(1).integers(64, size=(70_000, 2), dtype=np.uint8)
    values = bins if binned else np.where(bins == 9, np.nan, bins + bins % 2 / 2)
    expected = sum(trees.value[leaves] for leaves in trees.leaves_reached(values))
    monkeypatch.delattr(Trees, "leaves_reached")
    assert np.array_equal(trees.outputs(values, "sum"), expected)


def test_large_model_is_stored_in_chunks_and_loaded_in_order(spark, tmp_path):
    model = make_full_forest(24, 14, "strongest", (-1, 0, 2))
    store = ModelStore(spark, str(tmp_path))
    store.save(model)
    stored = pq.read_table(tmp_path / "models" / "model_key=full")
    assert (
        pc.max(pc.list_value_length(stored["left"])).as_py() < len(model.trees.left) / 4
    )
    for loaded in store.load("Full"), Ensemble.from_rows(
        stored.sort_by([("first_tree", "descending")])
    ):
        assert all(
            map(np.array_equal, vars(loaded.trees).values(), vars(model.trees).values())
        )
        assert (loaded.classes, loaded.training_seconds) == ([-1, 0, 2], 1.5)


def test_single_row_model_loads_without_first_tree_column(spark, tmp_path):
    model = make_full_forest(3, 2)
    model_dir = "models/model_key=full"
    ModelStore(spark, f"{tmp_path}/new").save(model)
    spark.read.parquet(f"{tmp_path}/new/{model_dir}").drop("first_tree").write.parquet(
        f"{tmp_path}/{model_dir}"
    )
    assert np.array_equal(
        ModelStore(spark, str(tmp_path)).load("Full").trees.value, model.trees.value
    )


def test_replication_is_capped_for_large_groups(spark):
    example_df = spark.range(1).selectExpr("1000000 AS size", "5 AS width")
    assert groups._replicate_per_chunk(example_df, ["RandomForest"]).count() == 8

    topic_expr = "CASE id % 3 WHEN 0 THEN 'large' WHEN 1 THEN 'small' ELSE 'untrained' END AS topic"
    records_df = spark.range(3_000_000).selectExpr(topic_expr)
    nodes_expr = "array_repeat(0, 100000) AS left"
    models_df = spark.range(161).selectExpr(
        "if(id > 0, 'large', 'small') AS topic", nodes_expr
    )
    slice_counts = normalize_rows(
        groups._slice_counts(records_df, models_df, ["topic"])
    )
    assert slice_counts == [("large", 4), ("small", 40), ("untrained", 40)]
