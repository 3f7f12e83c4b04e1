"""Tests for the size, uniformity and reproducibility of random samples."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from meshwatch.operators import sampling
from meshwatch.plans import datasets
from meshwatch.records import LABEL, MEASURES
from meshwatch.sources.tables import NODE_READINGS, create_small_df
from tests.support import append, assert_same_rows, create_data_dir, make_message


@pytest.fixture(scope="module")
def readings(data_dir):
    return pq.read_table(NODE_READINGS.path(data_dir)).to_pandas().set_index("row_id")


def assert_uniformly_distributed(sampled_ids, all_ids):
    quartiles = np.searchsorted(np.quantile(all_ids, [0.25, 0.5, 0.75]), sampled_ids)
    assert np.abs(
        np.bincount(quartiles) - len(sampled_ids) / 4
    ).max() < 2.5 * math.sqrt(len(sampled_ids))


def test_holdouts_have_exact_sizes(spark, data_dir, readings):
    split = datasets.holdout_split(spark, data_dir).toPandas()
    assert len(split) == len(readings)
    assert split.in_test_20.sum() == -(-len(split) // 5)
    assert split.in_test_30.sum() == -(-3 * len(split) // 10)
    assert_uniformly_distributed(split.row_id[split.in_test_20], split.row_id)


def test_folds_are_shuffled_and_evenly_sized(spark, data_dir):
    folds = datasets.kfold_assignment(spark, data_dir).toPandas()
    assert np.ptp(folds.fold.value_counts()[[1, 2, 3, 4, 5]]) <= 1
    assert_uniformly_distributed(folds.row_id[folds.fold == 3], folds.row_id)


@pytest.mark.parametrize(("count", "sizes"), [(3, [1, 1, 1]), (13, [3, 3, 3, 2, 2])])
def test_remainder_rows_are_assigned_to_first_folds(spark, count, sizes):
    df = spark.range(count).toDF("row_id")
    fold_sizes = Counter(
        row[0] for row in df.select(sampling.assign_random_folds(df)).collect()
    )
    assert fold_sizes == dict(enumerate(sizes, 1))


def test_stratified_sample_preserves_class_proportions(spark, data_dir, readings):
    sample = datasets.stratified_sample(spark, data_dir).toPandas().set_index("row_id")
    labelled = readings[readings[LABEL].isin([0, 1])]
    assert len(sample) == 5000 and sample.index.is_unique
    assert sample[LABEL].sum() == math.floor(5000 * labelled[LABEL].mean() + 0.5)
    assert sample[list(MEASURES)].equals(readings.loc[sample.index, list(MEASURES)])
    assert_uniformly_distributed(sample.index, labelled.index)


def test_balancing_oversamples_with_replacement_and_undersamples_without(
    spark, data_dir, readings
):
    balanced = datasets.balance_classes(spark, data_dir).toPandas()
    benign_count = (readings[LABEL] == 0).sum()
    threat_count = (readings[LABEL] == 1).sum()
    target_size = (benign_count + threat_count) // 2
    assert balanced[LABEL].value_counts().to_dict() == {0: target_size, 1: target_size}
    assert balanced.copy_no[balanced[LABEL] == 0].max() == 1
    copies = balanced[balanced[LABEL] == 1].groupby("row_id").copy_no
    assert (copies.max() == copies.nunique()).all()
    copies_per_row = np.append(copies.max(), np.zeros(threat_count - copies.ngroups))
    assert copies_per_row.var() == pytest.approx(target_size / threat_count, rel=0.2)


def test_sampling_is_independent_of_file_layout(spark, small_data_dir, tmp_path):
    table = pq.read_table(NODE_READINGS.path(small_data_dir))
    for indices in np.array_split(
        np.random.default_rng(0).permutation(table.num_rows), 3
    ):
        append(NODE_READINGS.path(str(tmp_path)), NODE_READINGS, table.take(indices))
    for query in (datasets.holdout_split, datasets.balance_classes):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, small_data_dir))


def test_classes_are_balanced_per_client(spark, tmp_path):
    class_sizes = {
        "hot": (900, 1),
        "even": (4, 4),
        "near": (4, 5),
        "quiet": (6, 0),
        "besieged": (2, 9),
    }
    labels = [
        (c, label)
        for c, sizes in class_sizes.items()
        for label in (0, 1)
        for _ in range(sizes[label])
    ]
    labels += [("hot", "1"), ("hot", 2), ("nobody", None)]
    messages = [
        make_message(n, f"sensor_train_{c}", {"Is_Malicious": y})
        for n, (c, y) in enumerate(labels)
    ]
    balanced = datasets.balance_classes_per_client(
        spark, create_data_dir(tmp_path, sensor_messages=messages)
    ).collect()

    target_sizes = {"hot": 450, "even": 4, "near": 4, "besieged": 5}
    expected = {
        (client, label): size
        for client, size in target_sizes.items()
        for label in (0, 1)
    }
    assert Counter((row.client_id, row.label) for row in balanced) == expected | {
        ("quiet", 0): 6
    }
    assert {(row.client_id, row.label) for row in balanced if row.copy_no > 1} == {
        ("hot", 1),
        ("besieged", 0),
    }
    assert all(labels[row.message_id] == (row.client_id, row.label) for row in balanced)


def test_balancing_supports_multiclass_labels(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_RUN", 7)
    sizes = {"flood": 2, "spoof": 30, "jam": 51, "replay": 70, "benign": 101}
    df = create_small_df(
        spark, enumerate(Counter(sizes).elements()), "row_id bigint, kind string"
    )
    balanced = sampling.balance(df, "kind").collect()
    assert Counter(row.kind for row in balanced) == dict.fromkeys(sizes, 51) and len(
        set(balanced)
    ) == len(balanced)
    assert {row.kind for row in balanced if row.copy_no > 1} == {"flood", "spoof"}


def test_balanced_folds_exclude_test_rows_from_training(spark, small_data_dir):
    folds = datasets.balanced_training_folds(spark, small_data_dir).toPandas()
    assert (folds.groupby("row_id").is_test.agg(["sum", "count"]) == [1, 5]).all(
        axis=None
    )
    assert (folds.copies[folds.is_test] == 1).all()
    for _, training in folds[~folds.is_test].groupby("fold"):
        assert training.groupby(LABEL).copies.sum().tolist() == [len(training) // 2] * 2
        assert training.copies[training[LABEL] == 0].max() == 1
