"""Compare moments, linear feature selection and quantiles with NumPy reference implementations."""

import operator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from meshwatch.plans import statistics
from meshwatch.records import LABEL, MEASURES
from meshwatch.selection import univariate
from meshwatch.sources.tables import NODE_READINGS
from tests.support import make_examples, make_classification_data


@pytest.fixture(scope="module")
def readings(small_data_dir):
    return (
        pq.read_table(NODE_READINGS.path(small_data_dir))
        .to_pandas()
        .sort_values("row_id")
    )


@pytest.fixture(scope="module")
def complete(readings):
    return readings[
        np.isfinite(readings[list(MEASURES)]).all(axis=1) & readings[LABEL].isin([0, 1])
    ]


def fit_least_squares(values, labels):
    return np.linalg.lstsq(
        values - values.mean(axis=0), labels - labels.mean(), rcond=1e-10
    )[0]


def cross_validated_r2(pdf, features):
    values = pdf[features].to_numpy()
    labels = pdf[LABEL].to_numpy()
    scores = []
    for test_idx in np.array_split(np.arange(len(pdf)), 5):
        x_train = np.delete(values, test_idx, axis=0)
        y_train = np.delete(labels, test_idx)
        y_pred = (values[test_idx] - x_train.mean(axis=0)) @ fit_least_squares(
            x_train, y_train
        ) + y_train.mean()
        scores.append(
            1 - np.mean((labels[test_idx] - y_pred) ** 2) / labels[test_idx].var()
        )
    return np.mean(scores)


def test_forward_selection_is_greedy(spark, small_data_dir, complete):
    selected = []
    for _, feature, score in sorted(
        statistics.forward_selection(spark, small_data_dir).collect()
    ):
        scores = {
            m: cross_validated_r2(complete, [*selected, m])
            for m in MEASURES
            if m not in selected
        }
        assert (feature, score) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )
        selected.append(feature)
    assert len(selected) == 5


def test_backward_elimination_is_greedy(spark, small_data_dir, complete):
    rows = statistics.backward_elimination(spark, small_data_dir).collect()
    remaining = set(MEASURES)
    for row in sorted(
        (row for row in rows if not row.selected), key=lambda row: row.drop_step
    ):
        scores = {
            name: cross_validated_r2(complete, list(remaining - {name}))
            for name in remaining
        }
        assert (row.feature, row.cv_r2) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )
        remaining.remove(row.feature)
    assert {row.feature for row in rows if row.selected} == remaining and len(
        remaining
    ) == 5


def test_recursive_elimination_drops_the_smallest_coefficient(
    spark, small_data_dir, complete
):
    remaining, expected = sorted(MEASURES), {}
    while len(remaining) >= 5:
        weights = dict(
            zip(
                remaining,
                fit_least_squares(
                    complete[remaining].to_numpy(), complete[LABEL].to_numpy()
                ),
            )
        )
        expected |= {
            name: (len(remaining) - 4, pytest.approx(weight))
            for name, weight in weights.items()
        }
        remaining.remove(min(remaining, key=lambda name: abs(weights[name])))
    rows = statistics.recursive_elimination(spark, small_data_dir).collect()
    assert {row.feature: (row.ranking, row.coefficient) for row in rows} == expected


def test_elastic_net_query_trains_on_80_percent_of_rows(
    spark, small_data_dir, complete
):
    rows = statistics.elastic_net_selection(spark, small_data_dir).collect()
    assert {row.train_rows for row in rows} == {len(complete) * 4 // 5}
    most_correlated = complete[list(MEASURES)].corrwith(complete[LABEL]).abs().idxmax()
    assert most_correlated in {row.feature for row in rows if row.selected}


def test_rankings_are_scale_invariant_and_put_constant_features_last(spark):
    values, labels = make_classification_data(300)
    values[:, 2], values[:, 3] = 0.1, values[:, 0] * 4
    examples = make_examples(spark, values, labels)
    for ranked_df in univariate.select_by_anova(
        examples
    ), univariate.select_by_correlation(examples.rows, examples.features):
        rows = sorted(ranked_df.collect(), key=lambda row: row.ranking)
        assert [row.feature for row in rows] == ["f00", "f03", "f01", "f04", "f02"]
        assert rows[-1][-3] is None
    single_class_rows = univariate.select_by_chi_square(
        examples.where("label = 1")
    ).collect()
    assert all(
        row.chi_square is None and row.selected == (row.feature == "f00")
        for row in single_class_rows
    )


def test_chi_square_can_shift_each_feature_by_its_own_minimum(spark):
    values, labels = make_classification_data(300)
    shifted = values - values.min(axis=0) + 1e-6
    observed = np.array([shifted[labels == label].sum(axis=0) for label in (0, 1)])
    expected = np.outer(np.bincount(labels) / len(labels), shifted.sum(axis=0))
    rows = sorted(
        univariate.select_by_chi_square(
            make_examples(spark, values, labels), shift_each=True
        ).collect()
    )
    statistic = ((observed - expected) ** 2 / expected).sum(axis=0)
    np.testing.assert_allclose([row.chi_square for row in rows], statistic)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    readings = pq.read_table(NODE_READINGS.path(data_dir)).to_pandas()
    rows = statistics.measure_quantiles_by_class(spark, data_dir).collect()
    assert len(rows) == 17 * 2 * 7
    for feature, label, percentile, count, estimate in rows:
        values = readings[feature][
            (readings[LABEL] == label) & np.isfinite(readings[feature])
        ]
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = 1 + count / 1000
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
