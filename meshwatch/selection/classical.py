"""Run the twelve classical feature selection methods for comparison."""

from functools import partial

from meshwatch.learning.ensemble import Ensemble
from meshwatch.learning.examples import Examples
from meshwatch.learning.training_set import train
from meshwatch.selection import linear, univariate
from meshwatch.selection.ranking import sort_by_score, collect_selected_features
from meshwatch.session import run_concurrently

# Measures selected manually by analysts.
MANUAL_FEATURES = ("packet_drop_rate", "energy_consumption_rate", "error_rate")

# Tree models select features whose importance (share of impurity decrease) exceeds this threshold.
MIN_IMPORTANCE = 0.05


def run_all_methods(examples: Examples) -> dict[str, list[str]]:
    """Run every method and return the selected features, keyed by method name."""
    selectors = (
        _select_by_statistics,
        _select_by_elastic_net,
        _select_by_least_squares,
        _select_by_trees,
    )
    results = run_concurrently(
        examples.spark, [partial(selector, examples) for selector in selectors]
    )
    selections = {
        method: features for result in results for method, features in result.items()
    }
    return selections | {
        "Manual": [
            name for name in examples.features if name.lower() in MANUAL_FEATURES
        ]
    }


def _select_by_statistics(examples: Examples) -> dict[str, list[str]]:
    correlated = collect_selected_features(
        univariate.select_by_correlation(examples.rows, examples.features)
    )
    return {
        "Select K Best": collect_selected_features(
            univariate.select_by_anova(examples)
        ),
        "Select Percentile": collect_selected_features(
            univariate.select_by_chi_square(examples)
        ),
        "Correlation Based": correlated,
        "Pearson Correlation": correlated,
    }


def _select_by_elastic_net(examples: Examples) -> dict[str, list[str]]:
    weights = linear.elastic_net(examples.hold_out()[0].where("NOT is_test"))
    return {
        "Elastic Net": [
            f for f, weight in weights.items() if abs(weight) > linear.MIN_COEFFICIENT
        ]
    }


def _select_by_least_squares(examples: Examples) -> dict[str, list[str]]:
    selector = linear.LinearSelector(examples)
    return {
        "Recursive Feature Elimination": [
            step.feature for step in selector.recursive().kept
        ],
        "Forward Selection": [step.feature for step in selector.forward()],
        "Backward Elimination": [step.feature for step in selector.backward().kept],
    }


def _select_by_trees(examples: Examples) -> dict[str, list[str]]:
    random_forest, gradient_boosting, regularized_boosting = train(
        examples, "RandomForest", "GradientBoosting", "RegularizedBoosting"
    )
    split_counts = regularized_boosting.split_counts()
    return {
        "Random Forest": _get_important_features(random_forest),
        "Gradient Boosting": _get_important_features(gradient_boosting),
        "Split Count": [
            feature for feature in sort_by_score(split_counts) if split_counts[feature]
        ],
    }


def _get_important_features(model: Ensemble) -> list[str]:
    importances = model.importances()
    return [
        name
        for name in sort_by_score(importances)
        if importances[name] > MIN_IMPORTANCE
    ]
