"""Binary classification metrics derived from the confusion matrix columns tp, fp, fn and tn.

Confusion counts are additive across partitions, windows and restarts; ratios are not. Class 1
(threat) is the positive class, and a ratio with a zero denominator evaluates to 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CONFUSION_DDL = "tp bigint, fp bigint, fn bigint, tn bigint"
WEIGHTED_SCORES = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")

_TOTAL = "tp + fp + fn + tn"
_CONFUSION_CONDITIONS = (
    "label = 1 AND prediction = 1",
    "label = 0 AND prediction = 1",
    "label = 1 AND prediction = 0",
    "label = 0 AND prediction = 0",
)


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


_ACCURACY = _safe_divide("tp + tn", _TOTAL)
_PRECISION = _safe_divide("tp", "tp + fp"), _safe_divide("tn", "tn + fn")
_RECALL = _safe_divide("tp", "tp + fn"), _safe_divide("tn", "tn + fp")
_F1 = _safe_divide("2 * tp", "2 * tp + fp + fn"), _safe_divide(
    "2 * tn", "2 * tn + fp + fn"
)


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for tp, fp, fn and tn over the ``label`` and ``prediction`` columns."""
    return [
        expr(f"count_if({cond}) AS {name}")
        for name, cond in zip(CONFUSION_COLUMNS, _CONFUSION_CONDITIONS)
    ]


def confusion_indicators() -> list[Column]:
    """Return one-hot tp, fp, fn and tn indicators for each row."""
    return [
        expr(f"bigint({cond}) AS {name}")
        for name, cond in zip(CONFUSION_COLUMNS, _CONFUSION_CONDITIONS)
    ]


def total_count() -> Column:
    """Return the total number of predictions in the confusion matrix."""
    return expr(_TOTAL)


def binary_scores() -> list[Column]:
    """Return accuracy, plus precision, recall and F1 for the threat class."""
    return [
        expr(f"{_ACCURACY} AS accuracy"),
        expr(f"{_PRECISION[0]} AS precision_score"),
        expr(f"{_RECALL[0]} AS recall_score"),
        expr(f"{_F1[0]} AS f1_score"),
    ]


def weighted_scores() -> list[Column]:
    """Return accuracy, plus precision, recall and F1 weighted by class support."""

    def weighted_average(threat_metric: str, benign_metric: str) -> str:
        return _safe_divide(
            f"(tp + fn) * {threat_metric} + (tn + fp) * {benign_metric}", _TOTAL
        )

    formulas = (
        _ACCURACY,
        weighted_average(*_PRECISION),
        _ACCURACY,
        weighted_average(*_F1),
    )
    return [
        expr(f"{formula} AS {name}") for formula, name in zip(formulas, WEIGHTED_SCORES)
    ]


def hard_label_auc() -> Column:
    """Return the ROC AUC of 0/1 predictions, which equals the mean recall of the two classes."""
    return expr(f"({_RECALL[0]} + {_RECALL[1]}) / 2")
