"""Rank features by score. Window partitions hold one row per feature, never raw data rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, isnotnull, row_number

# Default number of features to select.
DEFAULT_TOP_K = 5

_REPORTED_DECIMALS = 9


def with_ranking(
    scores: DataFrame, score: Column, *group_cols: str, tie: str = "feature"
) -> DataFrame:
    """Add a 1-based ``ranking`` within each group, ordered by descending score with nulls last.

    Scores equal to twelve significant digits tie, so floating-point noise does not affect the order.
    """
    rounded_score = format_string("%.11e", score).try_cast("double")
    window = Window.partitionBy(*group_cols).orderBy(
        rounded_score.desc_nulls_last(), tie
    )
    return scores.withColumn("ranking", row_number().over(window))


def with_selection(scores: DataFrame, score: Column, k: int) -> DataFrame:
    """Add ``ranking`` and a ``selected`` flag for the top ``k`` features."""
    return with_ranking(scores, score).withColumn("selected", col("ranking") <= k)


def rank_correlations(
    correlations: DataFrame, group_col: str, tie: str = "feature"
) -> DataFrame:
    """Round ``r`` for reporting and rank each group's features by its absolute value."""
    rounded = correlations.withColumn("r", F.round("r", _REPORTED_DECIMALS))
    return with_ranking(rounded, F.abs("r"), group_col, tie=tie)


def top_k_correlations(
    correlations: DataFrame,
    group_col: str,
    tie: str = "feature",
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` non-null correlations per group, ranked by absolute value."""
    ranked = rank_correlations(correlations.where(isnotnull("r")), group_col, tie)
    return ranked.where(col("ranking") <= k)


def sort_by_score(scores: Mapping[str, float]) -> list[str]:
    """Sort features by descending score, breaking ties by name."""
    return sorted(scores, key=lambda feature: (-scores[feature], feature))


def collect_selected_features(selection: DataFrame) -> list[str]:
    """Collect the selected feature names in rank order."""
    selected_rows = selection.where("selected").select("ranking", "feature").collect()
    return [feature for _, feature in sorted(selected_rows)]
