"""Univariate feature scoring and selection.

All scores are computed in long format: one row per feature value, with its ``index`` and ``label``.
The exploded rows exist only within a task, because they are aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    var_pop,
    when,
)

from meshwatch.functions.statistics import is_finite, name_at, pearson, is_non_constant
from meshwatch.learning.examples import Examples
from meshwatch.selection.ranking import DEFAULT_TOP_K, with_selection

# Chi-square requires positive values, so the minimum is shifted to this value.
_SHIFT_EPSILON = 1e-6


def explode_finite_features(df: DataFrame, *keys: str) -> DataFrame:
    """Explode the ``features`` array, keeping only finite values with a non-null ``label``."""
    exploded_df = df.select(
        *keys, "label", posexplode("features").alias("index", "value")
    )
    return exploded_df.where(isnotnull("label") & is_finite("value"))


def _join_feature_names(scores_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace feature indices with names, returning a row even for features with no values."""
    names_df = scores_df.sparkSession.range(1).select(
        posexplode(lit(list(features))).alias("index", "feature")
    )
    return names_df.join(scores_df, "index", "left").drop("index")


def compute_label_correlations(
    df: DataFrame, features: Sequence[str], *keys: str
) -> DataFrame:
    """Compute the Pearson correlation ``r`` with the label and sample size ``pairs`` per key and feature."""
    scores_df = (
        explode_finite_features(df, *keys)
        .groupBy(*keys, "index")
        .agg(count("*").alias("pairs"), pearson("value", "label").alias("r"))
    )
    if keys:
        return scores_df.select(
            *keys, name_at(features, "index").alias("feature"), "pairs", "r"
        )
    return _join_feature_names(scores_df, features).fillna({"pairs": 0})


def select_by_correlation(
    df: DataFrame, features: Sequence[str], top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select the features with the highest absolute correlation with the label."""
    return with_selection(compute_label_correlations(df, features), F.abs("r"), top_k)


def _compute_class_moments(examples: Examples) -> DataFrame:
    """Compute each feature's count, mean, minimum, and within- and between-class sums of squares."""
    sum_of_squares = when(
        is_non_constant("value"), var_pop("value") * count("*")
    ).otherwise(0.0)
    class_stats_df = (
        explode_finite_features(examples.rows)
        .groupBy("index", "label")
        .agg(
            count("*").cast("double").alias("n"),
            when(is_non_constant("value"), avg("value"))
            .otherwise(F.min("value"))
            .alias("mean"),
            F.min("value").alias("low"),
            sum_of_squares.alias("squares"),
        )
    )
    between_classes_sql = "min(n) * max(n) / sum(n) * pow(max(mean) - min(mean), 2)"
    moments_df = class_stats_df.groupBy("index").agg(
        expr("sum(n) AS rows"),
        expr("sum(n * mean) / sum(n) AS mean"),
        expr("min(low) AS low"),
        expr("sum(squares) AS within_classes"),
        expr(f"if(count(*) = 2, {between_classes_sql}, NULL) AS between_classes"),
    )
    return _join_feature_names(moments_df, examples.features)


def select_by_anova(examples: Examples, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Select the features with the highest one-way ANOVA F-statistic between the two classes."""
    f_score = expr(
        "try_divide(between_classes * (rows - 2), within_classes) AS f_score"
    )
    return with_selection(
        _compute_class_moments(examples).select("feature", f_score),
        col("f_score"),
        top_k,
    )


def select_by_chi_square(
    examples: Examples, percent: int = 25, shift_each: bool = False
) -> DataFrame:
    """Select the top ``percent`` of features by a chi-square test of their per-class sums.

    Values are first shifted by the global minimum, or by each feature's own minimum if
    ``shift_each`` is set. With two classes, the statistic reduces to the between-class sum of
    squares divided by the shifted mean.
    """
    min_value = col("low") if shift_each else F.min("low").over(Window.partitionBy())
    chi_square = col("between_classes") / (col("mean") - min_value + _SHIFT_EPSILON)
    scores_df = _compute_class_moments(examples).select(
        "feature", chi_square.alias("chi_square")
    )
    top_k = max(len(examples.features) * percent // 100, 1)
    return with_selection(scores_df, col("chi_square"), top_k)


def quantiles_by_class(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles per feature and label, with a relative rank error of at most 1e-4."""
    quantiles_df = (
        explode_finite_features(df)
        .groupBy("index", "label")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", [p / 100 for p in percentiles], 10_000).alias(
                "estimate"
            ),
        )
    )
    quantile_pairs = arrays_zip(lit(list(percentiles)).alias("percent"), "estimate")
    feature = name_at(features, "index").alias("feature")
    return quantiles_df.select(feature, "label", "value_count", inline(quantile_pairs))
