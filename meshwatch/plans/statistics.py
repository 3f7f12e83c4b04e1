"""Feature selection queries based on statistics and linear models."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from meshwatch import topics
from meshwatch.learning.examples import Examples, from_table
from meshwatch.operators.envelopes import parse_labelled_measures
from meshwatch.operators.moments import Moments, moments_by
from meshwatch.records import LABEL, MEASURE_KEYS, MEASURES
from meshwatch.selection import linear, univariate
from meshwatch.selection.ranking import top_k_correlations
from meshwatch.sources.tables import NODE_READINGS, SENSOR_MESSAGES, create_small_df
from meshwatch.streaming import feature_ranking
from meshwatch.workspace import new_run_dir

_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def load_complete_readings(spark: SparkSession, data_dir: str) -> Examples:
    """Load the readings whose measures are all finite and whose label is 0 or 1."""
    return from_table(NODE_READINGS.load(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete Pearson correlations to identify redundant measures."""
    moments_by_group = moments_by(
        NODE_READINGS.load(spark, data_dir), lit(0), array(*MEASURES)
    )
    moments = moments_by_group.get(0, Moments.empty(len(MEASURES)))
    pair_counts = moments.count.tolist()
    correlations = moments.correlations().tolist()
    rows = [
        (MEASURES[i], MEASURES[j], int(pair_counts[i][j]), None if math.isnan(r) else r)
        for i, matrix_row in enumerate(correlations)
        for j, r in enumerate(matrix_row)
    ]
    return create_small_df(
        spark, rows, "feature_a string, feature_b string, pairs bigint, r double"
    )


def label_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by absolute correlation with the label and select the top five."""
    return univariate.select_by_correlation(
        _load_labelled_readings(spark, data_dir), MEASURES
    )


def measure_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's quantiles separately for benign and malicious readings."""
    quantiles = univariate.quantiles_by_class(
        _load_labelled_readings(spark, data_dir), MEASURES, _PERCENTS
    )
    return quantiles.selectExpr(
        "feature", f"label AS {LABEL}", "percent", "value_count", "estimate"
    )


def anova_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by ANOVA F-score and select the top five."""
    return univariate.select_by_anova(load_complete_readings(spark, data_dir))


def chi_square_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by the chi-square statistic of their class sums and select the top 25%."""
    return univariate.select_by_chi_square(load_complete_readings(spark, data_dir))


def chi_square_by_own_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by chi-square with each measure's minimum shifted to 0, so offsets do not lower scores."""
    return univariate.select_by_chi_square(
        load_complete_readings(spark, data_dir), shift_each=True
    )


def top_features_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five measures most correlated with the label in each client's training feed."""
    messages = SENSOR_MESSAGES.load(spark, data_dir).where(
        topics.matches_pattern(topics.TRAIN_PATTERN)
    )
    df = parse_labelled_measures(messages).withColumn(
        "client_id", topics.extract_client_id(topics.TRAIN_PREFIX)
    )
    correlations = univariate.compute_label_correlations(df, MEASURE_KEYS, "client_id")
    top_features = top_k_correlations(correlations, "client_id")
    return top_features.select("client_id", "ranking", "feature", "pairs", "r")


def stream_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training stream's cumulative correlation ranking as of the end of each day."""
    output_dir = new_run_dir(spark, "rankings")
    feature_ranking.rank_features(
        spark, SENSOR_MESSAGES.path(data_dir), output_dir
    ).awaitTermination()
    return feature_ranking.rankings_table(spark, output_dir).read()


def elastic_net_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net on 80% of the readings and select measures by coefficient magnitude."""
    examples, split = load_complete_readings(spark, data_dir).hold_out()
    weights = linear.elastic_net(examples.where("NOT is_test"))
    return create_small_df(
        spark,
        [
            (name, split.train_rows, w, abs(w) > linear.MIN_COEFFICIENT)
            for name, w in weights.items()
        ],
        "feature string, train_rows bigint, coefficient double, selected boolean",
    )


def recursive_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by recursive feature elimination, dropping the smallest coefficient first."""
    eliminated, selected = linear.LinearSelector(
        load_complete_readings(spark, data_dir)
    ).recursive()
    rows = [(feature, 1, True, weight) for feature, weight in selected]
    rows += [
        (feature, rank, False, weight)
        for rank, (feature, weight) in enumerate(eliminated[::-1], 2)
    ]
    return create_small_df(
        spark, rows, "feature string, ranking int, selected boolean, coefficient double"
    )


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five measures by greedy forward selection on cross-validated R squared."""
    steps = linear.LinearSelector(load_complete_readings(spark, data_dir)).forward()
    rows = [(step_no, *step) for step_no, step in enumerate(steps, 1)]
    return create_small_df(spark, rows, "step int, feature string, cv_r2 double")


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination on cross-validated R squared and return the elimination order."""
    eliminated, selected = linear.LinearSelector(
        load_complete_readings(spark, data_dir)
    ).backward()
    rows = [
        (feature, step_no, False, score)
        for step_no, (feature, score) in enumerate(eliminated, 1)
    ]
    rows += [(feature, None, True, score) for feature, score in selected]
    return create_small_df(
        spark, rows, "feature string, drop_step int, selected boolean, cv_r2 double"
    )


def _load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = NODE_READINGS.load(spark, data_dir).where(col(LABEL).isin(0, 1))
    return readings.select(
        array(*MEASURES).alias("features"), col(LABEL).alias("label")
    )
