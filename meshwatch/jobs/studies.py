"""Offline experiments for feature and model selection."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, isnotnull, lit, xxhash64

from meshwatch import topics
from meshwatch.functions.clock import utc_date
from meshwatch.functions.json_fields import flag_field, read_fields
from meshwatch.jobs.selection import read_examples
from meshwatch.learning import layers
from meshwatch.learning.examples import (
    Examples,
    example_fields,
    from_messages,
    is_valid_example,
)
from meshwatch.learning.nets import train_net
from meshwatch.learning.training_set import TrainingSet, with_holdout_view, train
from meshwatch.learning.validation import compare_on_holdout
from meshwatch.operators import sampling, scaling
from meshwatch.operators.configs import collect_current_configs, get_winning_features
from meshwatch.records import PREDICTION_KEY
from meshwatch.selection.neural import input_weight_sums
from meshwatch.selection.ranking import sort_by_score
from meshwatch.selection.subset_search import RegressorErrors
from meshwatch.sources.tables import (
    CONFIG_MESSAGES,
    PREDICTION_MESSAGES,
    SENSOR_MESSAGES,
    create_small_df,
)

# Model study settings: sample size, neural network training epochs and number of features to select.
SAMPLE_SIZE = 5000
_STUDY_PASSES = 3
_STUDY_FEATURES = 4

_MODEL_COMPARISON_DDL = "log_date date, messages bigint, deployed_correct bigint, new_correct bigint, disagreements bigint"


def study_models(
    spark: SparkSession, table: str, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Select four features on a stratified sample, then compare the ensemble models.

    The feature ranking method depends on whether the dense network or the LSTM trains faster.
    """
    examples = read_examples(spark, table)
    stratified = replace(
        examples, rows=sampling.stratified_sample(examples.rows, "label", sample_size)
    )
    sample, split = stratified.materialized().hold_out()
    resampled_df = sampling.balance(sample.rows.where("NOT is_test"), "label")
    rekeyed_df = resampled_df.withColumn("row_id", xxhash64("row_id", "copy_no"))
    balanced = Examples(rekeyed_df, sample.features).materialized()

    selector, importances = _compute_feature_importances(balanced)
    features = sort_by_score(importances)[:_STUDY_FEATURES]
    training = balanced.keep(features)
    test = sample.where("is_test").keep(features)
    scaled_features = array(
        *scaling.fit_min_max(training.rows, training.values()).apply(training.values())
    )
    comparison = compare_on_holdout(
        replace(training, rows=training.rows.withColumn("features", scaled_features)),
        test.rows.withColumn("features", scaled_features),
    )
    return comparison.select(
        "model_name",
        lit(split.train_rows + split.test_rows).cast("bigint").alias("sample_rows"),
        "test_rows",
        lit(selector).alias("selector"),
        lit(features).alias("features"),
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "auc",
        "training_seconds",
        "prediction_seconds",
    )


def _compute_feature_importances(examples: Examples) -> tuple[str, dict[str, float]]:
    """Return the selector name and its feature importances.

    Uses random forest importances if the dense network trains faster than the LSTM, and the LSTM's
    input weights otherwise.
    """
    scaler = scaling.fit_standard(examples.rows, examples.values())
    dense_start = time.perf_counter()
    train_net(examples, replace(layers.DENSE, passes=_STUDY_PASSES), scaler)
    lstm_start = time.perf_counter()
    lstm = train_net(examples, replace(layers.LSTM, passes=_STUDY_PASSES), scaler)
    if lstm_start - dense_start < time.perf_counter() - lstm_start:
        return "dnn", train(examples, "RandomForest")[0].importances()
    return "lstm", input_weight_sums(examples, lstm)


def evaluate_configs(spark: SparkSession, table: str, config_log: str) -> DataFrame:
    """Evaluate each selector's current feature subset on the same holdout set."""
    examples, split = read_examples(spark, table).hold_out()
    index_by_name = {
        name.lower(): index for index, name in enumerate(examples.features)
    }
    configs = collect_current_configs(CONFIG_MESSAGES.read(spark, config_log)).values()
    subsets = [
        tuple(
            sorted(
                index_by_name[name]
                for name in index_by_name.keys() & map(str.lower, config.features)
            )
        )
        for config in configs
    ]
    non_empty_subsets = [subset for subset in subsets if subset]
    with TrainingSet(with_holdout_view(examples)) as training_set:
        results = RegressorErrors(training_set).errors(non_empty_subsets)
    metrics = {
        subset: (errors.mse, errors.accuracy)
        for subset, errors in zip(non_empty_subsets, results)
    }
    return create_small_df(
        spark,
        [
            (
                c.topic,
                c.config_id,
                examples.names(s),
                split.test_rows,
                *metrics.get(s, (None, None)),
            )
            for c, s in zip(configs, subsets)
        ],
        "topic string, config_id bigint, features array<string>, test_rows bigint, mse double, "
        "accuracy double",
    )


def challenge_deployed_model(
    spark: SparkSession, message_log: str, config_log: str, prediction_log: str
) -> DataFrame:
    """Backtest a newly trained random forest against the deployed model on the prediction log, by day."""
    features = get_winning_features(CONFIG_MESSAGES.read(spark, config_log))
    if not features:
        return create_small_df(spark, [], _MODEL_COMPARISON_DDL)
    training_df = SENSOR_MESSAGES.read(spark, message_log).where(
        topics.matches_pattern(topics.TRAIN_PATTERN)
    )
    (model,) = train(
        from_messages(training_df, features).materialized(), "RandomForest"
    )
    fields = example_fields(features) | {"deployed": flag_field(PREDICTION_KEY)}
    predictions_df = read_fields(
        PREDICTION_MESSAGES.read(spark, prediction_log), **fields
    )
    rescored_df = model.score(
        predictions_df.where(is_valid_example() & isnotnull("deployed"))
    )
    return rescored_df.groupBy(utc_date("appended_at").alias("log_date")).agg(
        expr("count(*) AS messages"),
        expr("count_if(deployed = label) AS deployed_correct"),
        expr("count_if(prediction = label) AS new_correct"),
        expr("count_if(prediction != deployed) AS disagreements"),
    )
