"""Queries that prepare training data: tables, shards, splits, sampling and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from meshwatch import topics
from meshwatch.functions.json_fields import flag_field, read_fields
from meshwatch.jobs import datasets
from meshwatch.jobs.studies import SAMPLE_SIZE
from meshwatch.learning.examples import from_table
from meshwatch.operators import envelopes, sampling, scaling
from meshwatch.records import LABEL, LABEL_KEY, MEASURES
from meshwatch.sources.tables import NODE_READINGS, SENSOR_MESSAGES
from meshwatch.workspace import materialize, new_run_dir


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to CSV without timestamp, IP address and node ID, and read them back."""
    output_dir = new_run_dir(spark, "processed")
    return datasets.build_training_table(
        spark, NODE_READINGS.path(data_dir), output_dir
    )


def shard_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the readings to sensor records with a pinged IP, in five equal contiguous shards."""
    return datasets.shard_dataset(
        spark, NODE_READINGS.path(data_dir), new_run_dir(spark, "shards")
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each reading's membership in random holdout sets of exactly 20% and 30%."""
    readings = NODE_READINGS.load(spark, data_dir)
    holdout_20, holdout_30 = sampling.make_holdouts(
        readings, [sampling.ONE_FIFTH, sampling.THREE_TENTHS]
    )
    test_flags = holdout_20.is_test.alias("in_test_20"), holdout_30.is_test.alias(
        "in_test_30"
    )
    return readings.select("row_id", LABEL, *test_flags)


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each reading to one of five equal-sized folds."""
    readings = NODE_READINGS.load(spark, data_dir)
    return readings.select(
        "row_id", LABEL, sampling.assign_random_folds(readings).alias("fold")
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 5,000 labelled readings, preserving the class distribution."""
    return sampling.stratified_sample(
        _load_labelled_readings(spark, data_dir), LABEL, SAMPLE_SIZE
    )


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class and undersample the majority class of the labelled readings."""
    balanced = sampling.balance(_load_labelled_readings(spark, data_dir), LABEL)
    return balanced.select("row_id", "copy_no", *MEASURES, LABEL)


def balance_classes_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the labelled training messages within each client, preserving its share of rows."""
    messages = SENSOR_MESSAGES.load(spark, data_dir).where(
        topics.matches_pattern(topics.TRAIN_PATTERN)
    )
    labelled = read_fields(messages, label=flag_field(LABEL_KEY)).where(
        isnotnull("label")
    )
    client_id = topics.extract_client_id(topics.TRAIN_PREFIX).alias("client_id")
    df = materialize(
        labelled.select(col("message_id").alias("row_id"), client_id, "label")
    )
    balanced = sampling.balance(df, "label", ["client_id"])
    return balanced.selectExpr("row_id AS message_id", "copy_no", "client_id", "label")


def balanced_training_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five cross-validation splits, balancing only the training rows to avoid data leakage."""
    df = materialize(
        from_table(NODE_READINGS.load(spark, data_dir)).rows.select("row_id", "label")
    )
    folds = sampling.build_balanced_folds(df, "label", range(1, sampling.FOLDS + 1))
    return folds.withColumnRenamed("label", LABEL)


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each measure to mean 0 and population standard deviation 1."""
    readings = NODE_READINGS.load(spark, data_dir)
    measure_cols = list(map(col, MEASURES))
    scaled_cols = scaling.fit_standard(readings, measure_cols).apply(measure_cols)
    return readings.select("row_id", *scaled_cols, LABEL).toDF(
        "row_id", *MEASURES, LABEL
    )


def minmax_scale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the measures of both feeds, fitting the scaler on the training feed only."""
    messages = SENSOR_MESSAGES.load(spark, data_dir).where(
        topics.matches_pattern(topics.CLIENT_PATTERN)
    )
    parsed = read_fields(messages, **envelopes.measure_fields())
    df = materialize(
        parsed.select("message_id", envelopes.data_type().alias("data_type"), *MEASURES)
    )
    measure_cols = list(map(col, MEASURES))
    scaled_cols = scaling.fit_min_max(
        df.where("data_type = 'train'"), measure_cols
    ).apply(measure_cols)
    return df.select("message_id", "data_type", *scaled_cols).toDF(*df.columns)


def _load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = NODE_READINGS.load(spark, data_dir)
    return readings.where(col(LABEL).isin(0, 1)).select("row_id", *MEASURES, LABEL)
