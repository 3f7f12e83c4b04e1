"""Incrementally rank features by their correlation with the label as training data streams in."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, first, posexplode, var_pop
from pyspark.sql.streaming import StreamingQuery

from meshwatch import topics
from meshwatch.functions.clock import utc_date
from meshwatch.functions.statistics import finite_or_null, name_at
from meshwatch.operators.envelopes import parse_labelled_measures
from meshwatch.records import MEASURE_KEYS
from meshwatch.selection.ranking import rank_correlations
from meshwatch.streaming import micro_batches
from meshwatch.streaming.keyed_table import KeyedTable

RANKINGS_DDL = "as_of_date date, feature string, pairs bigint, r double, ranking int"


def rank_features(
    spark: SparkSession,
    message_log: str,
    output: str,
    pattern: str = topics.TRAIN_PATTERN,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert daily rankings into ``output/rankings``, each covering all messages through that day.

    State is limited to a few statistical moments per day and feature, regardless of message volume.
    """
    exploded_df = parse_labelled_measures(
        micro_batches.subscribe(spark, message_log, pattern, in_order=False)
    ).select(
        utc_date("appended_at").alias("as_of_date"),
        "label",
        posexplode("features").alias("index", "value"),
    )
    daily_stats_df = (
        exploded_df.withColumn("value", finite_or_null(col("value")))
        .groupBy("as_of_date", "index")
        .agg(
            count("value").alias("n"),
            F.expr("count_if(label = 1 AND value IS NOT NULL) AS threats"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            covar_pop("value", "label").alias("covariance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    table = rankings_table(spark, output)

    def upsert_rankings(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_cumulative_rankings(batch_df), batch_id)

    return micro_batches.start_stateful(
        daily_stats_df, output, upsert_rankings, every, "complete"
    )


def rankings_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``rank_features``."""
    return KeyedTable(
        spark, f"{output}/rankings", RANKINGS_DDL, ["as_of_date", "feature"]
    )


def _cumulative_rankings(daily_stats_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("index").orderBy("as_of_date")

    def running_sum(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(window)

    # Center on the first day's mean to avoid losing precision when values have a large offset.
    centered_df = daily_stats_df.withColumn(
        "shift", col("mean") - first("mean", True).over(window)
    )
    sums_df = centered_df.select(
        "as_of_date",
        name_at(MEASURE_KEYS, "index").alias("feature"),
        running_sum("n").alias("pairs"),
        running_sum("n * shift").alias("x"),
        running_sum("double(threats)").alias("y"),
        running_sum("n * (variance + shift * shift)").alias("xx"),
        running_sum("n * covariance + shift * threats").alias("xy"),
        (F.min("low").over(window) < F.max("high").over(window)).alias("varies"),
    )
    pearson_sql = (
        "try_divide(pairs * xy - x * y, sqrt((pairs * xx - x * x) * y * (pairs - y)))"
    )
    correlations_df = sums_df.selectExpr(
        "as_of_date", "feature", "pairs", f"if(varies, {pearson_sql}, NULL) AS r"
    )
    return rank_correlations(correlations_df, "as_of_date")
