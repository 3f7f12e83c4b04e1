"""Select the model to deploy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, nanvl, struct

MEAN_SCORES = ("avg_accuracy", "avg_precision", "avg_recall", "avg_f1")
LEADERBOARD_DDL = (
    "model_name string, avg_accuracy double, avg_precision double, avg_recall double, "
    "avg_f1 double, training_seconds double"
)


def select_best_models(leaderboard_df: DataFrame, *keys: str) -> DataFrame:
    """Return the top-ranked model and the number of ``candidates`` for each key.

    Models are ranked by highest accuracy, precision, recall and F1, then shortest training time,
    then name. Null and NaN scores rank last. ``model_key`` is the name in the model store.
    """
    metrics = (*MEAN_SCORES, "training_seconds")
    cleaned_df = leaderboard_df.withColumns(
        {name: nanvl(name, lit(None)) for name in metrics}
    )
    sort_cols = [*(-F.col(name) for name in MEAN_SCORES), F.col("training_seconds")]
    sort_key = struct(
        *(part for col in sort_cols for part in (col.isNull(), col)), "model_name"
    )
    entry = struct("model_name", *metrics)
    grouped = cleaned_df.dropDuplicates([*keys, "model_name"]).groupBy(*keys)
    best_df = grouped.agg(
        min_by(entry, sort_key).alias("best"), count("*").alias("candidates")
    )
    return best_df.select(*keys, "best.*", "candidates").selectExpr(
        *keys,
        "model_name",
        "lower(model_name) AS model_key",
        *metrics,
        "int(candidates) AS candidates"
    )
