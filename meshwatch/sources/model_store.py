"""File-based storage for trained models and their metrics.

::

    models/model_key=<name in lower case>/   Parquet: trees, chunked across rows, and their feature list
    fold_metrics/model_name=<name>/          CSV: metrics per cross-validation fold
    leaderboard/                             CSV: mean metrics and training time per model

Per-topic models are stored in ``models/topic=<topic>/model_key=<name>/``, and their metrics in
``metrics/topic=<topic>/``. The best model from each retraining is retained in
``serving/topic=<topic>/epoch=<number>/``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from meshwatch.functions.scores import weighted_scores
from meshwatch.learning.ensemble import MODEL_DDL, Ensemble, create_model_df
from meshwatch.operators import partials
from meshwatch.operators.leaderboard import LEADERBOARD_DDL, select_best_models
from meshwatch.sources import files
from meshwatch.sources.csv_files import read_csv, write_report
from meshwatch.sources.tables import large_row_writer

BEST = "best"


@dataclass(frozen=True)
class ModelStore:
    """A store for models, fold metrics and the leaderboard, rooted at ``folder``."""

    spark: SparkSession
    folder: str

    def save(self, *models: Ensemble) -> None:
        """Save each model under its name, overwriting any existing model with that name."""
        self._save({model.model_name: model for model in models})

    def save_by_topic(self, models_df: DataFrame, confusion_df: DataFrame) -> None:
        """Save per-topic models and the metrics computed from their confusion counts."""
        self._replace(
            models_df.withColumn("model_key", lower("model_name")), "topic", "model_key"
        )
        metrics_df = confusion_df.select(
            "topic", "model_name", *weighted_scores(), "training_seconds"
        )
        write_report(metrics_df, f"{self.folder}/metrics", "topic")

    def save_for_serving(self, best_models_df: DataFrame) -> None:
        """Save the best models for serving, partitioned by topic and epoch."""
        self._replace(best_models_df, "topic", "epoch", table="serving")

    def serving_models(self) -> DataFrame:
        """Read all model rows written by ``save_for_serving``."""
        files.make_folder(self.spark, f"{self.folder}/serving")
        reader = self.spark.read.schema(
            f"{MODEL_DDL}, train_rows bigint, topic string, epoch int"
        )
        return reader.parquet(f"{self.folder}/serving")

    def load(self, name: str, topic: str | None = None) -> Ensemble:
        """Load the model saved as ``name``. Pass ``topic`` if the store is partitioned by topic."""
        models_dir = (
            f"{self.folder}/models"
            if topic is None
            else f"{self.folder}/models/topic={topic}"
        )
        if not files.exists(
            self.spark, path := f"{models_dir}/model_key={name.lower()}"
        ):
            raise LookupError(f"no model {name!r} in {models_dir}")
        return Ensemble.from_rows(
            partials.collect_as_arrow(self.spark.read.schema(MODEL_DDL).parquet(path))
        )

    def write_scores(
        self, fold_metrics_df: DataFrame, leaderboard_df: DataFrame
    ) -> None:
        """Write the reports. The leaderboard is written last and marks the training run as complete."""
        write_report(fold_metrics_df, f"{self.folder}/fold_metrics", "model_name")
        write_report(leaderboard_df, f"{self.folder}/leaderboard")

    def is_trained(self) -> bool:
        """Return whether a training run has saved all its models and its leaderboard."""
        return any(files.children(self.spark, f"{self.folder}/leaderboard"))

    def leaderboard(self) -> DataFrame:
        """Read the saved leaderboard."""
        return read_csv(self.spark, f"{self.folder}/leaderboard", LEADERBOARD_DDL)

    def publish_best(self) -> None:
        """Save a copy of the leaderboard's top model under the name ``BEST``."""
        best_row = select_best_models(self.leaderboard()).first()
        self._save({BEST: self.load(best_row.model_name)})

    def _save(self, models: Mapping[str, Ensemble]) -> None:
        rows = (
            row | {"model_key": [name.lower()]}
            for name, m in models.items()
            for row in m.to_rows()
        )
        self._replace(
            create_model_df(self.spark, rows, f"{MODEL_DDL}, model_key string"),
            "model_key",
        )

    def _replace(
        self, models_df: DataFrame, *partition_by: str, table: str = "models"
    ) -> None:
        """Write model rows with dynamic partition overwrite, leaving other partitions unchanged."""
        writer = large_row_writer(models_df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").partitionBy(*partition_by).parquet(
            f"{self.folder}/{table}"
        )
