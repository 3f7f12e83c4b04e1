"""Training data that is prepared once and reused across tree models."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from meshwatch.learning.binning import Binning, downsample_block
from meshwatch.learning.blocks import HELD_OUT, Block
from meshwatch.learning.ensemble import Ensemble
from meshwatch.learning.examples import BINARY_CLASSES, Examples
from meshwatch.learning.fits import BlockTrainer, Fit, FitResult
from meshwatch.learning.recipes import Recipe, get_recipes
from meshwatch.learning.resident import InMemoryTrainer
from meshwatch.learning.row_parallel import RowParallelTrainer
from meshwatch.operators import partials
from meshwatch.session import (
    RESIDENT_ROWS,
    TASK_ROWS,
    get_barrier_slots,
    choose_partition_count,
    get_size_limit,
)
from meshwatch.sources import files
from meshwatch.workspace import cached, get_checkpoint_dir

_MIN_PARTITION_ROWS = 1 << 16
_MAX_PARTITION_ROWS = 1 << 22
_TYPICAL_FEATURE_COUNT = 32


def task_row_limit(spark: SparkSession, width: int, bound: str = TASK_ROWS) -> int:
    """Return the maximum rows per task for ``width`` features under the session limit ``bound``."""
    return (
        get_size_limit(spark, bound)
        * _TYPICAL_FEATURE_COUNT
        // max(width, _TYPICAL_FEATURE_COUNT)
    )


def with_holdout_view(examples: Examples) -> Examples:
    """Add a single view that holds out the ``is_test`` rows and trains on the rest."""
    copies = array(when(col("is_test"), HELD_OUT).otherwise(1))
    return replace(examples, rows=examples.rows.withColumn("copies", copies))


class Learner:
    """Trains named recipes on binned examples. All trainers produce identical trees."""

    def __init__(
        self,
        features: Sequence[str],
        classes: Sequence[int],
        recipes: Mapping[str, Recipe],
        binning: Binning,
        trainer,
    ):
        self.features, self.trainer = features, trainer
        self._classes = classes
        self._recipes = recipes
        self._binning = binning

    @classmethod
    def in_task(
        cls,
        rows: pa.Table,
        features: Sequence[str],
        recipes: Mapping[str, Recipe],
        classes: Sequence[int] = BINARY_CLASSES,
    ) -> "Learner":
        """Create a learner that trains on a small group's examples within the current task."""
        block = Block.of(rows)
        binning = Binning(block, len(classes))
        return cls(
            features,
            classes,
            recipes,
            binning,
            BlockTrainer(binning.encode(block), binning),
        )

    def fit(
        self, model_name: str, columns: Sequence[int] | None = None, view: int = 0
    ) -> Fit:
        """Build the ``Fit`` for a named recipe, using all features unless ``columns`` is given."""
        columns = range(len(self.features)) if columns is None else columns
        recipe = replace(self._recipes[model_name], classes=max(len(self._classes), 2))
        return Fit(model_name, recipe, tuple(columns), view)

    def model(self, fit: Fit, fit_result: FitResult) -> Ensemble:
        """Build a model from a fit's trees, converting thresholds from bins back to feature values."""
        features = [self.features[column] for column in fit.columns]
        trees = fit_result.result.unbinned(fit.edges(self._binning))
        return Ensemble(
            fit.model_name,
            features,
            list(self._classes),
            fit.recipe.link,
            fit_result.seconds,
            trees,
        )

    def models(self, fits: Sequence[Fit]) -> list[Ensemble]:
        """Train the models."""
        return list(map(self.model, fits, self.trainer.train(fits)))

    def errors(self, fits: Sequence[Fit]) -> list[FitResult]:
        """Train for evaluation only, returning each fit's holdout errors and training time in seconds."""
        return self.trainer.train([fit.as_test() for fit in fits]) if fits else []


class TrainingSet(Learner, ExitStack):
    """A learner that distributes rows across tasks, even for small inputs. Use as a context manager.

    The optional ``copies`` column is an array with one entry for each of the ``views`` views (see
    ``Block``). Rows are held in memory in a barrier stage. If the cluster cannot run a barrier stage
    that holds them all, each pass runs as a job over cached blocks instead.
    """

    def __init__(self, examples: Examples, views: int = 1):
        ExitStack.__init__(self)
        spark = examples.spark
        width = len(examples.features)
        training_columns = {"row_id", "features", "label", "copies"}
        df = examples.rows.select(
            *(name for name in examples.rows.columns if name in training_columns)
        )
        row_count, binning = _count_and_bin(
            self.enter_context(cached(df)),
            Block.empty(views, width),
            len(examples.classes),
        )
        row_capacity = get_barrier_slots(spark) * task_row_limit(
            spark, width, RESIDENT_ROWS
        )
        if row_count < row_capacity and files.is_arrow_accessible(
            spark, get_checkpoint_dir(spark)
        ):
            trainer = self.enter_context(InMemoryTrainer(df, row_count, binning))
        else:
            num_partitions = choose_partition_count(
                spark, row_count, _MIN_PARTITION_ROWS, _MAX_PARTITION_ROWS
            )
            sharded_df = df.repartition(num_partitions, "row_id")
            blocks_df = partials.map_partitions(
                sharded_df, lambda batches: binning.encode_all(map(Block.of, batches))
            )
            trainer = RowParallelTrainer(
                self.enter_context(cached(blocks_df)),
                row_count,
                num_partitions,
                binning,
            )
        if not row_count:
            trainer = BlockTrainer(binning.encode(Block.empty(views, width)), binning)
        Learner.__init__(
            self,
            examples.features,
            examples.classes,
            get_recipes(spark),
            binning,
            trainer,
        )


def train(examples: Examples, *model_names: str) -> list[Ensemble]:
    """Train the named recipes on all features of the examples."""
    with TrainingSet(examples) as training_set:
        return training_set.models([training_set.fit(name) for name in model_names])


def _count_and_bin(
    rows: DataFrame, empty_block: Block, classes: int
) -> tuple[int, Binning]:
    def merge_samples(
        left: tuple[int, Block], right: tuple[int, Block]
    ) -> tuple[int, Block]:
        return left[0] + right[0], downsample_block(
            Block.concatenate([left[1], right[1]]), classes
        )

    def sample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Block]]:
        return partials.fold(
            ((batch.num_rows, Block.of(batch)) for batch in batches), merge_samples
        )

    samples_df = partials.map_partitions(rows, sample_partition)
    row_count, sample = partials.merge(
        samples_df, rows.rdd.getNumPartitions(), merge_samples
    ) or (0, empty_block)
    return row_count, Binning(sample, classes)
