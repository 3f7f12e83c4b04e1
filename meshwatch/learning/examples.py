"""Labelled examples used as input to all learners and feature selectors."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, isnotnull, lit
from pyspark.sql.types import NumericType

from meshwatch.functions.json_fields import (
    Field,
    flag_field,
    number_array_field,
    number_array_field_by,
    read_fields,
)
from meshwatch.functions.json_values import has_no_nulls
from meshwatch.functions.statistics import quoted
from meshwatch.operators import sampling
from meshwatch.records import LABEL, LABEL_KEY, MEASURES
from meshwatch.workspace import materialize

# Identifier columns, which must not be used as features.
_ID_COLUMNS = ("row_id", "node_id", "sensor_id", "sensorid")

_TERMS_PER_SUM = 32

BINARY_CLASSES = (0, 1)


@dataclass(frozen=True)
class Examples:
    """A dataset whose ``rows`` have a unique ``row_id``, a ``label`` and a ``features`` array with no missing values.

    A label is an index into ``classes``, or any number if ``classes`` is empty.
    """

    rows: DataFrame
    features: tuple[str, ...]
    classes: tuple[int, ...] = BINARY_CLASSES

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    def values(self) -> list[Column]:
        """Return one column expression per feature."""
        return [F.expr(f"features[{index}]") for index in range(len(self.features))]

    def names(self, feature_indices: Sequence[int]) -> list[str]:
        """Return the sorted names of the features at the given indices."""
        return sorted(self.features[index] for index in feature_indices)

    def where(self, condition: Column | str) -> "Examples":
        """Filter the examples by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def keep(self, features: Sequence[str]) -> "Examples":
        """Select the named features in the given order."""
        feature_columns = dict(zip(self.features, self.values()))
        selected_features = array(*(feature_columns[name] for name in features))
        return replace(
            self,
            rows=self.rows.withColumn("features", selected_features),
            features=tuple(features),
        )

    def classified(self) -> "Examples":
        """Encode numeric labels as categorical class indices. Raise ValueError for non-integer labels."""
        if not self.rows.where("label != rint(label)").isEmpty():
            raise ValueError("the labels of classes must be whole numbers")
        labels = sorted(
            row.label for row in self.rows.select("label").distinct().collect()
        )
        class_index = (
            array_position(lit(labels).cast("array<double>"), col("label")).cast("int")
            - 1
        )
        return Examples(
            self.rows.withColumn("label", class_index),
            self.features,
            tuple(map(int, labels)),
        )

    def materialized(self) -> "Examples":
        """Materialize the examples to avoid recomputation in jobs that read them repeatedly."""
        return replace(self, rows=materialize(self.rows))

    def hold_out(
        self, test_fraction: Fraction = sampling.ONE_FIFTH
    ) -> tuple["Examples", sampling.Holdout]:
        """Return the examples with ``is_test`` marking a random holdout, and the train/test split sizes."""
        split = sampling.holdout(self.rows, test_fraction)
        return replace(self, rows=self.rows.withColumn("is_test", split.is_test)), split


def from_table(
    df: DataFrame,
    features: Sequence[str] = MEASURES,
    target: str = LABEL,
    binary: bool = True,
) -> Examples:
    """Build examples from rows with finite features and target. If ``binary``, keep only targets of 0 or 1."""
    feature_exprs = [f"CAST({quoted(name)} AS DOUBLE)" for name in features]
    label_expr = quoted(target)
    # 0 * x equals 0 only if x is finite. Checking one sum is much cheaper than a predicate per column.
    zero_terms = [f"0 * {expr}" for expr in (*feature_exprs, label_expr)]
    predicates = [
        f"{' + '.join(batch)} = 0"
        for batch in itertools.batched(zero_terms, _TERMS_PER_SUM)
    ]
    if binary:
        predicates.append(f"{label_expr} IN (0, 1)")
    valid_df = df.where(" AND ".join(predicates)).selectExpr(
        "row_id",
        f"array({', '.join(feature_exprs)}) AS features",
        f"try_cast({label_expr} AS {'INT' if binary else 'DOUBLE'}) AS label",
    )
    return Examples(valid_df, tuple(features), BINARY_CLASSES if binary else ())


def numeric_features(df: DataFrame, target: str) -> list[str]:
    """Return the numeric column names, excluding ``target`` and identifier columns."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if target not in numeric_columns:
        raise ValueError(
            f"the target must be one of the numeric columns {numeric_columns}, not {target!r}"
        )
    features = [
        name
        for name in numeric_columns
        if name != target and name.lower() not in _ID_COLUMNS
    ]
    if not features:
        raise ValueError(f"the table has no numeric column to predict {target!r} from")
    return features


def example_fields(
    features: Sequence[str] | Mapping[str, Sequence[str]],
) -> dict[str, Field]:
    """Define the ``features`` and ``label`` fields to parse from a payload. Features may be given per topic."""
    features_field = (
        number_array_field_by("topic", features)
        if isinstance(features, Mapping)
        else number_array_field(features)
    )
    return {"features": features_field, "label": flag_field(LABEL_KEY)}


def from_messages(messages_df: DataFrame, features: Sequence[str]) -> Examples:
    """Build examples from messages with a numeric value for every feature and a label of 0 or 1."""
    return Examples(
        select_valid_examples(read_fields(messages_df, **example_fields(features))),
        tuple(features),
    )


def select_valid_examples(parsed_df: DataFrame, *key_columns: str) -> DataFrame:
    """Filter parsed messages to valid examples and select ``key_columns`` plus the ``Examples`` columns."""
    return parsed_df.where(is_valid_example()).select(
        *key_columns, col("message_id").alias("row_id"), "features", "label"
    )


def is_valid_example() -> Column:
    """Return a predicate that checks for no nulls in ``features`` or ``label``."""
    return has_no_nulls("features") & isnotnull("label")
