"""Trained tree ensembles: scoring, feature importance and serialization to table rows."""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, rint

from meshwatch.learning.blocks import take_unchecked, chunk_slices
from meshwatch.operators import partials
from meshwatch.operators.partials import to_list_array, to_matrix
from meshwatch.session import MIN_LEAF_SHARE, ship_package
from meshwatch.sources.tables import arrow_schema

LEAF = -1
MODEL_DDL = (
    "model_name string, features array<string>, classes array<bigint>, link string, training_seconds double, "
    "first_tree int, roots array<int>, left array<int>, feature array<int>, threshold array<double>, "
    "value array<double>"
)

_MAX_BROADCAST_BYTES = 1 << 30
_NODES_PER_ROW = 1 << 17
_TRAVERSAL_BATCH_SIZE = 1 << 15
# Maximum tree size and minimum row count for evaluating every split on all rows instead of traversing.
_SMALL_TREE_NODES, _MANY_ROWS = 1 << 7, 1 << 12
_SCAN_BYTES = 1 << 16
_LEVELS_PER_COMPACTION = 3
_COMPACTION_THRESHOLD = 0.8
_CLASS_LINKS = ("vote", "strongest")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Trees:
    """Binary trees stored as parallel node arrays.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, otherwise to ``left + 1``.
    ``value`` holds the output for a leaf and the impurity decrease for a split.
    """

    roots: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, trees: int, num_nodes: int) -> "Trees":
        """Allocate ``num_nodes`` zero-valued leaves, with the first ``trees`` as roots."""
        left = np.full(num_nodes, LEAF, np.int32)
        feature = np.zeros(num_nodes, np.int32)
        return cls(
            np.arange(trees, dtype=np.int32), left, feature, *np.zeros((2, num_nodes))
        )

    @classmethod
    def concatenate(cls, chunks: Sequence["Trees"]) -> "Trees":
        """Concatenate chunks of trees, offsetting their node indices."""
        offsets = itertools.accumulate((len(chunk.left) for chunk in chunks), initial=0)
        reindexed = (
            vars(chunk._renumbered(offset)).values()
            for chunk, offset in zip(chunks, offsets)
        )
        return cls(*map(np.concatenate, zip(*reindexed)))

    def pieces(self, nodes_per_chunk: int) -> Iterator["Trees"]:
        """Yield whole trees in chunks of about ``nodes_per_chunk`` nodes. The inverse of ``concatenate``."""
        # Trees grown together have interleaved nodes and must stay in the same chunk.
        last_child = (
            np.maximum.accumulate(np.maximum.reduceat(self.left, self.roots)) + 1
        )
        boundaries = np.flatnonzero(np.append(True, last_child[:-1] < self.roots[1:]))
        chunk_starts = boundaries[
            np.unique(self.roots[boundaries] // nodes_per_chunk, return_index=True)[1]
        ].tolist()
        node_offsets = [*self.roots.tolist(), len(self.left)]
        for start, end in itertools.pairwise([*chunk_starts, len(self.roots)]):
            node_slice = slice(node_offsets[start], node_offsets[end])
            columns = (
                self.left[node_slice],
                self.feature[node_slice],
                self.threshold[node_slice],
                self.value[node_slice],
            )
            yield Trees(self.roots[start:end], *columns)._renumbered(-node_slice.start)

    def _renumbered(self, offset: int) -> "Trees":
        left = np.where(self.left == LEAF, LEAF, self.left + offset)
        return replace(self, roots=self.roots + offset, left=left)

    def unbinned(self, bin_edges: np.ndarray) -> "Trees":
        """Convert split thresholds from bin indices to raw feature values."""
        return replace(
            self, threshold=bin_edges[self.feature, self.threshold.astype(np.uint8)]
        )

    def outputs(self, values: np.ndarray, link: str, classes: int = 2) -> np.ndarray:
        """Return the ``mean``, ``sum`` or ``logistic`` of the sum of each row's tree outputs.

        The other links return a class index: ``vote`` picks the most common prediction, and ``strongest``
        picks the class with the highest sum, where each class has an equal-sized group of trees.
        """
        accumulator = ScoreAccumulator(values, link, classes, len(self.roots))
        accumulator.add(self)
        return accumulator.outputs()

    def leaves_reached(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf index, one tree at a time. Reads only nodes on the decision paths."""
        flat_values = values.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        for roots in itertools.batched(
            self.roots.tolist(), _TRAVERSAL_BATCH_SIZE // (len(values) + 1) + 1
        ):
            leaf_ids = np.repeat(roots, len(values))
            offsets = np.tile(row_offsets, len(roots))
            active, nodes = np.arange(len(leaf_ids)), leaf_ids
            while len(active):
                # Child indices exceed their parent's and LEAF is negative, so the maximum keeps a row at its
                # leaf. Finished rows therefore only need to be filtered out periodically.
                for _ in range(_LEVELS_PER_COMPACTION):
                    feature_values = take_unchecked(
                        flat_values, offsets + take_unchecked(self.feature, nodes)
                    )
                    left = take_unchecked(self.left, nodes)
                    nodes = np.maximum(
                        left + (feature_values > take_unchecked(self.threshold, nodes)),
                        nodes,
                    )
                is_active = take_unchecked(self.left, nodes) != LEAF
                if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * len(active):
                    leaf_ids[active] = nodes
                    remaining = np.flatnonzero(is_active)
                    active = take_unchecked(active, remaining)
                    nodes = take_unchecked(nodes, remaining)
                    offsets = take_unchecked(offsets, remaining)
            yield from leaf_ids.reshape(len(roots), len(values))

    def are_small(self) -> bool:
        """Return whether all trees are small enough for ``leaf_outputs``."""
        return (
            np.diff(self.roots, append=len(self.left)).max(initial=0)
            <= _SMALL_TREE_NODES
        )

    def leaf_outputs(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf value, one small tree at a time. Evaluates every split on a whole column."""
        thresholds = self.threshold
        if columns.dtype == np.uint8:
            # Integer thresholds avoid casting the binned columns for comparison.
            thresholds = np.floor(thresholds.clip(-1, 255)).astype(int).tolist()

        def assign_leaves(node: int, leaf_values: list[float]) -> np.ndarray:
            if (left := self.left[node]) == LEAF:
                leaf_values.append(self.value[node])
                return np.uint8(len(leaf_values) - 1)
            left_ids = assign_leaves(left, leaf_values)
            right_ids = assign_leaves(left + 1, leaf_values)
            selected_ids = (columns[self.feature[node]] > thresholds[node]).view(
                np.uint8
            )
            selected_ids *= right_ids - left_ids
            selected_ids += left_ids
            return selected_ids

        for root in self.roots.tolist():
            leaf_ids = np.broadcast_to(
                assign_leaves(root, leaf_values := []), columns.shape[1]
            )
            yield take_unchecked(np.array(leaf_values), leaf_ids)


class ScoreAccumulator:
    """Accumulates per-row scores for a model with ``trees`` trees. Chunks of trees must be added in order."""

    def __init__(self, values: np.ndarray, link: str, classes: int, trees: int):
        self._values = np.ascontiguousarray(values)
        self._link = link
        self._trees = trees
        self._added = 0
        self._sums = np.zeros((classes if link in _CLASS_LINKS else 1, len(values)))

    def add(self, chunk: Trees) -> None:
        """Add the outputs of the next chunk of trees to the scores."""
        for row_slice, outputs_by_tree in self._outputs_by_run(chunk):
            sums = self._sums[:, row_slice]
            for tree_no, outputs in enumerate(outputs_by_tree, self._added):
                if self._link == "vote":
                    sums[outputs.astype(np.intp), np.arange(len(outputs))] += 1
                else:
                    sums[tree_no * len(sums) // self._trees] += outputs
        self._added += len(chunk.roots)

    def _outputs_by_run(
        self, chunk: Trees
    ) -> Iterator[tuple[slice, Iterator[np.ndarray]]]:
        values = self._values
        if len(values) >= _MANY_ROWS and chunk.are_small():
            for row_slice in chunk_slices(len(values), _SCAN_BYTES // values.itemsize):
                yield row_slice, chunk.leaf_outputs(
                    np.ascontiguousarray(values[row_slice].T)
                )
        else:
            for row_slice in chunk_slices(len(values)):
                yield row_slice, map(
                    chunk.value.take, chunk.leaves_reached(values[row_slice])
                )

    def outputs(self) -> np.ndarray:
        """Return predictions as described in ``Trees.outputs``. Call after adding all trees."""
        if self._link in _CLASS_LINKS:
            return self._sums.argmax(axis=0)
        if self._link == "mean":
            return self._sums[0] / self._trees
        return sigmoid(self._sums[0]) if self._link == "logistic" else self._sums[0]


@dataclass(frozen=True)
class Ensemble:
    """A trained model with its ordered input features and class labels."""

    model_name: str
    features: list[str]
    classes: list[int]
    link: str
    training_seconds: float
    trees: Trees

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability (binary), class index (multiclass) or regression value."""
        return self.trees.outputs(values, self.link, len(self.classes))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the predicted label as ``prediction`` and, for binary models, the second class's ``probability``.

        Both are null if ``features`` contains a missing value.
        """
        size_bytes = sum(array.nbytes for array in vars(self.trees).values())
        if size_bytes > _MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{self.model_name} has {size_bytes:,} bytes; train it with a greater {MIN_LEAF_SHARE}"
            )
        ship_package(rows.sparkSession)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            values = to_matrix(features)
            return pa.array(
                broadcast_model.value.predict(values).astype(float),
                mask=np.isnan(values).any(axis=1),
            )

        scored_df = rows.withColumn("probability", predict_udf("features"))
        if self.classes in ([], [0, 1]):
            return with_prediction(scored_df)
        predictions_df = scored_df.withColumn(
            "prediction", lit(self.classes)[rint("probability").cast("int")]
        )
        return (
            predictions_df.drop("probability")
            if len(self.classes) > 2
            else predictions_df
        )

    def split_counts(self) -> dict[str, int]:
        """Count the splits on each feature."""
        split_features = self.trees.feature[self.trees.left != LEAF]
        return dict(
            zip(
                self.features,
                np.bincount(split_features, minlength=len(self.features)).tolist(),
            )
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total impurity decrease, or all zeros if there are no splits."""
        is_split = self.trees.left != LEAF
        gains = np.bincount(
            self.trees.feature[is_split], self.trees.value[is_split], len(self.features)
        )
        return dict(zip(self.features, (gains / (gains.sum() or 1.0)).tolist()))

    def to_rows(self) -> Iterator[dict]:
        """Serialize the model to one ``MODEL_DDL`` row per chunk of trees, each as a dict of columns."""
        metadata = {
            name: [value] for name, value in vars(self).items() if name != "trees"
        }
        first_tree = 0
        for chunk in self.trees.pieces(_NODES_PER_ROW):
            node_columns = {
                name: to_list_array(column[None])
                for name, column in vars(chunk).items()
            }
            yield metadata | {"first_tree": [first_tree]} | node_columns
            metadata = metadata | {"training_seconds": [0.0]}
            first_tree = first_tree + len(chunk.roots)

    @classmethod
    def from_rows(cls, table: pa.Table) -> "Ensemble":
        """Deserialize a model from one or more ``MODEL_DDL`` rows."""
        metadata = (
            table[name][0].as_py()
            for name in ("model_name", "features", "classes", "link")
        )
        return cls(
            *metadata,
            sum(table["training_seconds"].to_pylist()),
            Trees.concatenate(_read_tree_chunks(table)),
        )


def predict_from_rows(table: pa.Table, values: np.ndarray) -> np.ndarray:
    """Predict directly from a model's ``MODEL_DDL`` rows without copying its trees."""
    chunks = _read_tree_chunks(table)
    link = table["link"][0].as_py()
    num_classes = len(table["classes"][0])
    accumulator = ScoreAccumulator(
        values, link, num_classes, sum(len(chunk.roots) for chunk in chunks)
    )
    for chunk in chunks:
        accumulator.add(chunk)
    return accumulator.outputs()


def _read_tree_chunks(table: pa.Table) -> list[Trees]:
    """Read one chunk of trees per model row, ordered by ``first_tree``."""
    columns = [table[field.name] for field in fields(Trees)]
    chunks = [
        Trees(*(nodes.values.to_numpy() for nodes in row)) for row in zip(*columns)
    ]
    return [
        chunks[row]
        for row in table["first_tree"].fill_null(0).to_numpy().argsort(kind="stable")
    ]


def create_model_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = MODEL_DDL
) -> DataFrame:
    """Create a DataFrame from ``Ensemble.to_rows``. The driver sends the rows compressed, one at a time."""
    batch_schema = arrow_schema(schema)
    return partials.parallelize_batches(
        spark, (pa.record_batch(row, batch_schema) for row in rows), schema
    )


def with_prediction(rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column: 1 if ``probability`` exceeds 0.5, otherwise 0."""
    return rows.withColumn("prediction", (col("probability") > 0.5).cast("int"))
