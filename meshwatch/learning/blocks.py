"""Training row blocks for histogram aggregation, and deterministic random sampling keyed on row id."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meshwatch.operators.partials import to_matrix

BINS = 64

# Sentinel in ``copies`` for a row that is excluded from training and used for evaluation.
HELD_OUT = -1

_ROWS_PER_CHUNK = 1 << 14
# Deduplicate only blocks with at least this many rows and a distinct-row ratio below this threshold.
_MERGED_ROWS, _MERGED_BELOW = 1 << 10, 0.8


class UniqueRows(NamedTuple):
    """Deduplicated ``rows`` with summed sample weights, and each original row's index into them."""

    rows: "Block"
    places: np.ndarray


@dataclass(frozen=True)
class Block:
    """A columnar batch of training rows. The last axis of every array indexes rows.

    ``values`` has shape (features, rows) and holds raw values until ``Binning`` converts them to bins.
    ``copies`` has shape (views, rows), where a view is a sample of the data such as a fold. It holds
    each row's sample weight (the number of times it is drawn for training), or ``HELD_OUT``.
    """

    ids: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Block":
        """Build a block from a non-empty Arrow batch. Weights default to 1 without a ``copies`` column."""
        unit_weights = np.ones((1, batch.num_rows), np.int32)
        return cls(
            batch["row_id"].to_numpy().astype(np.uint64),
            to_matrix(batch["features"]).T,
            batch["label"].to_numpy().astype(float),
            (
                to_matrix(batch["copies"]).T
                if "copies" in batch.column_names
                else unit_weights
            ),
        )

    @classmethod
    def empty(cls, num_views: int, num_features: int) -> "Block":
        """Create an empty block."""
        return cls(
            np.empty(0, np.uint64),
            np.empty((num_features, 0)),
            np.empty(0),
            np.empty((num_views, 0), np.int32),
        )

    @classmethod
    def concatenate(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate blocks along the row axis."""
        arrays_by_field = zip(*(block._arrays() for block in blocks))
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in arrays_by_field))

    def __len__(self) -> int:
        return len(self.ids)

    def _arrays(self) -> tuple[np.ndarray, ...]:
        return self.ids, self.values, self.labels, self.copies

    def take(self, indices: np.ndarray) -> "Block":
        """Select the rows at the given indices."""
        return Block(*(array.take(indices, axis=-1) for array in self._arrays()))

    def in_view(self, view: int, held_out: bool = False) -> "Block":
        """Select a view's training or held-out rows, keeping only that view's weights."""
        view_block = replace(
            self, copies=np.ascontiguousarray(self.copies[view : view + 1])
        )
        indices = np.flatnonzero(
            view_block.copies == HELD_OUT if held_out else view_block.copies > 0
        )
        return view_block if len(indices) == len(self) else view_block.take(indices)

    def only(self, feature_indices: Sequence[int]) -> "Block":
        """Select the features at the given indices."""
        if list(feature_indices) == list(range(len(self.values))):
            return self
        return replace(self, values=self.values[list(feature_indices)])

    @cached_property
    def kinds(self) -> UniqueRows | None:
        """Rows deduplicated by binned features and label, or None if deduplication would save little.

        Trees cannot distinguish duplicates, which are common when features are few, sparse or correlated.
        """
        if len(self) < _MERGED_ROWS:
            return None
        keys = np.unique(self.labels, return_inverse=True)[1]
        for bins in self.values:
            if keys.max() >= np.iinfo(keys.dtype).max // BINS:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * BINS + bins
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        if len(unique_keys) >= _MERGED_BELOW * len(self):
            return None
        unique_indices = np.empty(len(unique_keys), np.intp)
        unique_indices[inverse] = np.arange(len(self))
        weights = np.array(
            [np.bincount(inverse, view_weights) for view_weights in self.copies],
            np.int64,
        )
        return UniqueRows(replace(self.take(unique_indices), copies=weights), inverse)

    def class_cells(self, num_classes: int) -> np.ndarray:
        """Return cached flat indices into a (feature, bin, class) histogram, per binned row and feature."""
        if num_classes not in self._class_cells:
            num_features = len(self.values)
            cells = np.empty(
                (len(self), num_features),
                np.min_scalar_type((num_features + 1) * BINS * num_classes),
            )
            offsets = np.arange(0, num_features * BINS, BINS, cells.dtype)[:, None]
            for chunk in chunk_slices(len(self)):
                labels = self.labels[chunk].astype(cells.dtype)
                cells[chunk] = (
                    (self.values[:, chunk] + offsets) * num_classes + labels
                ).T
            self._class_cells[num_classes] = cells
        return self._class_cells[num_classes]

    @cached_property
    def _class_cells(self) -> dict[int, np.ndarray]:
        return {}


def chunk_slices(num_rows: int, chunk_size: int = _ROWS_PER_CHUNK) -> list[slice]:
    """Split the rows into one or more slices, small enough for temporary arrays to fit in the CPU cache."""
    return [
        slice(start, start + chunk_size)
        for start in range(0, max(num_rows, 1), chunk_size)
    ]


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``, skipping the bounds check for speed. The indices must be valid."""
    return values.take(indices, axis=0, mode="wrap")


def splitmix64(keys: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Hash keys and salt to pseudorandom 64-bit integers with the SplitMix64 output function.

    Results do not depend on how the rows are partitioned across blocks and tasks.
    """
    hashes = (keys + np.asarray(salt + 1, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hash_uniform(keys: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Hash keys and salt to uniform floats in [0, 1) using ``splitmix64``."""
    return (splitmix64(keys, salt) >> np.uint64(11)).view(np.int64) * 2.0**-53
