"""Histograms that sum per-row values by feature and bin.

Large row sets are aggregated into a joint histogram per feature pair, which halves the number of passes.
Its marginals are the two per-feature histograms. Small row sets do not justify a joint histogram and are
aggregated together in a single pass.
"""

from collections.abc import Iterable, Sequence

import numpy as np

from meshwatch.learning.blocks import BINS, take_unchecked, chunk_slices

_SMALL_ROW_THRESHOLD = BINS * BINS


class Histograms:
    """Builds histograms from a (feature, row) bin matrix. A channel has one real or complex value per row."""

    def __init__(self, bins: np.ndarray):
        self._bins, (self._width, num_rows) = bins, bins.shape
        self._pairs = np.empty((num_rows, (self._width + 1) // 2), np.uint16)
        for chunk in chunk_slices(num_rows):
            self._pairs[chunk] = self._joint(chunk).T

    def of_all(self, channels: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Compute histograms as in ``of``, treating all rows as a single set."""
        if len(self._pairs) <= _SMALL_ROW_THRESHOLD:
            return self.of([np.arange(len(self._pairs))], channels)
        sums = self._zeros(1, channels)
        num_rows = len(self._pairs)
        batches = (
            [self._joint(chunk).T, *(values[chunk] for values in channels)]
            for chunk in chunk_slices(num_rows)
        )
        _sum_joint_histograms(sums, 0, batches)
        return self._by_feature(sums)

    def of(
        self, row_sets: Sequence[np.ndarray], channels: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Return each channel's sums, indexed by row set, feature and bin."""
        sums = self._zeros(len(row_sets), channels)
        arrays = (self._pairs, *channels)
        for set_index, rows in enumerate(row_sets):
            if len(rows) > _SMALL_ROW_THRESHOLD:
                batches = (
                    [take_unchecked(arr, rows[chunk]) for arr in arrays]
                    for chunk in chunk_slices(len(rows))
                )
                _sum_joint_histograms(sums, set_index, batches)
        self._sum_singly(
            sums,
            [
                rows if len(rows) <= _SMALL_ROW_THRESHOLD else rows[:0]
                for rows in row_sets
            ],
            channels,
        )
        return self._by_feature(sums)

    def _joint(self, chunk: slice) -> np.ndarray:
        """Return the joint bins for a chunk of rows, indexed by feature pair and row."""
        joint_bins = self._bins[::2, chunk] * np.uint16(BINS)
        joint_bins[: self._width // 2] += self._bins[1::2, chunk]
        return joint_bins

    def _zeros(self, num_sets: int, channels: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Allocate zeroed sums per channel, indexed by row set, feature pair, position in the pair and bin."""
        shape = num_sets, self._pairs.shape[1], 2, BINS
        return [
            np.zeros(shape, np.promote_types(values.dtype, float))
            for values in channels
        ]

    def _by_feature(self, sums: list[np.ndarray]) -> list[np.ndarray]:
        return [
            channel_sums.reshape(len(channel_sums), -1, BINS)[:, : self._width]
            for channel_sums in sums
        ]

    def _sum_singly(
        self, sums: list[np.ndarray], row_sets: list, channels: Sequence[np.ndarray]
    ) -> None:
        rows = np.concatenate(row_sets)
        num_pairs = self._pairs.shape[1]
        offsets = (
            np.arange(0, sums[0].size, 2 * BINS)
            .reshape(-1, num_pairs)
            .repeat(list(map(len, row_sets)), axis=0)
        )
        offsets = offsets.ravel()
        joint_bins = take_unchecked(self._pairs, rows).ravel()
        first_bins = joint_bins // BINS
        cells = offsets + first_bins, offsets + (joint_bins - first_bins * BINS + BINS)
        for channel_sums, values in zip(sums, channels):
            cell_values = (
                take_unchecked(values, rows)
                .astype(channel_sums.dtype, copy=False)
                .repeat(num_pairs)
            )
            for feature_cells in cells:
                np.add.at(channel_sums.ravel(), feature_cells, cell_values)


def _sum_joint_histograms(
    sums: list[np.ndarray], set_index: int, batches: Iterable[list[np.ndarray]]
) -> None:
    """Write one row set's histograms to ``sums``. Each batch holds joint bins followed by channel values."""
    joint_hists = [
        np.zeros((channel_sums.shape[1], BINS * BINS), channel_sums.dtype)
        for channel_sums in sums
    ]
    for pairs, *channels in batches:
        channels = [
            np.ascontiguousarray(values, hist.dtype)
            for hist, values in zip(joint_hists, channels)
        ]
        for pair_index, joint_bins in enumerate(pairs.T):
            cells = joint_bins.astype(np.intp)
            for hist, values in zip(joint_hists, channels):
                if values.dtype == complex:
                    np.add.at(hist[pair_index], cells, values)
                else:
                    hist[pair_index] += np.bincount(cells, values, BINS * BINS)
    for channel_sums, hist in zip(sums, joint_hists):
        grid = hist.reshape(-1, BINS, BINS)
        channel_sums[set_index, :, 0], channel_sums[set_index, :, 1] = grid.sum(
            axis=2
        ), grid.sum(axis=1)
