"""Feature binning for tree splits, with edges that cover each class, its tails and wide gaps between values.

Edges are fitted on the first ``SAMPLE_PER_CLASS`` training rows of each class, ordered by a hash of the
id. This gives rare classes an equal share of the edges and makes the result independent of partitioning
and row order. Each view has its own edges, fitted without its held-out rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np

from meshwatch.learning.blocks import BINS, Block, splitmix64

SAMPLE_PER_CLASS = 1 << 13

_BLOCK_ROWS = 1 << 18
_NUM_WIDEST_GAPS = 7
_SAMPLE_SALT = 1 << 40


def downsample_block(block: Block, classes: int) -> Block:
    """Sample the rows used to fit bin edges. Downsampling each partition first gives the same result.

    Labels are treated as class indices unless ``classes`` is 0.
    """
    order = np.argsort(splitmix64(block.ids, _SAMPLE_SALT))
    sample_mask = np.zeros(len(block), bool)
    for class_mask in _class_masks(block.labels[order], classes):
        for train_mask in block.copies[:, order] > 0:
            sample_mask[np.flatnonzero(class_mask & train_mask)[:SAMPLE_PER_CLASS]] = (
                True
            )
    return block.take(order[sample_mask])


class Binning:
    """Bin ``edges`` per view and feature. A value falls in the first bin where ``value <= edge``."""

    def __init__(self, block: Block, classes: int):
        samples = [
            downsample_block(block.in_view(view), classes)
            for view in range(len(block.copies))
        ]
        self.edges = np.array([_fit_bin_edges(sample, classes) for sample in samples])
        self._all_edges = np.sort(np.concatenate(self.edges, axis=1), axis=1)
        upper_bounds = np.pad(self._all_edges, [(0, 0), (0, 1)], constant_values=np.inf)
        self._bin_of_code = np.array(
            [
                list(map(np.searchsorted, view_edges, upper_bounds))
                for view_edges in self.edges
            ],
            np.uint8,
        )

    def encode(self, block: Block) -> Block:
        """Encode values as one- or two-byte indices into the merged edges of all views."""
        codes = list(map(np.searchsorted, self._all_edges, block.values))
        return replace(
            block, values=np.array(codes, np.min_scalar_type(self._all_edges.shape[1]))
        )

    def encode_all(self, blocks: Iterable[Block]) -> Iterator[Block]:
        """Encode small blocks and coalesce them into larger ones."""
        buffer = []
        for block in blocks:
            buffer.append(self.encode(block))
            if sum(map(len, buffer)) >= _BLOCK_ROWS:
                yield Block.concatenate(buffer)
                buffer = []
        if buffer:
            yield Block.concatenate(buffer)

    def binned(self, encoded: Block, view: int, held_out: bool = False) -> Block:
        """Return a view's training or held-out rows, with values mapped to that view's bin indices."""
        view_block = encoded.in_view(view, held_out)
        if len(self.edges) == 1:
            return view_block
        return replace(
            view_block,
            values=np.array(
                list(map(np.take, self._bin_of_code[view], view_block.values))
            ),
        )


def _class_masks(labels: np.ndarray, classes: int) -> list[np.ndarray]:
    groups = labels if classes else np.zeros_like(labels)
    return [groups == group for group in np.unique(groups)]


def _fit_bin_edges(sample: Block, classes: int) -> list[np.ndarray]:
    masks = _class_masks(sample.labels, classes)
    # Cosine spacing gives quantile levels from 0 to 1 that are densest in the tails.
    num_quantiles = max((BINS - 1 - _NUM_WIDEST_GAPS) // max(len(masks), 1), 2)
    quantile_levels = (1 - np.cos(np.linspace(0, np.pi, num_quantiles))) / 2
    return [
        _fit_feature_edges(values, masks, quantile_levels) for values in sample.values
    ]


def _fit_feature_edges(
    values: np.ndarray, masks: list[np.ndarray], quantile_levels: np.ndarray
) -> np.ndarray:
    """Return the midpoints of selected gaps as bin edges. Gap i lies between distinct values i and i + 1."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.zeros(BINS - 1)
    gaps = np.arange(len(distinct) - 1)
    if len(distinct) > BINS:
        candidate_gaps = [
            np.argsort(np.diff(distinct / 2), kind="stable")[-_NUM_WIDEST_GAPS:]
        ]
        for mask in masks:
            quantiles = np.quantile(values[mask], quantile_levels, method="nearest")
            candidate_gaps.append(
                np.searchsorted(distinct, quantiles) - (quantile_levels < 0.5)
            )
        gaps = np.intersect1d(np.concatenate(candidate_gaps), gaps)
    gaps = gaps[np.linspace(0, len(gaps) - 1, BINS - 1).round().astype(int)]
    low, high = distinct[gaps], distinct[gaps + 1]
    return np.where(low / 2 + high / 2 < high, low / 2 + high / 2, low)
