"""Gradient boosting (Friedman, 2001), with optional second-order gains and L2 leaf regularization.

Trees grow leaf-wise (best-first). ``Boosting.grow`` never reads rows directly: it requests per-node
gradient histograms, which ``GradientTally`` aggregates for each block of rows.
"""

import heapq
import math
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, NamedTuple

import numpy as np

from meshwatch.learning.blocks import (
    BINS,
    Block,
    take_unchecked,
    chunk_slices,
    splitmix64,
    hash_uniform,
)
from meshwatch.learning.ensemble import Trees, sigmoid
from meshwatch.learning.histograms import Histograms
from meshwatch.operators.sampling import SEED

# Histogram channel indices. Under squared loss the Hessian equals the row count, so there are only two.
_GRADIENT, _ROWS, _CURVATURE = 0, 1, -1

# Adding and subtracting this rounds to a multiple of 2**-32, so that gradient sums do not
# depend on the order in which blocks are aggregated.
_ROUNDING_OFFSET = 1.5 * 2.0**20
_EPSILON = 1e-12
_CONVERGENCE_TOLERANCE = 1e-10
_PASSES_PER_TREE = 4
_MAX_BATCH_CELLS = 1 << 21
# Minimum row fraction and row count for storing a node's rows as a boolean mask.
_MASKED_SHARE, _MASKED_ROWS = 1 / 8, 1 << 11


class HistogramRequest(NamedTuple):
    """A request for the histograms of ``nodes`` in the tree being grown.

    Split i is (node, feature, last bin on the left) and creates nodes 2i + 1 and 2i + 2.
    """

    tree_no: int
    splits: list[tuple[int, int, int]]
    nodes: list[int]


class GrownTree(NamedTuple):
    """A fitted tree: its splits, encoded as in ``HistogramRequest``, and its leaf values."""

    splits: list[tuple[int, int, int]]
    leaves: dict[int, float]


@dataclass(slots=True)
class _Node:
    number: int
    depth: int
    totals: list[float]
    below: np.ndarray | None = None
    gain: float = 0.0
    feature: int = 0
    cut: int = 0
    children: tuple["_Node", ...] = ()


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree learner for log loss or squared error.

    Multiclass training is one-vs-rest, with ``trees`` trees per class.
    """

    trees: int = 100
    rate: float = 0.1
    max_leaves: int = 31
    max_depth: int = 30
    min_rows: int = 20
    min_curvature: float = 1e-3
    l2: float = 0.0
    second_order: bool = True
    regression: bool = False
    feature_share: float = 1.0
    row_share: float = 1.0
    classes: int = 2
    seed: int = SEED

    sequential: ClassVar[bool] = True
    # Approximate memory used by ``GradientTally`` per row.
    row_bytes: ClassVar[int] = 56

    @property
    def link(self) -> str:
        """The name of the function that combines tree outputs into a prediction."""
        return (
            "sum"
            if self.regression
            else "logistic" if self.classes == 2 else "strongest"
        )

    def parts(self, num_rows: int) -> list[range]:
        """Split training into one part per target class, since a class's trees must be fitted sequentially."""
        return [
            range(target, target + 1)
            for target in range(self.classes == 2, self.classes)
        ]

    def passes(self, part: range) -> int:
        """Estimate the number of passes over the data needed to train a part."""
        return _PASSES_PER_TREE * self.trees

    def tally(self, block: Block, part: range) -> "GradientTally":
        """Create the aggregator that serves this learner's histogram requests for one block."""
        return GradientTally(self, block, part.start)

    def answer_size(self, request: HistogramRequest, num_features: int) -> int:
        """Return the maximum number of values in the response to a request."""
        return 3 * len(request.nodes) * num_features * BINS

    def rows_asked(self, block: Block, request: HistogramRequest) -> np.ndarray | None:
        """Return the row indices that a request needs, or None if it needs all rows."""
        if request.nodes == [0]:
            return None
        membership = _NodeMembership(block)
        return np.concatenate(
            [membership.of(node, request.splits) for node in request.nodes]
        )

    def grow(
        self, part: range, bin_edges: np.ndarray
    ) -> Generator[tuple, np.ndarray, Trees]:
        """Train a part, yielding (newly fitted trees, request) and receiving the requested histograms."""
        base_margin = self._starting_margin(
            (yield [], HistogramRequest(0, [], [0]))[0, :, 0].sum(axis=-1)
        )
        previous_tree = GrownTree([], {0: base_margin})
        trees = []
        rng = np.random.default_rng(self.seed)
        num_features = len(bin_edges)
        for tree_no in range(self.trees):
            excluded_features = rng.permutation(num_features)[
                max(int(num_features * self.feature_share + 0.5), 1) :
            ]
            root, split_nodes, splits = yield from self._grow_tree(
                tree_no + 1, previous_tree, excluded_features
            )
            tree, leaves = self._finish(
                root, split_nodes, 0.0 if trees else base_margin
            )
            trees.append(tree)
            previous_tree = GrownTree(splits, leaves)
            if (
                not split_nodes
                and abs(leaves[0]) < _CONVERGENCE_TOLERANCE
                and self.row_share == self.feature_share == 1
            ):
                # The margins have converged, so all remaining trees would be empty too.
                trees.append(Trees.of_leaves(*[self.trees - len(trees)] * 2))
                break
        return Trees.concatenate(trees)

    def _starting_margin(self, totals: np.ndarray) -> float:
        """Compute the optimal constant prediction from the gradient at a margin of 0."""
        mean_gradient = totals[_GRADIENT] / max(totals[_ROWS], 1)
        if self.regression:
            return -mean_gradient
        positive_rate = min(max(0.5 - mean_gradient, _EPSILON), 1 - _EPSILON)
        return math.log(positive_rate / (1 - positive_rate))

    def _grow_tree(
        self, tree_no: int, previous_tree: GrownTree, excluded_features: np.ndarray
    ) -> Generator:
        """Grow one tree, speculatively splitting all leaves that could rank among the best.

        This takes about one request per level instead of one per leaf. Splits that end up outranked
        are pruned, so the result matches leaf-wise growth.
        """
        cum_hist = (yield [previous_tree], HistogramRequest(tree_no, [], [0])).cumsum(
            axis=-1
        )
        root = _Node(0, 0, cum_hist[0, :, 0, -1].tolist())
        splits = []
        self._find_splits([root], cum_hist, excluded_features)
        while True:
            split_nodes = self._best_first(root)
            parents = [node for node in split_nodes if not node.children]
            for parent in parents:
                _split_node(parent, splits)
            parents = [
                node for node in parents if any(map(self._may_split, node.children))
            ]
            if not parents:
                return root, split_nodes, splits
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            smaller, larger = zip(
                *(sorted(node.children, key=_row_count) for node in parents)
            )
            request = HistogramRequest(
                tree_no, splits, [node.number for node in smaller]
            )
            smaller_hists = (yield [], request).cumsum(axis=-1)
            larger_hists = [
                parent.below - cum_hist
                for parent, cum_hist in zip(parents, smaller_hists)
            ]
            children = zip(smaller + larger, [*smaller_hists, *larger_hists])
            nodes, histograms = zip(
                *(child for child in children if self._may_split(child[0]))
            )
            self._find_splits(nodes, np.array(histograms), excluded_features)

    def _may_split(self, node: _Node) -> bool:
        return node.depth < self.max_depth and node.totals[_ROWS] >= 2 * self.min_rows

    def _find_splits(
        self, nodes, cum_hist: np.ndarray, excluded_features: np.ndarray
    ) -> None:
        """Find each node's best split and store it on the node."""
        cells, gains = self.best_splits(cum_hist, excluded_features)
        for node, node_hist, cell, gain in zip(
            nodes, cum_hist, cells.tolist(), gains.tolist()
        ):
            node.gain, node.below = gain, node_hist
            node.feature, node.cut = divmod(cell, BINS)

    def best_splits(
        self, left_sums: np.ndarray, excluded_features: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split cell and gain, given (node, channel, feature, bin) cumulative sums."""
        weight_channel = _CURVATURE if self.second_order else _ROWS
        penalty = self.l2 + _EPSILON
        right_sums = left_sums[..., -1:] - left_sums
        scores = np.square(left_sums[:, _GRADIENT]) / (
            left_sums[:, weight_channel] + penalty
        )
        parent_scores = scores[:, 0, -1] * (1 + _EPSILON)
        scores += np.square(right_sums[:, _GRADIENT]) / (
            right_sums[:, weight_channel] + penalty
        )
        scores *= np.minimum(left_sums[:, _ROWS], right_sums[:, _ROWS]) >= self.min_rows
        if not self.regression:
            scores *= (
                np.minimum(left_sums[:, _CURVATURE], right_sums[:, _CURVATURE])
                >= self.min_curvature
            )
        if len(excluded_features):
            scores[:, excluded_features] = 0
        scores = scores.reshape(len(left_sums), -1)
        return scores.argmax(axis=1), scores.max(axis=1) - parent_scores

    def _best_first(self, root: _Node) -> list[_Node]:
        """Return the nodes to split in best-first order, based on the gains known so far."""
        split_nodes, heap = [], [(-root.gain, 0, root)]
        while (
            heap and len(split_nodes) < self.max_leaves - 1 and -heap[0][0] > _EPSILON
        ):
            node = heapq.heappop(heap)[2]
            split_nodes.append(node)
            for child in node.children:
                heapq.heappush(heap, (-child.gain, child.number, child))
        return split_nodes

    def _finish(
        self, root: _Node, split_nodes: list[_Node], offset: float
    ) -> tuple[Trees, dict]:
        """Return the final tree with ``offset`` added to its leaves, and the leaf values without the offset."""
        nodes = [root, *(child for node in split_nodes for child in node.children)]
        left_child = {
            node.number: 2 * index + 1 for index, node in enumerate(split_nodes)
        }
        tree, leaves = Trees.of_leaves(1, len(nodes)), {}
        for index, node in enumerate(nodes):
            if node.number in left_child:
                tree.left[index], tree.feature[index] = (
                    left_child[node.number],
                    node.feature,
                )
                tree.threshold[index], tree.value[index] = node.cut, node.gain
            else:
                hessian = max(node.totals[_CURVATURE] + self.l2, 1e-6)
                leaves[node.number] = -self.rate * node.totals[_GRADIENT] / hessian
                tree.value[index] = offset + leaves[node.number]
        return tree, leaves


def _row_count(node: _Node) -> float:
    return node.totals[_ROWS]


def _split_node(node: _Node, splits: list) -> None:
    left_totals = node.below[:, node.feature, node.cut].tolist()
    right_totals = [
        total - left_total for total, left_total in zip(node.totals, left_totals)
    ]
    splits.append((node.number, node.feature, node.cut))
    right_id, depth = 2 * len(splits), node.depth + 1
    node.children = _Node(right_id - 1, depth, left_totals), _Node(
        right_id, depth, right_totals
    )


class _NodeMembership:
    """Lazily partitions a block's rows across the nodes of one tree.

    Large nodes store a boolean mask, small nodes store row indices, and split nodes store only their
    two child ids, so memory use does not grow with tree depth.
    """

    def __init__(self, block: Block):
        self._bins = block.values
        self._known = {0: np.ones(len(block), bool)}
        self._fewest_masked = max(_MASKED_SHARE * len(block), _MASKED_ROWS)

    def of(self, node: int, splits: list) -> np.ndarray:
        rows = self._find(node, splits)
        if isinstance(rows, tuple):
            return np.concatenate([self.of(child, splits) for child in rows])
        return rows.nonzero()[0] if rows.dtype == bool else rows

    def _find(self, node: int, splits: list) -> np.ndarray | tuple[int, int]:
        if node not in self._known:
            split_index = (node - 1) // 2
            parent, feature, split_bin = splits[split_index]
            child_rows = self._sides(
                self._find(parent, splits), self._bins[feature], split_bin
            )
            self._known[parent] = 2 * split_index + 1, 2 * split_index + 2
            self._known.update(zip(self._known[parent], child_rows))
        return self._known[node]

    def _sides(
        self, rows: np.ndarray, bins: np.ndarray, split_bin: int
    ) -> list[np.ndarray]:
        if rows.dtype != bool:
            right_mask = take_unchecked(bins, rows) > split_bin
            return [rows.compress(~right_mask), rows.compress(right_mask)]
        right_mask = (bins > split_bin) & rows
        masks = rows ^ right_mask, right_mask
        return [
            mask.nonzero()[0] if np.count_nonzero(mask) < self._fewest_masked else mask
            for mask in masks
        ]


class GradientTally:
    """Maintains one block's ``margins`` and aggregates its gradients by node, feature and bin.

    Each row's gradient and Hessian are packed into a complex number so that one pass sums both.
    """

    def __init__(self, learner: Boosting, block: Block, target: int):
        self.margins = np.zeros(len(block))
        self._recipe, self._block = learner, block
        self._wanted = block.labels if learner.regression else block.labels == target
        self._weights = (
            block.copies[0].copy() if learner.row_share < 1 else block.copies[0]
        )
        self._derivatives = self._weights * 1j
        self._histograms = Histograms(block.values)
        self._members = _NodeMembership(block)
        self._is_current = False

    def advance(self, tree: GrownTree) -> None:
        """Add a fitted tree's leaf values to the margins."""
        for node, leaf_value in tree.leaves.items():
            np.add.at(self.margins, self._members.of(node, tree.splits), leaf_value)
        self._members, self._is_current = _NodeMembership(self._block), False

    def answer(self, request: HistogramRequest) -> np.ndarray:
        """Compute the requested histograms, indexed by (node, channel, feature, bin)."""
        learner = self._recipe
        if not self._is_current:
            self._derive(request.tree_no)
        channels = (
            [self._derivatives]
            if learner.regression
            else [self._derivatives, self._weights]
        )
        if request.nodes != [0]:
            node_rows = [
                self._members.of(node, request.splits) for node in request.nodes
            ]
            derivatives, *counts = self._histograms.of(node_rows, channels)
        elif learner.row_share < 1:
            derivatives, *counts = self._histograms.of_all(channels)
        elif learner.regression:
            return np.stack(
                [*self._histograms.of_all([self._derivatives.real]), *self._row_counts],
                1,
            )
        else:
            (derivatives,), counts = (
                self._histograms.of_all(channels[:1]),
                self._row_counts,
            )
        return np.concatenate(
            [sums[:, None] for sums in (derivatives.real, *counts, derivatives.imag)], 1
        )

    @cached_property
    def _row_counts(self) -> list[np.ndarray]:
        return self._histograms.of_all([self._weights])

    def _derive(self, tree_no: int) -> None:
        """Compute each row's weight, gradient and Hessian for the next tree."""
        learner, block = self._recipe, self._block
        for chunk in chunk_slices(len(block)):
            if learner.row_share < 1 and tree_no:
                is_sampled = (
                    hash_uniform(splitmix64(block.ids[chunk], learner.seed), tree_no)
                    < learner.row_share
                )
                self._derivatives.imag[chunk] = self._weights[chunk] = (
                    block.copies[0, chunk] * is_sampled
                )
            weights = self._weights[chunk].astype(float)
            preds = (
                self.margins[chunk]
                if learner.regression
                else sigmoid(self.margins[chunk])
            )
            self._derivatives.real[chunk] = (
                (preds - self._wanted[chunk]) * weights
                + _ROUNDING_OFFSET
                - _ROUNDING_OFFSET
            )
            if not learner.regression:
                self._derivatives.imag[chunk] = (
                    preds * (1 - preds) * weights + _ROUNDING_OFFSET - _ROUNDING_OFFSET
                )
        self._is_current = True


class BatchedRegressors:
    """Vectorized training of boosted regressors on several feature subsets of one small block.

    With too few rows to exceed ``max_leaves`` leaves, every split with positive gain is taken regardless of
    order. All models can therefore grow level-wise together and still match ``Boosting.grow``. Held-out
    rows are included with zero weight. An entry is a (model, row) pair.
    """

    def __init__(
        self, learner: Boosting, block: Block, subsets: Sequence[Sequence[int]]
    ):
        self._recipe = learner
        self._labels = block.labels
        self._weights = block.copies[0].clip(0)
        self._models = len(subsets)
        num_features = max(map(len, subsets))
        # Ties resolve to the first split, so padding with repeated features does not affect the result.
        padded = np.array([np.resize(subset, num_features) for subset in subsets])
        self._cells = (
            block.values[padded].swapaxes(1, 2).reshape(-1, num_features)
            + np.arange(num_features) * BINS
        )

    @staticmethod
    def suits(
        learner: Boosting, weights: np.ndarray, subsets: Sequence[Sequence[int]]
    ) -> bool:
        """Return whether batched training supports this learner, sample weights and feature subsets."""
        return (
            learner.regression
            and learner.row_share == learner.feature_share == 1
            and 0 < weights.clip(0).sum() < (learner.max_leaves + 1) * learner.min_rows
            and len(weights) * len(subsets) * max(map(len, subsets)) <= _MAX_BATCH_CELLS
        )

    def estimates(self) -> np.ndarray:
        """Fit all models and return their predictions, indexed by (model, row)."""
        learner = self._recipe
        labels = self._labels
        weights = self._weights
        base_margin = (
            -(-labels * weights + _ROUNDING_OFFSET - _ROUNDING_OFFSET).sum()
            / weights.sum()
        )
        margins = np.full((self._models, len(labels)), base_margin)
        counts = np.tile(weights * 1.0, self._models)
        is_active = np.ones((self._models, 1), bool)
        for _ in range(learner.trees):
            gradients = (
                (margins - labels) * weights + _ROUNDING_OFFSET - _ROUNDING_OFFSET
            ).ravel()
            leaf_ids = self._leaves(gradients, counts)
            hessians = np.maximum(np.bincount(leaf_ids, counts) + learner.l2, 1e-6)
            leaf_values = -learner.rate * np.bincount(leaf_ids, gradients) / hessians
            leaf_ids = leaf_ids.reshape(margins.shape)
            margins += take_unchecked(leaf_values, leaf_ids) * is_active
            is_active &= (leaf_ids[:, :1] >= self._models) | (
                np.abs(leaf_values[leaf_ids[:, :1]]) >= _CONVERGENCE_TOLERANCE
            )
            if not is_active.any():
                break
        return margins

    def _leaves(self, gradients: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Grow one tree per model and return each entry's leaf id. Root ids are the model indices."""
        learner = self._recipe
        num_features = self._cells.shape[1]
        leaf_ids = np.arange(self._models).repeat(len(self._labels))
        entries = np.arange(len(leaf_ids))
        slots = leaf_ids
        next_id = self._models
        for _ in range(learner.max_depth):
            can_split = (
                np.bincount(slots, take_unchecked(counts, entries))
                >= 2 * learner.min_rows
            )
            if not (num_nodes := np.count_nonzero(can_split)):
                break
            mask = take_unchecked(can_split, slots)
            entries = entries.compress(mask)
            slots = take_unchecked(can_split.cumsum() - 1, slots.compress(mask))
            cells = (
                take_unchecked(self._cells, entries)
                + slots[:, None] * (num_features * BINS)
            ).ravel()
            cum_hist = np.empty((2, num_nodes, num_features, BINS))
            for channel, values in zip(cum_hist, (gradients, counts)):
                sums = np.bincount(
                    cells,
                    take_unchecked(values, entries).repeat(num_features),
                    channel.size,
                )
                sums.reshape(channel.shape).cumsum(axis=-1, out=channel)
            best_cells, gains = learner.best_splits(cum_hist.swapaxes(0, 1))
            mask = take_unchecked(gains > _EPSILON, slots)
            entries = entries.compress(mask)
            slots = slots.compress(mask)
            right_mask = self._cells[
                entries, take_unchecked(best_cells // BINS, slots)
            ] > take_unchecked(best_cells, slots)
            slots = 2 * slots + right_mask
            leaf_ids[entries], next_id = next_id + slots, next_id + 2 * num_nodes
        return leaf_ids
