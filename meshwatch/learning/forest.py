"""Random forests (Breiman, 2001) and extremely randomized trees (Geurts et al., 2006).

Trees grow level by level until their leaves are pure or small. ``Forest.grow`` never reads rows directly:
it requests class histograms for its open nodes, which ``ClassTally`` computes per block. Deep nodes
hold few rows, so the histograms are stored in sparse form.
"""

import itertools
import math
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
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
from meshwatch.learning.ensemble import Trees
from meshwatch.operators.sampling import SEED

_CLOSED = -1
_NO_SPLIT = -1.0
_ROWS_PER_TREE_BATCH = 1 << 16
_MAX_CELLS_PER_ENTRY = 6
_MAX_TERMS = 32
_TYPICAL_DEPTH = 32
# Drop rows that have reached a leaf once the fraction of active rows falls below this threshold.
_COMPACTION_THRESHOLD = 0.85
# Minimum node size at which all-feature histograms are worthwhile, unless very few features are sampled.
_CROWD_ROWS, _MOST_FEATURES_PER_TRY = 1 << 10, 12
_ENTRIES_PER_CHUNK = 1 << 15
# Boolean indexing copies contiguous runs, so it is fastest when a mask drops less than this fraction of rows.
_SMALL_NODE_FRACTION = 1 / 16

# Bootstrap sampling draws each row Poisson(1) times, using a lookup table indexed by 16 random bits.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_POISSON = np.searchsorted(_POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
    np.uint8
)


class LevelSplits(NamedTuple):
    """The split of each open node in a level, and the next-level slot (or ``_CLOSED``) of each child."""

    feature: np.ndarray
    cut: np.ndarray
    onward: np.ndarray


@dataclass(frozen=True)
class Counts:
    """A sparse histogram of ``size`` cells, indexed by node, candidate feature, bin and class.

    Each of the ``terms`` pairs sorted cell indices with their row counts. ``+`` concatenates terms, so that
    partial results from many blocks can be summed in a single pass.
    """

    size: int
    terms: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def of(cls, size: int, cells: np.ndarray, rows: np.ndarray) -> "Counts":
        """Create a single-term histogram using the smallest dtypes that fit."""
        return cls(size, ((_downcast_counts(cells), _downcast_counts(rows)),))

    def summed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of the non-empty cells and their total row counts."""
        if len(self.terms) == 1:
            return self.terms[0][0].astype(np.intp), self.terms[0][1]
        num_entries, total_weight = (
            sum(agg(counts) for _, counts in self.terms) for agg in (len, np.sum)
        )
        return _sum_by_cell(self.terms, self.size, num_entries, total_weight)

    def __add__(self, other: "Counts") -> "Counts":
        merged = Counts(self.size, self.terms + other.terms)
        return (
            merged
            if len(merged.terms) <= _MAX_TERMS
            else Counts.of(self.size, *merged.summed())
        )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _sum_by_cell(
    terms: Iterable[tuple], size: int, num_entries: int, max_sum: int
) -> tuple:
    """Aggregate (cells, weights) pairs into sorted cells and their sums. No sum may exceed ``max_sum``."""
    if size > _MAX_CELLS_PER_ENTRY * num_entries:
        cells, weights = map(np.concatenate, zip(*terms))
        return _sum_by_sorting(
            cells.astype(np.int64, copy=False), weights.astype(np.int64), size
        )
    sums = np.zeros(size, np.min_scalar_type(max_sum))
    for cells, weights in terms:
        np.add.at(
            sums,
            cells.astype(np.intp, copy=False),
            weights.astype(sums.dtype, copy=False),
        )
    nonzero = np.flatnonzero(sums > 0)
    return nonzero, take_unchecked(sums, nonzero)


def _sum_by_sorting(cells: np.ndarray, weights: np.ndarray, size: int) -> tuple:
    """Sum weights by cell without a dense array. Cell and weight are packed into one sort key if they fit."""
    weight_bits = int(weights.max(initial=0)).bit_length()
    if size << weight_bits <= np.iinfo(np.int64).max:
        packed = np.sort(cells << weight_bits | weights)
        cells = packed >> weight_bits
        weights = packed & ((1 << weight_bits) - 1)
    else:
        order = cells.argsort()
        cells = take_unchecked(cells, order)
        weights = take_unchecked(weights, order)
    run_ends = np.flatnonzero(cells != np.append(cells[1:], -1))
    return take_unchecked(cells, run_ends), np.diff(
        take_unchecked(weights.cumsum(), run_ends), prepend=0
    )


@dataclass(frozen=True)
class Forest:
    """Independent classification trees, split by Gini impurity and combined by averaging or voting.

    ``min_leaf_share`` is the minimum fraction of training rows per leaf, which bounds the tree size.
    """

    trees: int = 100
    min_leaf_share: float = 1e-5
    bootstrap: bool = True
    random_cuts: bool = False
    random_features: bool = True
    classes: int = 2
    seed: int = SEED

    sequential: ClassVar[bool] = False
    # Approximate memory used by an aggregator and its responses, per row and tree being grown.
    row_bytes: ClassVar[int] = 20

    @property
    def link(self) -> str:
        """The method used to combine tree outputs into a prediction."""
        return "mean" if self.classes == 2 else "vote"

    def tries(self, width: int) -> int:
        """Return the number of candidate features per split attempt."""
        return math.isqrt(width) if self.random_features else width

    def parts(self, rows: int) -> list[range]:
        """Split the trees into batches that can be trained independently. Batching does not affect them."""
        batch_size = max(_ROWS_PER_TREE_BATCH // max(rows, 1), 1)
        return [
            range(self.trees)[start : start + batch_size]
            for start in range(0, self.trees, batch_size)
        ]

    def passes(self, part: range) -> int:
        """Estimate the number of passes over the data needed to train a part."""
        return _TYPICAL_DEPTH * len(part)

    def tally(self, block: Block, part: range) -> "ClassTally":
        """Create the aggregator that serves this recipe's histogram requests for one block."""
        return ClassTally(self, block, part)

    def answer_size(self, candidates: np.ndarray | None, width: int) -> int:
        """Return the maximum number of histogram values in the response to a request."""
        return 0 if candidates is None else self.classes * candidates.size * BINS

    def rows_asked(self, block: Block, candidates: np.ndarray | None) -> None:
        """Return None: any row may be in an open node, so rows cannot be filtered in advance."""

    def grow(
        self, part: range, edges: np.ndarray
    ) -> Generator[tuple, Counts | np.ndarray, Trees]:
        """Grow trees by yielding (new levels, candidate features per open node) and receiving histograms.

        The first request is None, which asks for the class totals of each tree's sample and of all rows.
        """
        width, totals = len(edges), (yield [], None)
        num_candidates = self.tries(width)
        min_rows = max(math.ceil(self.min_leaf_share * totals[:, -1].sum()), 1)
        nodes, node_count, seeds = (
            np.arange(len(part)),
            len(part),
            _tree_seeds(self, part),
        )
        # With very few rows a bootstrap sample may be empty, so fall back to the overall class totals.
        leaves = [
            (
                nodes,
                self._verdicts(
                    np.where(totals[:, :-1].any(axis=0), totals[:, :-1], totals[:, -1:])
                ),
            )
        ]
        is_open = _can_split(totals[:, :-1], min_rows)
        num_tried = np.zeros_like(nodes)
        splits = []
        level = LevelSplits(
            num_tried,
            np.full(len(nodes), BINS, np.uint8),
            _index_open_nodes(is_open).repeat(2),
        )
        while is_open.any():
            nodes, seeds, num_tried = nodes[is_open], seeds[is_open], num_tried[is_open]
            shuffled = np.argsort(
                splitmix64(seeds[:, None], np.arange(width) + 2), axis=1
            )
            candidates = np.take_along_axis(
                shuffled,
                (num_tried[:, None] + np.arange(num_candidates)) % width,
                axis=1,
            )
            feature, cut, gain, left, parent_counts = self._best_splits(
                (yield [level], candidates), candidates, seeds, edges, min_rows
            )
            is_split = gain > _NO_SPLIT
            left_child = node_count + 2 * (is_split.cumsum() - 1)
            node_count += 2 * int(is_split.sum())
            splits.append(
                [column[is_split] for column in (nodes, left_child, feature, cut, gain)]
            )

            # A node with no valid split keeps all its rows and retries with the next candidate features.
            left = np.where(is_split, left, parent_counts)
            child_counts = np.stack([left, parent_counts - left], axis=-1).reshape(
                self.classes, -1
            )
            nodes = (
                np.where(is_split, left_child, nodes)[:, None] + np.arange(2)
            ).ravel()
            seeds = np.where(
                is_split[:, None],
                splitmix64(seeds[:, None], np.arange(2)),
                seeds[:, None],
            ).ravel()
            num_tried = np.where(is_split, 0, num_tried + num_candidates).repeat(2)
            is_new = is_split.repeat(2)
            leaves.append((nodes[is_new], self._verdicts(child_counts[:, is_new])))
            is_open = _can_split(child_counts, min_rows) & (num_tried < width)
            level = LevelSplits(
                feature,
                np.where(is_split, cut, BINS).astype(np.uint8),
                _index_open_nodes(is_open),
            )
        return _assemble_trees(len(part), node_count, leaves, splits)

    def _verdicts(self, counts: np.ndarray) -> np.ndarray:
        """Return leaf values: the positive class fraction if binary, otherwise the most frequent class."""
        return (
            counts[1] / np.maximum(counts.sum(axis=0), 1)
            if self.classes == 2
            else counts.argmax(axis=0)
        )

    def _best_splits(
        self,
        counts: Counts,
        candidates: np.ndarray,
        seeds: np.ndarray,
        edges: np.ndarray,
        min_rows: int,
    ) -> tuple:
        """Return each node's best split: feature, last left bin, gain, and left and total class counts.

        A line is the histogram of one (node, candidate feature) pair.
        """
        cells, rows = counts.summed()
        if self.random_cuts:
            lines, cuts, left, totals = self._drawn_cuts(
                cells, rows, candidates, seeds, edges
            )
        else:
            lines, cuts, left, totals = self._all_cuts(cells, rows, candidates.size)
        gains = _gini_gain(left, totals, min_rows)
        slots = lines // candidates.shape[1]
        max_gains = np.maximum.reduceat(
            gains, slots.searchsorted(np.arange(len(candidates)))
        )
        tied = np.flatnonzero(gains == take_unchecked(max_gains, slots))
        best = tied[slots[tied].searchsorted(np.arange(len(candidates)))]
        return (
            candidates.take(lines[best]),
            cuts[best],
            max_gains,
            left[:, best],
            totals[:, best],
        )

    def _drawn_cuts(
        self,
        cells: np.ndarray,
        rows: np.ndarray,
        candidates: np.ndarray,
        seeds: np.ndarray,
        edges: np.ndarray,
    ) -> tuple:
        """Sample one random cut per histogram, returned in the same format as ``_all_cuts``."""
        lines = np.arange(candidates.size)
        line_size = BINS * self.classes
        bounds = cells.searchsorted(np.arange(candidates.size + 1) * line_size)
        bins = cells // self.classes
        first = bins[bounds[:-1]] % BINS
        last = bins[bounds[1:] - 1] % BINS
        cuts = _nearest_edges(
            edges,
            candidates.ravel(),
            first,
            last,
            hash_uniform(~seeds[:, None], candidates).ravel(),
        )
        left_ends = bins.searchsorted(lines * BINS + cuts, "right")
        sizes = np.column_stack(
            [left_ends - bounds[:-1], bounds[1:] - left_ends]
        ).ravel()
        indices = (cells - bins * self.classes) * len(sizes) + np.arange(
            len(sizes)
        ).repeat(sizes)
        child_counts = np.bincount(indices, rows, self.classes * len(sizes)).reshape(
            self.classes, -1
        )
        return (
            lines,
            cuts,
            child_counts[:, ::2],
            child_counts[:, ::2] + child_counts[:, 1::2],
        )

    def _all_cuts(self, cells: np.ndarray, rows: np.ndarray, lines: int) -> tuple:
        """Return a cut after each non-empty bin: histogram index, cut bin, and left and total class counts."""
        bins = cells // self.classes
        labels = cells - bins * self.classes
        is_first = np.diff(bins, prepend=-1) > 0
        bins = bins.compress(is_first)
        counts = np.zeros((self.classes, len(bins)), np.int64)
        counts.ravel()[
            labels * len(bins) + is_first.astype(np.intp).cumsum() - 1
        ] = rows
        bounds = bins.searchsorted(np.arange(lines + 1) * BINS)
        totals = np.add.reduceat(counts, bounds[:-1], axis=1)
        # Subtract each histogram's total from the first bin of the next to reset the cumulative sum.
        counts[:, bounds[1:-1]] -= totals[:, :-1]
        left = counts.cumsum(axis=1, out=counts).astype(float)
        # Place each cut midway between consecutive non-empty bins.
        cuts = (bins + np.roll(bins, -1) - 1) // 2 & (BINS - 1)
        return (
            bins // BINS,
            cuts,
            left,
            totals.astype(float).repeat(np.diff(bounds), axis=1),
        )


def _tree_seeds(recipe: Forest, part: range) -> np.ndarray:
    """Return a 64-bit seed per tree, from which all of its random draws are derived."""
    return splitmix64(splitmix64(np.array(part, np.uint64), 0), recipe.seed)


def _can_split(counts: np.ndarray, min_rows: int) -> np.ndarray:
    num_rows = counts.sum(axis=0)
    return (counts.max(axis=0) < num_rows) & (num_rows >= 2 * min_rows)


def _index_open_nodes(is_open: np.ndarray) -> np.ndarray:
    return np.where(is_open, is_open.cumsum() - 1, _CLOSED)


def _nearest_edges(
    edges: np.ndarray,
    features: np.ndarray,
    first_bin: np.ndarray,
    last_bin: np.ndarray,
    draws: np.ndarray,
) -> np.ndarray:
    """Return the index of the edge nearest to a threshold sampled uniformly by value between two bins."""
    values = edges.ravel() / 2
    offsets = features * edges.shape[1]
    low = offsets + np.minimum(first_bin, BINS - 2)
    high = np.maximum(offsets + last_bin - 1, low)
    thresholds = values.take(low) * (1 - draws) + values.take(high) * draws
    while (high - low > 1).any():
        mid = (low + high) // 2
        is_above = values.take(mid) > thresholds
        low = np.where(is_above, low, mid)
        high = np.where(is_above, mid, high)
    return (
        np.where(
            thresholds - values.take(low) <= values.take(high) - thresholds, low, high
        )
        - offsets
    )


def _gini_gain(left: np.ndarray, whole: np.ndarray, min_rows: int) -> np.ndarray:
    gains = np.empty(left.shape[1])
    for chunk in chunk_slices(len(gains)):
        total_rows = whole[:, chunk].sum(axis=0)
        left_rows = left[:, chunk].sum(axis=0)
        gain = np.square(left[:, chunk] * total_rows - whole[:, chunk] * left_rows).sum(
            axis=0
        )
        right_rows = total_rows - left_rows
        gain /= np.maximum(left_rows * right_rows * total_rows, 1)
        gains[chunk] = np.where(
            np.minimum(left_rows, right_rows) >= min_rows, gain, _NO_SPLIT
        )
    return gains


def _assemble_trees(
    tree_count: int, node_count: int, leaves: list, splits: list
) -> Trees:
    trees = Trees.of_leaves(tree_count, node_count)
    for nodes, leaf_values in leaves:
        trees.value[nodes] = leaf_values
    for nodes, left_child, feature, cut, gain in splits:
        trees.left[nodes], trees.feature[nodes] = left_child, feature
        trees.threshold[nodes], trees.value[nodes] = cut, gain
    return trees


def _draw_samples(
    recipe: Forest, block: Block, part: range
) -> tuple[Block, np.ndarray]:
    """Return the training rows and per-tree sample weights. Duplicates are sampled separately, then merged."""
    rows, inverse_indices = block.kinds or (block, None)
    if not recipe.bootstrap:
        return rows, np.tile(_downcast_counts(rows.copies[0]), (len(part), 1))
    draw_counts = np.empty((len(part), len(block)), np.uint8)
    seeds = _tree_seeds(recipe, part)[:, None]
    for chunk in chunk_slices(len(block)):
        hashes = splitmix64(block.ids[chunk], seeds)
        draw_counts[:, chunk] = take_unchecked(
            _POISSON, (hashes >> np.uint64(48)).view(np.int64)
        )
    weights = draw_counts * block.copies[0]
    if inverse_indices is not None:
        weights = np.array(
            [np.bincount(inverse_indices, tree_weights) for tree_weights in weights]
        )
    return rows, _downcast_counts(weights)


class _LargeNode(NamedTuple):
    """A large node's row indices, its tree's weights for all rows, and its histograms if already computed."""

    rows: np.ndarray
    weights: np.ndarray
    sums: np.ndarray | None = None


class ClassTally:
    """Routes one block's rows through growing trees and counts them by node, bin and class.

    A slot is the index of an open node. Large nodes (``_crowds``) cache histograms for all features. Most
    of their splits are unbalanced, so only the smaller child is counted and the larger is derived by
    histogram subtraction. Rows of all small nodes share a pool, where rows that have reached a leaf are
    assigned a sentinel slot after the last open one.
    """

    def __init__(self, recipe: Forest, block: Block, part: range):
        self._block, self._drawn = _draw_samples(recipe, block, part)
        self._classes, self._total, width = (
            recipe.classes,
            int(self._drawn.sum()),
            len(block.values),
        )
        self._cells = self._block.class_cells(recipe.classes)
        self._line = BINS * recipe.classes
        use_subtraction = width <= _MOST_FEATURES_PER_TRY * recipe.tries(width)
        self._crowd_rows = (
            max(_CROWD_ROWS, width * self._line // 4) if use_subtraction else math.inf
        )
        if len(self._block) < self._crowd_rows:
            self._crowds, pool_weights = {}, self._drawn
        else:
            roots = (
                _LargeNode(np.flatnonzero(weights > 0), weights)
                for weights in self._drawn
            )
            self._crowds, pool_weights = dict(enumerate(roots)), self._drawn[:0]
        slots, rows = pool_weights.nonzero()
        self._slots = slots.astype(np.int32)
        self._starts = rows * width
        self._weights = pool_weights[slots, rows]

    def advance(self, level: LevelSplits) -> None:
        """Apply a level's splits, routing rows to their child nodes."""
        self._advance_pool(level)
        parents, self._crowds, small_nodes = self._crowds, {}, {}
        while parents:
            for slot, child in self._children(level, *parents.popitem()):
                if slot != _CLOSED:
                    (
                        small_nodes
                        if len(child.rows) < self._crowd_rows
                        else self._crowds
                    )[slot] = child
        if small_nodes:
            slots = np.array(list(small_nodes), np.int32).repeat(
                [len(child.rows) for child in small_nodes.values()]
            )
            rows = np.concatenate([child.rows for child in small_nodes.values()])
            weights = (
                take_unchecked(child.weights, child.rows)
                for child in small_nodes.values()
            )
            self._slots = np.concatenate([self._slots, slots])
            self._starts = np.concatenate([self._starts, rows * self._cells.shape[1]])
            self._weights = np.concatenate([self._weights, *weights])

    def answer(self, candidates: np.ndarray | None) -> Counts | np.ndarray:
        """Return each open node's candidate feature histograms, or class totals if ``candidates`` is None."""
        if candidates is None:
            return self._totals()
        is_open = self._slots < len(candidates)
        if np.count_nonzero(is_open) < _COMPACTION_THRESHOLD * len(is_open):
            active = np.flatnonzero(is_open)
            self._slots, self._starts = take_unchecked(
                self._slots, active
            ), take_unchecked(self._starts, active)
            self._weights = take_unchecked(self._weights, active)
        num_candidates = candidates.shape[1]
        large_node_term = self._crowd_entries(candidates)
        size = candidates.size * self._line
        num_entries = num_candidates * len(self._slots) + len(large_node_term[0])
        terms = itertools.chain([large_node_term], self._pool_entries(candidates))
        cells, counts = _sum_by_cell(
            terms, size + num_candidates * self._line, num_entries, self._total
        )
        in_open_nodes = slice(cells.searchsorted(size))
        return Counts.of(size, cells[in_open_nodes], counts[in_open_nodes])

    def _children(
        self, level: LevelSplits, slot: int, parent: _LargeNode
    ) -> list[tuple[int, _LargeNode]]:
        """Split a large node into (slot, child) pairs. The larger child reuses the parent's histogram array."""
        rows, weights, sums = parent
        (smaller_slot, larger_slot), cut = (
            level.onward[2 * slot : 2 * slot + 2].tolist(),
            level.cut[slot],
        )
        if cut == BINS:
            return [(smaller_slot, parent)]
        in_larger = take_unchecked(self._block.values[level.feature[slot]], rows) > cut
        if 2 * np.count_nonzero(in_larger) < len(rows):
            smaller_slot, larger_slot, in_larger = larger_slot, smaller_slot, ~in_larger
        smaller = rows.compress(~in_larger)
        larger = (
            rows[in_larger]
            if len(smaller) < _SMALL_NODE_FRACTION * len(rows)
            else rows.compress(in_larger)
        )
        if sums is None or larger_slot == _CLOSED or len(larger) < self._crowd_rows:
            return [
                (smaller_slot, _LargeNode(smaller, weights)),
                (larger_slot, _LargeNode(larger, weights)),
            ]
        hist = self._histograms(smaller, weights)
        sums -= hist
        return [
            (smaller_slot, _LargeNode(smaller, weights, hist)),
            (larger_slot, _LargeNode(larger, weights, sums)),
        ]

    def _histograms(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the given rows by feature, then by bin and class."""
        width, sums = self._cells.shape[1], 0
        chunk_size = _ENTRIES_PER_CHUNK // width + self._line
        for start in range(0, max(len(rows), 1), chunk_size):
            chunk_rows = rows[start : start + chunk_size]
            cell_weights = (
                take_unchecked(weights, chunk_rows).astype(float).repeat(width)
            )
            sums = sums + np.bincount(
                take_unchecked(self._cells, chunk_rows).ravel(),
                cell_weights,
                width * self._line,
            )
        return sums.reshape(width, -1).astype(float, copy=False)

    def _crowd_entries(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty cells of the large nodes and their row counts."""
        hists = np.empty((len(self._crowds), candidates.shape[1], self._line))
        for i, (slot, node) in enumerate(self._crowds.items()):
            if node.sums is None:
                node = self._crowds[slot] = node._replace(
                    sums=self._histograms(node.rows, node.weights)
                )
            hists[i] = take_unchecked(node.sums, candidates[slot])
        nonzero = np.flatnonzero(hists > 0)
        cells_per_node = candidates.shape[1] * self._line
        offsets = (
            np.array(list(self._crowds), np.intp) - np.arange(len(hists))
        ) * cells_per_node
        return nonzero + take_unchecked(
            offsets, nonzero // cells_per_node
        ), take_unchecked(hists.ravel(), nonzero)

    def _advance_pool(self, level: LevelSplits) -> None:
        next_slots = np.append(level.onward, [_CLOSED, _CLOSED]).astype(np.int32)
        next_slots[next_slots == _CLOSED] = next_slots.max() + 1
        features = np.append(level.feature, 0)
        cuts = np.append(level.cut, BINS)
        first_right_cell = ((features * BINS + cuts + 1) * self._classes).astype(
            self._cells.dtype
        )
        for chunk in chunk_slices(len(self._slots)):
            slots = self._slots[chunk].astype(np.intp)
            is_right = self._cell_of(
                features, slots, self._starts[chunk]
            ) >= take_unchecked(first_right_cell, slots)
            slots += slots
            slots += is_right
            self._slots[chunk] = take_unchecked(next_slots, slots)

    def _pool_entries(
        self, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (cells, weights) for the pooled rows, one chunk and candidate feature at a time."""
        features = np.concatenate([candidates, np.zeros_like(candidates[:1])])
        offsets = (
            np.arange(features.size).reshape(features.shape) - features
        ) * self._line
        by_candidate = list(zip(features.T.copy(), offsets.T.copy()))
        for chunk in chunk_slices(len(self._slots)):
            slots = self._slots[chunk].astype(np.intp)
            for feature, offset in by_candidate:
                cells = take_unchecked(offset, slots)
                cells += self._cell_of(feature, slots, self._starts[chunk])
                yield cells, self._weights[chunk]

    def _totals(self) -> np.ndarray:
        block = self._block
        totals = np.zeros((self._classes, len(self._drawn) + 1))
        for chunk in chunk_slices(len(block)):
            labels = block.labels[chunk].astype(np.intp)
            cells = (
                labels * totals.shape[1] + np.arange(len(self._drawn))[:, None]
            ).ravel()
            totals += np.bincount(
                cells, self._drawn[:, chunk].ravel(), totals.size
            ).reshape(totals.shape)
            totals[:, -1] += np.bincount(labels, block.copies[0, chunk], len(totals))
        return totals

    def _cell_of(
        self, features: np.ndarray, slots: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        indices = take_unchecked(features, slots)
        indices += row_offsets
        return take_unchecked(self._cells.ravel(), indices)
