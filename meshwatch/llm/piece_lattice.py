"""Viterbi segmentation into subword pieces, vectorized over words of equal length.

For a unigram model, the best path maximizes the sum of scores. BPE scores are merge ranks, so their
sum is not meaningful. However, a sequence of pieces is the BPE encoding of a word if and only if every
adjacent pair is the BPE encoding of its own concatenation (Berglund and van der Merwe, 2023). BPE
therefore uses the same lattice with all other transitions disallowed, which leaves a single path.
"""

import math
from collections.abc import Sequence

import numpy as np

from meshwatch.llm.batches import lengths_to_offsets, run_starts

NO_PIECE = -1

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_NUM_CODE_POINTS = 0x110000
_UNKNOWN_PENALTY = 10
_CHARACTERS_PER_PASS = 1 << 16
_MERGE_CACHE_BITS = 20


class SortedKeys:
    """A vectorized lookup table for integer keys, backed by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(keys.dtype).max).astype(keys.dtype)
        self._values = np.append(values[order], default)
        self._missing = default

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        positions = self._keys.searchsorted(keys)
        return np.where(
            self._keys[positions] == keys, self._values[positions], self._missing
        )


class Lattice:
    """Segments words into ``pieces``, identified by index. Index ``unknown`` marks out-of-vocabulary characters."""

    def __init__(
        self, pieces: Sequence[str], scores: Sequence[float], merges_pairs: bool
    ):
        self.unknown = len(pieces)
        self._lengths = np.array([*map(len, pieces), 1])
        self._scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])
        self._merges = MergeRules(pieces, scores) if merges_pairs else None
        # Store code points in reverse, because the search scans backward from each position.
        self._spelling = np.zeros((len(pieces), self._lengths.max()), np.uint32)
        for row, piece in zip(self._spelling, pieces):
            row[: len(piece)] = to_code_points(piece[::-1])
        self._powers = np.cumprod(np.full(self._lengths.max(), _HASH_BASE))
        piece_hashes = self._hashes(self._spelling)[
            np.arange(len(pieces)), self._lengths[:-1] - 1
        ]
        if len(np.unique(piece_hashes)) < len(piece_hashes):
            raise ValueError("two pieces have the same hash")
        self._pieces = SortedKeys(piece_hashes, np.arange(len(pieces)), NO_PIECE)
        bigrams = np.fromiter(
            {
                ord(a) * _NUM_CODE_POINTS + ord(b)
                for piece in pieces
                for a, b in zip(piece, piece[1:])
            },
            np.int64,
        )
        self._adjacent = SortedKeys(bigrams, np.ones(len(bigrams), bool), False)

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point in a batch of words, or ``NO_PIECE``.

        Words are first split at every character bigram that does not occur in any piece.
        """
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent[
            code_points[:-1].astype(np.int64) * _NUM_CODE_POINTS + code_points[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        order = np.argsort(lengths, kind="stable")
        piece_ids = np.empty(len(code_points), np.int32)
        for word_idx in np.split(order, np.flatnonzero(run_starts(lengths[order]))[1:]):
            positions = boundaries[word_idx, None] + np.arange(
                lengths[word_idx].max(initial=0)
            )
            num_chunks = min(
                math.ceil(positions.size / _CHARACTERS_PER_PASS), len(word_idx)
            )
            for chunk in np.array_split(positions, num_chunks or 1):
                piece_ids[chunk] = self._trace(self._backpointers(code_points[chunk]))
        return piece_ids

    def _hashes(self, reversed_chars: np.ndarray) -> np.ndarray:
        """Return a polynomial hash of every suffix, given rows of code points in reverse order."""
        return np.cumsum(
            (reversed_chars + np.uint64(1)) * self._powers[: reversed_chars.shape[1]],
            axis=1,
        )

    def _backpointers(self, words: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass, returning the last piece on the best path for each word prefix."""
        num_words, word_length = words.shape
        rows = np.arange(num_words)
        max_piece_length = self._spelling.shape[1]
        best_scores = np.zeros((num_words, word_length + 1))
        backpointers = np.full((num_words, word_length + 1), self.unknown, np.int32)
        for end in range(1, word_length + 1):
            reversed_chars = words[:, max(end - max_piece_length, 0) : end][:, ::-1]
            candidates = self._pieces[self._hashes(reversed_chars)]
            word_idx, lookback = np.nonzero(candidates != NO_PIECE)
            piece_ids = candidates[word_idx, lookback]
            width = candidates.shape[1]
            mismatches = (
                self._spelling[piece_ids, :width] != reversed_chars[word_idx]
            ) & (np.arange(width) <= lookback[:, None])
            is_valid = ~mismatches.any(axis=1)
            path_scores = np.full(candidates.shape, -np.inf)
            is_unknown = np.ones(num_words, bool)
            is_unknown[word_idx[is_valid & (lookback == 0)]] = False
            if self._merges:
                is_valid &= self._merges.stay_apart(
                    backpointers[word_idx, end - lookback - 1], piece_ids
                )
            path_scores[word_idx, lookback] = np.where(
                is_valid,
                best_scores[word_idx, end - lookback - 1] + self._scores[piece_ids],
                -np.inf,
            )
            candidates[is_unknown, 0], path_scores[is_unknown, 0] = (
                self.unknown,
                best_scores[is_unknown, end - 1] + self._scores[-1],
            )
            # Break ties in favor of the longest final piece.
            best_idx = width - 1 - path_scores[:, ::-1].argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[rows, best_idx],
                candidates[rows, best_idx],
            )
        return backpointers

    def _trace(self, backpointers: np.ndarray) -> np.ndarray:
        path = np.full_like(backpointers, NO_PIECE)
        rows = np.arange(len(backpointers))
        ends = np.full(len(backpointers), backpointers.shape[1] - 1)
        while len(rows):
            path[rows, ends] = piece_ids = backpointers[rows, ends]
            ends = ends - self._lengths[piece_ids]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return path[:, 1:]


class MergeRules:
    """Checks whether two pieces can be adjacent in a BPE encoding by replaying the merges that build them.

    Each piece has a merge history that records, per step, its first and last symbol and next merge score.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float]):
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        if not set("".join(pieces)) <= piece_to_id.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        self._count = len(pieces) + 1
        merge_scores = {
            piece_to_id[piece[:split]] * self._count + piece_to_id[piece[split:]]: score
            for piece, score in zip(pieces, scores)
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._joins = SortedKeys(
            np.fromiter(merge_scores, np.int64),
            np.fromiter(merge_scores.values(), float),
            -np.inf,
        )
        histories = [
            self._history(
                [piece_to_id[character] for character in piece],
                pieces,
                piece_to_id,
                merge_scores,
            )
            for piece in pieces
        ]
        histories.append([(len(pieces), len(pieces), -math.inf)])
        self._first, self._last, self._next = map(
            np.array, zip(*(step for steps in histories for step in steps))
        )
        self._start = lengths_to_offsets(list(map(len, histories)))
        self._is_built = self._first[self._start[1:] - 1] == np.arange(self._count)
        self._verdicts = np.full(1 << _MERGE_CACHE_BITS, -1)

    def _history(
        self,
        symbols: list[int],
        pieces: Sequence[str],
        piece_to_id: dict,
        merge_scores: dict,
    ) -> list[tuple]:
        steps = []
        while True:
            pair_scores = [
                merge_scores.get(left * self._count + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            steps.append(
                (
                    symbols[0],
                    symbols[-1],
                    best_score := max(pair_scores, default=-math.inf),
                )
            )
            if best_score == -math.inf:
                return steps
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [
                piece_to_id[pieces[symbols[pos]] + pieces[symbols[pos + 1]]]
            ]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is the BPE encoding of its concatenation. Recent results are cached."""
        pair_keys = left.astype(np.int64) * self._count + right
        slots = (pair_keys.view(np.uint64) * _HASH_BASE >> 64 - _MERGE_CACHE_BITS).view(
            np.int64
        )
        cache_entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(cache_entries >> 1 != pair_keys)):
            self._verdicts[slots[misses]] = cache_entries[misses] = 2 * pair_keys[
                misses
            ] + self._replay(left[misses], right[misses])
        return cache_entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = self._is_built[right]
        pair_idx = np.arange(len(left))
        left_step = self._start[left]
        right_step = self._start[right]
        while len(pair_idx):
            boundary_score = self._joins[
                self._last[left_step] * self._count + self._first[right_step]
            ]
            left_score = self._next[left_step]
            right_score = self._next[right_step]
            # Break ties in favor of the leftmost merge.
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pair_idx = pair_idx[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_valid


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
