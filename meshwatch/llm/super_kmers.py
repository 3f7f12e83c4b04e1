"""Super-k-mers over words: runs of consecutive windows that share a minimiser (Li et al., 2013).

A window's minimiser is the minimum hash of its word n-grams. Identical windows have the same
minimiser, so grouping super-k-mers by minimiser co-locates them.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from meshwatch.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_starts,
)
from meshwatch.llm.words import Words, mix64, hash_ngrams

GRAM_SIZE = 6

_HEADER_DTYPE = np.dtype(
    [
        ("minimiser", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("bytes", "<i4"),
    ]
)
_DEMOTED_BIT = np.uint64(1 << 63)
_MAX_RUN_LENGTH = 256
_PREFILTER_MASK = (1 << 20) - 1


def gram_hashes(words: Words, window: int) -> np.ndarray:
    """Return a 63-bit hash of the n-gram starting at each word."""
    return hash_ngrams(words.hashes(), min(GRAM_SIZE, window)) >> 1


@dataclass(frozen=True)
class SuperKmers:
    """A batch of runs, each with a position header and its text. Empty text marks a known duplicate."""

    heads: np.ndarray
    strings: pa.Array

    @classmethod
    def cut(
        cls, doc_ids: np.ndarray, words: Words, window: int, frequent_grams: np.ndarray
    ) -> "SuperKmers":
        """Split texts into runs, using the sorted ``frequent_grams`` as minimisers only as a last resort."""
        minimisers = gram_hashes(words, window)
        minimisers[_find_hash_positions(frequent_grams, minimisers)] |= _DEMOTED_BIT
        for step in _doubling_steps(window - min(GRAM_SIZE, window) + 1):
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        window_starts = np.flatnonzero(words.remaining() >= window)
        doc_indices = offsets_to_segment_ids(words.offsets)[window_starts]
        is_run_start = run_starts(minimisers[window_starts], doc_indices)
        lengths = np.diff(np.flatnonzero(is_run_start), append=len(window_starts))
        run_offsets = np.flatnonzero(
            ranges(np.zeros_like(lengths), lengths) % _MAX_RUN_LENGTH == 0
        )
        first_words = window_starts[run_offsets]
        doc_indices = doc_indices[run_offsets]
        window_counts = np.diff(run_offsets, append=len(window_starts))

        normalized, offsets = words.single_spaced()
        content = normalized.tobytes()
        starts = offsets[first_words]
        ends = offsets[first_words + window_counts + window - 1]
        strings = pa.array(
            [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.large_binary(),
        )
        fields = (
            minimisers[first_words],
            doc_ids[doc_indices],
            first_words - words.offsets[doc_indices],
            window_counts,
            ends - starts,
        )
        return cls(np.asarray(np.rec.fromarrays(fields, _HEADER_DTYPE)), strings)

    @classmethod
    def unpack(cls, bundle: bytes) -> "SuperKmers":
        """Deserialize the runs in a compressed bundle."""
        content = np.frombuffer(zstandard.decompress(bundle), np.uint8)
        headers = np.frombuffer(
            content, _HEADER_DTYPE, int.from_bytes(content[:4], "little"), 4
        )
        return cls(
            headers,
            binary_array(
                content[4 + headers.nbytes :], lengths_to_offsets(headers["bytes"])
            ),
        )

    @classmethod
    def join(cls, parts: Iterable["SuperKmers"]) -> "SuperKmers":
        """Concatenate the runs of all parts."""
        headers, strings = zip(*((part.heads, part.strings) for part in parts))
        return cls(np.concatenate(headers), pa.concat_arrays(strings))

    def __getitem__(self, rows: np.ndarray) -> "SuperKmers":
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return SuperKmers(self.heads[rows], self.strings.take(rows))

    def settle_copies(self) -> tuple["SuperKmers", "SuperKmers"]:
        """Split into unresolved runs and known duplicates, which occur in full in an earlier document."""
        is_duplicate = _has_smaller_id_in_group(
            self.strings.dictionary_encode().indices.to_numpy(), self.heads["doc_id"]
        )
        is_duplicate |= self.heads["bytes"] == 0
        duplicates = self.heads[is_duplicate]
        return self[~is_duplicate], _merge_duplicate_runs(
            duplicates["doc_id"], duplicates["start"], duplicates["windows"]
        )

    def bundles(self, num_buckets: int) -> Iterator[tuple[int, bytes]]:
        """Yield each bucket id with its runs serialized as one compressed bundle."""
        bucket_ids = (mix64(self.heads["minimiser"]) % num_buckets).astype(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        runs = self[order]
        bucket_ids = bucket_ids[order]
        compressor = zstandard.ZstdCompressor(1)
        data, offsets = flatten_bytes(runs.strings)
        for start, end in itertools.pairwise(
            [*np.flatnonzero(run_starts(bucket_ids)).tolist(), len(order)]
        ):
            headers = runs.heads[start:end]
            strings = data[offsets[start] : offsets[end]]
            parts = len(headers).to_bytes(4, "little"), headers.tobytes(), strings
            yield bucket_ids[start], compressor.compress(b"".join(parts))

    def repeated_windows(self, window: int) -> "SuperKmers":
        """Return the windows that also occur in a document with a smaller id, as known duplicates."""
        minimisers = self.heads["minimiser"]
        doc_ids = self.heads["doc_id"]
        shared_minimisers = minimisers[
            _has_smaller_id_in_group(
                np.unique(minimisers, return_inverse=True)[1], doc_ids
            )
        ]
        runs = self[np.isin(minimisers, shared_minimisers)]
        encoded = runs.strings.dictionary_encode()
        words = Words.of(*flatten_bytes(encoded.dictionary))
        window_counts = runs.heads["windows"]
        ranks = _window_ranks(words, window)[
            ranges(words.offsets[encoded.indices.to_numpy()], window_counts)
        ]
        doc_ids = np.repeat(runs.heads["doc_id"], window_counts)
        is_duplicate = _has_smaller_id_in_group(ranks, doc_ids)
        starts = ranges(runs.heads["start"], window_counts)[is_duplicate]
        return _merge_duplicate_runs(
            doc_ids[is_duplicate], starts, np.ones_like(starts)
        )


def _window_ranks(words: Words, window: int) -> np.ndarray:
    """Rank windows by prefix doubling. Two windows share a rank if and only if their words match."""
    word_strings = binary_array(words.data, np.append(words.starts, len(words.data)))
    ranks = word_strings.dictionary_encode().indices.to_numpy().astype(np.int64)
    for step in _doubling_steps(window):
        ranks = np.unique(
            ranks[:-step] * len(words) + ranks[step:], return_inverse=True
        )[1]
    return ranks


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from length 1 to ``width``, at most doubling it each step."""
    covered = 1
    while step := min(covered, width - covered):
        yield step
        covered += step


def _has_smaller_id_in_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose group contains a smaller document id. Group ids must be small integers."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[group_ids]


def _merge_duplicate_runs(
    doc_ids: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
) -> SuperKmers:
    """Merge adjacent duplicates into runs with empty text. Any bucket works, so they are bucketed by document id."""
    window_offsets = lengths_to_offsets(window_counts)
    first_indices = np.flatnonzero(run_starts(doc_ids, starts - window_offsets[:-1]))
    merged_counts = np.diff(window_offsets[first_indices], append=window_offsets[-1])
    fields = (
        mix64(doc_ids[first_indices]),
        doc_ids[first_indices],
        starts[first_indices],
        merged_counts,
        np.zeros_like(merged_counts),
    )
    return SuperKmers(
        np.asarray(np.rec.fromarrays(fields, _HEADER_DTYPE)),
        pa.array([b""] * len(first_indices), pa.large_binary()),
    )


def _find_hash_positions(targets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes present in the sorted ``targets``. A low-bit prefilter avoids most searches."""
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[targets & _PREFILTER_MASK] = True
    candidates = np.flatnonzero(prefilter[hashes.view(np.int64) & _PREFILTER_MASK])
    return candidates[
        targets.take(np.searchsorted(targets, hashes[candidates]), mode="clip")
        == hashes[candidates]
    ]
