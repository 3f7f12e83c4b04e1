"""Shingle sets and their MinHash half-keys for tensored LSH banding (Andoni and Indyk, 2006)."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meshwatch.llm.batches import (
    Columns,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_starts,
    sums,
)
from meshwatch.llm.words import Words, mix64, hash_ngrams


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for near-duplicate detection.

    Documents are near-duplicates if their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent.

    A half-key combines ``rows`` MinHash values, and each pair of half-keys is the key of one LSH table.
    So m half-keys give m(m-1)/2 tables: by default, 72 values give 276 tables with six values per key.
    m is chosen so that the false negative probability for a pair at the threshold is at most ``miss``.
    """

    words: int = 5
    percent: int = 80
    rows: int = 3
    miss: float = 1e-6

    def __post_init__(self):
        if (
            min(self.words, self.rows) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def half_keys(self) -> int:
        """The fewest half-keys for which two or more match with probability >= ``1 - miss`` at the threshold."""
        match_prob = (self.percent / 100) ** self.rows
        miss_probs = (
            (m, (1 - match_prob) ** (m - 1) * (1 + (m - 1) * match_prob))
            for m in itertools.count(2)
        )
        return next(m for m, miss_prob in miss_probs if miss_prob <= self.miss)

    def shingle_sets(self, batch: pa.RecordBatch) -> Columns:
        """Return each ``doc_id`` with its distinct ``shingles`` as sorted 64-bit hashes."""
        shingles, offsets = self._shingles(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "shingles": pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64)),
        }

    def signatures(self, batch: pa.RecordBatch) -> Columns:
        """Return ``doc_id``, ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and ``half_keys``."""
        shingles, offsets = self._shingles(batch["text"])
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        multipliers = (mix64(np.arange(self.half_keys * self.rows)) | 1).astype(
            np.uint32
        )
        keys = np.zeros((batch.num_rows, self.half_keys), np.uint64)
        for row in multipliers.reshape(self.rows, -1):
            minhashes = [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), offsets[non_empty]
                )
                for multiplier in row
            ]
            keys[non_empty] = mix64(keys[non_empty] + np.column_stack(minhashes))
        fingerprints = np.column_stack(
            [sums(shingles, offsets), sums(mix64(shingles), offsets)]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "fingerprint": [fingerprint.tobytes() for fingerprint in fingerprints],
            "half_keys": pa.FixedSizeListArray.from_arrays(
                keys.view(np.int64).ravel(), self.half_keys
            ),
        }

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_upper = data - np.uint8(ord("A")) < 26
        words = Words.of(data + is_upper * np.uint8(32), text_offsets)
        # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
        positions = (
            np.arange(len(words)) + offsets_to_segment_ids(words.offsets) * self.words
        )
        padded = np.zeros(len(words) + len(texts) * self.words, np.uint64)
        padded[positions] = words.hashes()
        is_start = words.remaining() >= np.repeat(
            np.minimum(words.counts, self.words), words.counts
        )
        shingles = hash_ngrams(padded, self.words)[positions[is_start]]
        offsets = lengths_to_offsets(sums(is_start, words.offsets))
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = run_starts(shingles, offsets_to_segment_ids(offsets))
        return shingles[distinct], lengths_to_offsets(sums(distinct, offsets))
