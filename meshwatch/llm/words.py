"""Split batches of text into words and compute 64-bit hashes of words and n-grams."""

from dataclasses import dataclass

import numpy as np

from meshwatch.llm.batches import lengths_to_offsets, offsets_to_segment_ids, sums

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_ranges = np.flatnonzero(lengths > 8)
    lane_offsets = lengths_to_offsets((lengths[long_ranges] - 1) // 8)
    segment_ids = offsets_to_segment_ids(lane_offsets)
    range_ids = long_ranges[segment_ids]
    byte_offsets = 8 * (np.arange(lane_offsets[-1]) - lane_offsets[segment_ids] + 1)
    tail = (
        uint64_view[starts[range_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - byte_offsets, 8)]
    )
    hashes[long_ranges] += sums(mix64(tail ^ mix64(byte_offsets)), lane_offsets)
    return mix64(hashes + lengths.view(np.uint64))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, padding with zeros past the end."""
    result = hashes.copy()
    for offset in range(1, n):
        result *= _GOLDEN_GAMMA
        result[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return mix64(result)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word i is ``data[starts[i]:ends[i]]``. Text t contains the words in ``range(offsets[t], offsets[t + 1])``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Split concatenated texts on ASCII whitespace (space, and tab through carriage return)."""
        is_word = (data != 32) & (data - np.uint8(9) > 4)
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = is_word[:-1] & is_word[1:]
        is_mid_word[text_offsets] = False
        starts = np.flatnonzero(is_word & ~is_mid_word[:-1])
        ends = np.flatnonzero(is_word & ~is_mid_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate all words with a space after each, and return the bytes and word offsets."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word = np.ones(offsets[-1], bool)
        is_word[offsets[1:] - 1] = False
        normalized = np.full(offsets[-1], 32, np.uint8)
        normalized[is_word] = self.data[
            (self.data != 32) & (self.data - np.uint8(9) > 4)
        ]
        return normalized, offsets
