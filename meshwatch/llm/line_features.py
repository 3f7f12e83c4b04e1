"""Language-independent, line-level text features. Lines without words are skipped."""

import string

import numpy as np
import pyarrow as pa

from meshwatch.llm.batches import (
    flatten_bytes,
    offsets_to_segment_ids,
    run_starts,
    sums,
)
from meshwatch.llm.words import Words, mix64, hash_ngrams

_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SHOUT, _SYMBOL, _NON_ASCII, _SPACE = range(9)
_BYTE_CLASSES = np.array([_SYMBOL] * 128 + [_NON_ASCII] * 128, np.uint8)
for _kind, _characters in {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".?",
    _PAUSE: ",;:'\"()-",
    _SHOUT: "!",
    _SPACE: string.whitespace,
}.items():
    _BYTE_CLASSES[list(_characters.encode())] = _kind

FEATURE_NAMES = (
    "lower_case",
    "upper_case",
    "digits",
    "full_stops",
    "other_punctuation",
    "exclamations",
    "symbols",
    "non_ascii",
    "spaces",
    "line_length",
    "text_length",
    "word_length",
    "short_words",
    "long_words",
    "capitalised_words",
    "words_without_initial_letter",
    "doubled_words",
    "repeated_trigrams",
    "repeated_line",
    "starts_with_capital",
    "ends_sentence",
)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, each line's size in bytes, and each text's row offset.

    The matrix has one row per line and one column per entry of ``FEATURE_NAMES``, with values in [0, 1].
    """
    data, text_offsets = flatten_bytes(texts)
    words = Words.of(data, text_offsets)
    text_ids = offsets_to_segment_ids(words.offsets)
    line_bounds = np.union1d(text_offsets, np.flatnonzero(data == ord("\n")) + 1)
    word_offsets = np.searchsorted(words.starts, line_bounds)
    non_empty = np.flatnonzero(np.diff(word_offsets))
    line_offsets = np.append(word_offsets[non_empty], len(words))
    first_word = line_offsets[:-1]
    last_word = line_offsets[1:] - 1
    word_counts = np.diff(line_offsets)
    line_sizes = np.diff(line_bounds)[non_empty]

    byte_classes = _BYTE_CLASSES[data]
    num_classes = _SPACE + 1
    class_counts = np.bincount(
        offsets_to_segment_ids(line_bounds) * num_classes + byte_classes,
        minlength=len(line_bounds) * num_classes,
    ).reshape(-1, num_classes)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    initial_classes = byte_classes[words.starts]
    word_features = (
        np.minimum(word_lengths, 12) / 12,
        word_lengths <= 3,
        word_lengths > 20,
        initial_classes == _UPPER,
        (initial_classes >= _DIGIT) & (initial_classes <= _SYMBOL),
        ~run_starts(hashes, text_ids),
        _is_repeated_in_text(hash_ngrams(hashes, 3), text_ids, words.remaining() >= 3),
    )
    features = np.column_stack(
        [
            class_counts[non_empty] / line_sizes[:, None],
            np.minimum(np.log(word_counts) / 6, 1),
            np.minimum(np.log(words.counts[text_ids[first_word]]) / 6, 1),
            *(
                np.add.reduceat(values, first_word, dtype=float) / word_counts
                for values in word_features
            ),
            _is_repeated_in_text(
                sums(hashes, line_offsets), text_ids[first_word], word_counts > 0
            ),
            initial_classes[first_word] == _UPPER,
            byte_classes[words.ends[last_word] - 1] == _STOP,
        ]
    )
    return features, line_sizes, np.searchsorted(first_word, words.offsets)


def _is_repeated_in_text(
    hashes: np.ndarray, text_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Flag hashes that occur more than once in the same text, considering only those selected by ``mask``."""
    _, inverse, counts = np.unique(
        (hashes ^ mix64(text_ids))[mask], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[mask] = counts[inverse] > 1
    return is_repeated
