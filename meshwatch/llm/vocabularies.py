"""Broadcast tokenizer files to executors and encode text with a per-word token cache."""

import hashlib
import itertools
import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meshwatch.llm.batches import binary_array, flatten_bytes, lengths_to_offsets
from meshwatch.llm.words import hash_byte_ranges
from meshwatch.llm.workers import kept
from meshwatch.sources import files

# The concatenated token ids of a batch of texts, and each text's offset into them.
Encoded = tuple[np.ndarray, np.ndarray]

# How many bytes of text a task encodes at a time.
ENCODE_BATCH_BYTES = 2 << 20

_MAX_FILE_BYTES = 64 << 20
_CACHE_BYTES = 48 << 20
_CACHE_SLOTS = 1 << 22
_WORDS_PER_CALL = 64


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{name}"


class VocabularyFile:
    """A tokenizer file of at most 64 MB, broadcast so that executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        content = (
            files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
        )
        if len(content) > _MAX_FILE_BYTES:
            raise ValueError(
                f"{path} has {len(content)} bytes, too many for a tokenizer"
            )
        self._digest = hashlib.sha256(content).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def load[Built](self, factory: Callable[[bytes], Built]) -> Built:
        """Call ``factory`` on the file contents and cache the result on the worker for later tasks."""
        return kept((self._digest, factory), lambda: factory(self._content.value))


class WordCache:
    """A size-bounded cache of token ids per word, stored in flat arrays.

    Each hash slot points to one cached word. Lookups compare bytes to detect collisions.
    """

    def __init__(self):
        self._forget()

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        encode_fn: Callable[[pa.Array], Encoded],
    ) -> Encoded:
        """Encode texts, calling ``encode_fn`` on cache misses.

        Splitting before the positions marked in ``split_mask`` must not change the token ids.
        """
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        boundaries = np.flatnonzero(split_mask)
        dict_array = binary_array(data, boundaries).dictionary_encode()
        word_bytes, word_offsets = flatten_bytes(words := dict_array.dictionary)
        slots = (
            hash_byte_ranges(word_bytes, word_offsets[:-1], word_offsets[1:])
            % _CACHE_SLOTS
        ).astype(np.intp)
        cache_indices = self._places[slots]
        if len(
            misses := np.flatnonzero(
                pc.not_equal(self._words.take(cache_indices), words)
            )
        ):
            new_words = words.take(misses)
            new_ids = binary_array(*encode_fn(new_words))
            self._places[slots[misses]] = cache_indices[misses] = len(
                self._words
            ) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ids, id_offsets = flatten_bytes(
            self._ids.take(cache_indices).take(dict_array.indices)
        )
        return ids.view("<i4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _forget(self) -> None:
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._places = np.zeros(_CACHE_SLOTS, np.int32)


class JsonTokenizer:
    """A tokenizer loaded from ``tokenizers`` JSON, without special token insertion, truncation or padding.

    ``splits_locally`` is true for plain byte-level tokenizers, whose regex splits text into
    pre-tokens that are encoded independently. No match extends from a letter to a non-letter, from a
    digit to a non-digit or from non-whitespace into whitespace, and the regex has no lookbehind.
    These positions are therefore token boundaries regardless of context.
    """

    def __init__(self, content: bytes):
        # Disable parallelism by default because each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        spec = json.loads(content) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens") or []
        self.library = Tokenizer.from_str(json.dumps(spec))
        self.special_strings = [token["content"] for token in added_tokens]
        self.splits_locally = (
            not spec.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                token.get(flag)
                for token in added_tokens
                for flag in ("lstrip", "rstrip", "single_word")
            )
            and not any(map(str.isspace, "".join(self.special_strings)))
            and all(
                self.library.token_to_id(byte) is not None
                for byte in ByteLevel.alphabet()
            )
        )
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode texts, which must be valid UTF-8."""
        data, offsets = flatten_bytes(texts)
        return self._memo.encode(data, offsets, self._cuts(data), self._encode_words)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark split points: spaces and line feeds after visible ASCII or a two-byte character above U+00BF."""
        split_mask = np.zeros(len(data), bool)
        if self.splits_locally:
            split_mask[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
            split_mask[2:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
            split_mask &= (data == ord(" ")) | (data == ord("\n"))
        return split_mask

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode words, concatenating those that can be split again to reduce expensive tokenizer calls."""
        data, offsets = flatten_bytes(words)
        is_boundary = np.concatenate([[True], ~self._cuts(data)[offsets[1:-1]], [True]])
        is_boundary[::_WORDS_PER_CALL] = True
        texts = (
            binary_array(data, offsets[is_boundary]).cast(pa.large_string()).to_pylist()
        )
        id_lists = [
            self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), "<i4")
        if not self.splits_locally:
            return ids, lengths_to_offsets(list(map(len, id_lists)))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        lengths = {
            token_id: len(token)
            for token, token_id in self.library.get_vocab(False).items()
        }
        for token_id, token in self.library.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )
