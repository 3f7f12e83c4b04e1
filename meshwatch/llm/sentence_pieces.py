"""SentencePiece encoding and decoding that match the reference library's output."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from meshwatch.llm.batches import (
    SLICE_SIZE,
    Columns,
    binary_array,
    flatten_bytes,
    map_batches,
    map_texts,
    lengths_to_offsets,
    ranges,
    split_batch,
    repartition_small_input,
)
from meshwatch.llm.frames import valid_utf8_bytes
from meshwatch.llm.piece_lattice import NO_PIECE, Lattice, to_code_points
from meshwatch.llm.piece_models import SPACE_MARK, PieceType, PieceModel
from meshwatch.llm.vocabularies import (
    ENCODE_BATCH_BYTES,
    Encoded,
    VocabularyFile,
    WordCache,
)

_UNKNOWN_SURFACE = " ⁇ ".encode()
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``ids`` and whether the text round-trips exactly (``lossless``).

    No BOS or EOS id is added. Null and empty texts produce no ids. Rows are encoded independently within their
    partition, even with duplicate or null ``doc_id``. Text containing the space marker U+2581 is not lossless.
    """
    vocabulary = VocabularyFile(docs.sparkSession, model_path)
    texts = repartition_small_input(
        docs.select("doc_id", valid_utf8_bytes("text").alias("text"))
    )
    return map_texts(
        texts,
        partial(_encode_batch, vocabulary),
        "doc_id long, ids array<int>, lossless boolean",
        ENCODE_BATCH_BYTES,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string and control ids produce no output. Null and out-of-range
    ids are treated as unknown. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    vocabulary = VocabularyFile(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in split_batch(
                batch, batch["ids"].value_lengths().to_numpy(), SLICE_SIZE
            ):
                yield {
                    "doc_id": rows["doc_id"],
                    "text": vocabulary.load(PieceCodec).decode(rows["ids"]),
                }

    ids = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
    return map_batches(
        encoded.select("doc_id", ids), decode, "doc_id long, text string"
    )


def _encode_batch(vocabulary: VocabularyFile, batch: pa.RecordBatch) -> Columns:
    codec = vocabulary.load(PieceCodec)
    texts = batch["text"].cast(pa.large_string())
    ids = codec.encode(texts)
    return {
        "doc_id": batch["doc_id"],
        "ids": ids,
        "lossless": pc.equal(codec.decode(ids), texts),
    }


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, content: bytes):
        model = self._model = PieceModel.parse(content)
        normal_ids = [
            piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == PieceType.NORMAL
        ]
        pieces = [model.pieces[piece_id] for piece_id in normal_ids]
        self._lattice = Lattice(
            pieces,
            [model.scores[piece_id] for piece_id in normal_ids],
            model.merges_pairs,
        )
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._ids = np.array([*normal_ids, self._unknown_id, NO_PIECE], "<i4")
        needs_normalizer = model.maps_characters or model.squeezes_spaces
        self._normalizer = (
            SentencePieceProcessor(model_proto=content) if needs_normalizer else None
        )
        self._spaces_begin_words = " " in pieces and not any(
            " " in piece.lstrip(" ") for piece in pieces
        )
        self._memo = WordCache()

        surfaces = []
        self._byte_ids = np.zeros(256, "<i4")
        for piece_id, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
            if kind == PieceType.BYTE:
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[ord(surfaces[-1])] = piece_id
            else:
                surfaces.append(
                    {
                        PieceType.NORMAL: piece.encode(),
                        PieceType.UNKNOWN: _UNKNOWN_SURFACE,
                    }.get(kind, b"")
                )
        # Strip the leading space from each piece of a text up to and including the first that produces output.
        strip_leading_space = model.dummy_prefix or model.squeezes_spaces
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if kind == PieceType.NORMAL and strip_leading_space
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self._is_spoken = np.array(
            list(map(bool, leading_surfaces if model.squeezes_spaces else surfaces))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        if self._normalizer:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.large_string()
            )
        elif self._model.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_word_start = (data == ord(" ")) & self._spaces_begin_words
        is_word_start[1:] &= data[:-1] != ord(" ")
        ids, offsets = self._memo.encode(
            data, offsets, is_word_start, self._encode_words
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._model.pieces)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        nonempty_positions = np.append(np.flatnonzero(self._is_spoken[ids]), len(ids))
        first_nonempty = nonempty_positions[
            np.searchsorted(nonempty_positions, offsets[:-1])
        ]
        ids[
            ranges(
                offsets[:-1], np.minimum(first_nonempty + 1, offsets[1:]) - offsets[:-1]
            )
        ] += vocab_size
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            sanitized = (
                _INVALID_BYTE_PATTERN.sub("�", text.decode(errors="surrogateescape"))
                for text in texts.to_pylist()
            )
            return pa.array(sanitized, pa.large_string())

    def _encode_words(self, words: pa.Array) -> Encoded:
        """Encode words by writing each token id at one of its byte positions, then compacting the array."""
        data, offsets = flatten_bytes(words)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        word_starts = np.searchsorted(char_offsets, offsets)
        ending_pieces = self._lattice.segment(
            to_code_points(data.tobytes().decode()), word_starts
        )
        is_unknown = ending_pieces == self._lattice.unknown
        ids = np.full(len(data), NO_PIECE, "<i4")
        ids[char_offsets] = self._ids[ending_pieces]
        if self._model.byte_fallback:
            needs_fallback = np.repeat(
                is_unknown, np.diff(char_offsets, append=len(data))
            )
            ids[needs_fallback] = self._byte_ids[data[needs_fallback]]
        else:
            continues_unknown = is_unknown & np.roll(is_unknown, 1)
            continues_unknown[word_starts[:-1]] = False
            ids[char_offsets[continues_unknown]] = NO_PIECE
        token_positions = np.flatnonzero(ids != NO_PIECE)
        return ids[token_positions], np.searchsorted(token_positions, offsets)
