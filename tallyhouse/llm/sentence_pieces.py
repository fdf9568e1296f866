"""Encode documents as SentencePiece token ids and decode them back to text.

Each task deduplicates the words in a block of texts and encodes them in batches of equal length
(see ``piece_viterbi``). The ids match those of the SentencePiece library, which is used only to
parse the model file and normalise text. No shuffle is needed.
"""

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import (
    apply_arrow_udf,
    restore_rows,
    spread,
    row_struct,
    text_or_empty,
)
from tallyhouse.llm.piece_viterbi import NO_PIECE, PieceViterbi

# The marker that SentencePiece uses for a space.
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

_BLOCK_BYTES = 6 * 2**20
_BATCH_CHARACTERS = 2**16
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class PieceCodec:
    """A SentencePiece codec for executors: the Viterbi segmenter and each id's decoded bytes.

    ``byte_ids`` are the byte fallback ids for unknown characters, if the model has them.
    """

    model_file: bytes
    viterbi: PieceViterbi
    surfaces: pa.Array
    byte_ids: np.ndarray | None
    adds_space: bool

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        blocks = arrays.rebatch_by_size(
            [pa.record_batch({"text": texts})], _BLOCK_BYTES
        )
        return pa.concat_arrays([self._encode_block(block["text"]) for block in blocks])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        starts = range(0, len(token_ids), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                self._decode_block(token_ids.slice(start, _DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_file)

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        normalised = [self._normaliser.normalize(text) for text in texts.to_pylist()]
        words = _split_before_spaces(pa.array(normalised, pa.large_string()))
        encoded = self._encode_words(words.distinct).take(words.codes)
        n_tokens = arrays.segment_sums(
            pc.list_value_length(encoded).to_numpy(), words.lengths
        )
        return pa.ListArray.from_arrays(
            arrays.segment_offsets(n_tokens), encoded.flatten()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, n_bytes = arrays.utf8_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_word_start = arrays.segment_positions(pc.utf8_length(words).to_numpy()) == 0

        # Split words wherever no piece can span two adjacent characters, to keep segments short.
        is_segment_start = is_word_start.copy()
        is_segment_start[1:] |= ~self.viterbi.can_join(code_points)
        starts = np.flatnonzero(is_segment_start)
        lengths = np.diff(starts, append=len(code_points))
        length_order = np.argsort(lengths, kind="stable")

        pieces = np.empty(len(code_points), np.int32)
        for length, group in arrays.iter_runs(lengths[length_order]):
            group_starts = starts[length_order[group]]
            batch_size = _BATCH_CHARACTERS // length + 1
            for offset in range(0, len(group_starts), batch_size):
                positions = (
                    group_starts[offset : offset + batch_size]
                    + np.arange(length)[:, None]
                )
                pieces[positions] = self.viterbi.best_paths(code_points[positions])

        is_unknown = pieces == self.viterbi.unknown
        pieces[is_unknown & np.roll(is_unknown, 1) & ~is_word_start] = NO_PIECE
        is_char_start = data & 0xC0 != 0x80
        ids = np.full(len(data), NO_PIECE, np.int32)
        ids[is_char_start] = pieces
        if self.byte_ids is not None:
            needs_byte_fallback = is_unknown[np.cumsum(is_char_start) - 1]
            ids[needs_byte_fallback] = self.byte_ids[data[needs_byte_fallback]]
        n_ids = arrays.segment_sums(ids != NO_PIECE, n_bytes)
        return pa.ListArray.from_arrays(
            arrays.segment_offsets(n_ids), ids[ids != NO_PIECE]
        )

    def _decode_block(self, token_ids: pa.Array) -> pa.Array:
        data, sizes = arrays.utf8_bytes(
            self.surfaces.take(token_ids.flatten()).fill_null(b"")
        )
        n_tokens = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        offsets = arrays.segment_offsets(arrays.segment_sums(sizes, n_tokens))
        dummy_prefix = " " if self.adds_space else ""
        texts = [
            data[start:end]
            .tobytes()
            .decode(errors="replace")
            .removeprefix(dummy_prefix)
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(texts, pa.string())


def load_codec(model_path: str) -> PieceCodec:
    """Load a unigram or BPE model from a file on the driver. Executors do not need the file."""
    model_bytes = Path(model_path).read_bytes()
    model = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    pieces = {}
    byte_ids = np.zeros(256, np.int32)
    surfaces = []
    for piece_id, entry in enumerate(model.pieces):
        surface = b""
        if entry.type == piece_types.NORMAL:
            pieces[entry.piece], surface = (
                piece_id,
                entry.piece.replace(SPACE, " ").encode(),
            )
        elif entry.type == piece_types.BYTE:
            surface = bytes([int(entry.piece[1:-1], 16)])
            byte_ids[surface[0]] = piece_id
        elif entry.type == piece_types.UNKNOWN:
            unknown_id = piece_id
            surface = model.trainer_spec.unk_surface.encode()
        elif entry.type != piece_types.CONTROL:
            raise ValueError(
                f"User-defined and unused pieces are not supported: {entry.piece!r}"
            )
        surfaces.append(surface)

    model_type = model.trainer_spec.model_type
    if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("Pieces that span words are not supported")
    is_bpe = model_type == TrainerSpec.BPE
    if is_bpe and not pieces.keys() >= set("".join(pieces)):
        raise ValueError("Every character of a BPE piece must be a piece itself")
    return PieceCodec(
        model_bytes,
        PieceViterbi(
            pieces, [entry.score for entry in model.pieces], unknown_id, is_bpe
        ),
        pa.array(surfaces, pa.large_binary()),
        byte_ids if model.trainer_spec.byte_fallback else None,
        model.normalizer_spec.add_dummy_prefix,
    )


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return all columns of ``docs``, plus ``token_ids``, ``n_tokens`` and ``round_trips``.

    The ids are decoded in the same pass, and ``round_trips`` is true if that reproduces the text.
    No BOS or EOS tokens are added, so an empty or null text has no tokens. Special token names in
    the input are treated as plain text.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        is_exact = pc.equal(codec.decode(ids), texts)
        return pa.StructArray.from_arrays([ids, is_exact], ["ids", "exact"])

    encoded = apply_arrow_udf(
        encode_and_verify, text_or_empty(), "struct<ids: array<int>, exact: boolean>"
    )
    return restore_rows(
        spread(docs).select(row_struct(), encoded.alias("encoded")),
        token_ids=col("encoded.ids"),
        n_tokens=size("encoded.ids").cast("bigint"),
        round_trips=col("encoded.exact"),
    )


def decode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return all columns of ``docs``, plus the ``text`` decoded from ``token_ids``.

    A null list decodes to an empty string, null ids and control tokens are skipped, and invalid
    UTF-8 becomes U+FFFD. With byte fallback and no normalisation the round trip is lossless, except
    that the format cannot distinguish ``SPACE`` from a space.
    """
    return docs.withColumn(
        "text", apply_arrow_udf(codec.decode, col("token_ids"), "string")
    )


def _split_before_spaces(texts: pa.Array) -> arrays.TokenizedTexts:
    """Split normalised texts into words, each keeping its leading run of ``SPACE``."""
    data, lengths = arrays.utf8_bytes(texts)
    marker = SPACE.encode()
    text_offsets = arrays.segment_offsets(lengths)
    spaces = np.flatnonzero(data == marker[0])
    spaces = spaces[(data[spaces + 1] == marker[1]) & (data[spaces + 2] == marker[2])]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    is_boundary[spaces + len(marker)] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    n_words = np.diff(np.searchsorted(offsets, text_offsets))
    return arrays.TokenizedTexts(
        encoded.indices.to_numpy(), n_words, encoded.dictionary
    )
