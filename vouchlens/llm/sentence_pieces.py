"""SentencePiece encoding and decoding using suffix-array matching, without a shuffle.

Each task splits its batch at boundaries that no piece can span, concatenates the distinct fragments,
then indexes and segments them (:mod:`vouchlens.llm.piece_lattice`). Token ids match those of the
``sentencepiece`` library, which is used only to read the model and apply any normalization rules.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from vouchlens.llm.arrays import slices_by_size
from vouchlens.llm.corpus import valid_utf8_text, with_struct_fields
from vouchlens.llm.piece_lattice import PieceLattice
from vouchlens.llm.words import Words, to_utf8_buffers
from vouchlens.operators.sizing import ensure_parallelism

_SPACE_MARK = "▁"
_BATCH_BYTES = 16 << 20
_INDEXED_BYTES = 384 << 10


def encode_pieces(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Tokenize each text and add its piece ``ids``. Null or empty texts get an empty array.

    Texts are never truncated, and memory use is proportional to text length.

    With ``verify``, the same task decodes the ids and sets ``round_trips`` to whether the result
    equals the text. Requires a unigram or BPE model with byte fallback and no user-defined pieces.
    """
    model_proto = _read_model(model_file)

    @F.arrow_udf("ids array<int>, round_trips boolean" if verify else "ids array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_proto)
        for texts in batches:
            fields = {"ids": model.encode(texts)}
            if verify:
                fields["round_trips"] = pc.equal(
                    model.decode(fields["ids"]), texts.cast("binary")
                )
            yield pa.record_batch(fields).to_struct_array()

    return with_struct_fields(ensure_parallelism(docs), encode(valid_utf8_text()))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Decode piece ids to text. Returns null for null input.

    Without normalization rules this restores the original text, except that U+2581 becomes a space.
    Control pieces decode to an empty string, null and unknown ids to the model's unknown-token
    text, and invalid UTF-8 bytes to U+FFFD.
    """
    model_proto = _read_model(model_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(PieceModel(model_proto).decode, batches)

    return F.make_valid_utf8(decode(ids.cast("array<long>")).cast("string"))


def _read_model(model_file: str) -> bytes:
    model_proto = Path(model_file).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_proto)
    spec = model.trainer_spec
    piece_types = model.SentencePiece
    has_unsupported_pieces = any(
        entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for entry in model.pieces
    )
    is_supported = spec.model_type in (spec.UNIGRAM, spec.BPE) and spec.byte_fallback
    if has_unsupported_pieces or spec.treat_whitespace_as_suffix or not is_supported:
        raise ValueError(
            f"{model_file} is not a plain unigram or BPE model with byte fallback."
        )
    return model_proto


class PieceModel:
    """A per-task SentencePiece model. Uses literal spaces internally instead of U+2581."""

    def __init__(self, model_proto: bytes) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(model_proto)
        piece_types = model.SentencePiece
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        self._adds_space = normalizer_spec.add_dummy_prefix
        self._trims = normalizer_spec.remove_extra_whitespaces
        needs_normalizer = normalizer_spec.precompiled_charsmap or self._trims
        self._normalizer = (
            SentencePieceProcessor(model_proto=model_proto)
            if needs_normalizer
            else None
        )

        pieces = [
            (
                entry.piece.replace(_SPACE_MARK, " ")
                if entry.type == piece_types.NORMAL
                else ""
            )
            for entry in model.pieces
        ]
        scores = [entry.score for entry in model.pieces]
        self._lattice = PieceLattice(
            pieces, scores, trainer_spec.model_type == trainer_spec.BPE
        )

        piece_bytes = [piece.encode() for piece in pieces]
        self._starts_with_space = np.array([piece.startswith(" ") for piece in pieces])
        # 0xFF never occurs in UTF-8, so it is a safe separator. Never split before a continuation byte.
        vocab_bytes = np.frombuffer(b"\xff".join(piece_bytes), np.uint8)
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = self._may_cut[
            :, 0x80:0xC0
        ] = False

        self._byte_ids = {}
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.BYTE:
                piece_bytes[piece_id] = bytes([int(entry.piece.strip("<>"), 16)])
                self._byte_ids[piece_bytes[piece_id][0]] = piece_id
            elif entry.type == piece_types.UNKNOWN:
                piece_bytes[piece_id], self._unknown_id = (
                    trainer_spec.unk_surface.encode(),
                    piece_id,
                )
        self._spellings = pa.array(piece_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        return _concat_chunks(
            [
                self._encode(texts[chunk])
                for chunk in slices_by_size(texts, _BATCH_BYTES)
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        return pa.array(
            [self._spell(row.values) if row.is_valid else None for row in ids],
            pa.binary(),
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words = Words.cut(self._normalized(texts), self._cuts)
        chunks = slices_by_size(words.vocabulary, _INDEXED_BYTES)
        return words.translate(
            _concat_chunks([self._segment(words.vocabulary[chunk]) for chunk in chunks])
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if self._normalizer is not None:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self._adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return self._may_cut.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        path = self._lattice.segment(words.to_pylist())
        labels, label_indices = np.unique(path, return_inverse=True)
        ends = np.flatnonzero(path == self._lattice.word_end) + 1
        ids = pa.array(map(self._ids_of, labels.tolist()), pa.list_(pa.int32()))
        return Words(label_indices, np.append(0, ends), pa.array(labels)).translate(ids)

    def _ids_of(self, label: int) -> list[int]:
        if label < self._lattice.word_end:
            return [label]
        return [self._byte_ids[byte] for byte in self._lattice.spelling(label).encode()]

    def _spell(self, raw_ids: pa.Array) -> bytes:
        ids = raw_ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, offsets = to_utf8_buffers(self._spellings.take(ids))
        # Strip the first piece's leading space. When trimming, repeat up to the first visible piece.
        start = 0
        for piece_id, end in zip(ids, offsets[1:]):
            if end > start:
                start += int(
                    (self._adds_space or self._trims)
                    and self._starts_with_space[piece_id]
                )
                if end > start or not self._trims:
                    break
        return data[start:].tobytes()


def _concat_chunks(chunks: list[pa.ListArray]) -> pa.ListArray:
    return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()
