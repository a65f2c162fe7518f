"""SentencePiece encoding and decoding of full texts, producing the same ids as the ``sentencepiece`` package.

For a unigram model, the encoding is the segmentation with the highest total piece score. BPE scores are merge ranks and
cannot be summed, so the encoding is instead the unique segmentation in which every adjacent pair of pieces is valid.
Each distinct word in a batch is segmented once, and no shuffle is required.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from keyload.llm.arrays import lists, lengths_to_offsets
from keyload.llm.frames import sliced_udf, text_of
from keyload.llm.merges import TokenAdjacency
from keyload.llm.viterbi import ViterbiSegmenter
from keyload.llm.words import buffers_to_binary_array, distinct, texts_to_buffers

Piece = ModelProto.SentencePiece

SPACE_MARKER = "▁"
ENCODING_SLICE_BYTES = 4 << 20


class PieceModel:
    """A compiled model file. It must be lossless: no normalisation, byte fallback, and no user-defined pieces."""

    def __init__(self, path: str | Path):
        model = ModelProto.FromString(Path(path).read_bytes())
        piece_to_id = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == Piece.NORMAL
        }
        _validate_lossless(model, piece_to_id)
        piece_bytes = [
            _piece_to_bytes(piece, model.trainer_spec.unk_surface)
            for piece in model.pieces
        ]
        piece_types, scores = map(
            np.array, zip(*((piece.type, piece.score) for piece in model.pieces))
        )
        is_valid_pair = None
        if model.trainer_spec.model_type == TrainerSpec.BPE:
            adjacency = _build_adjacency(piece_to_id, scores)
            piece_to_id = {
                piece: piece_id
                for piece, piece_id in piece_to_id.items()
                if adjacency.reachable[piece_id]
            }
            scores = np.zeros_like(scores)
            is_valid_pair = adjacency.allows
        byte_ids = np.array(
            sorted(
                np.flatnonzero(piece_types == Piece.BYTE), key=piece_bytes.__getitem__
            )
        )
        prefix = " " * model.normalizer_spec.add_dummy_prefix
        segmenter = ViterbiSegmenter(
            {piece_bytes[piece_id]: piece_id for piece_id in piece_to_id.values()},
            scores,
            byte_ids,
            is_valid_pair,
        )
        self.encoder = _Encoder(segmenter, prefix)
        self.decoder = _Decoder(
            piece_bytes, piece_types == Piece.NORMAL, model.trainer_spec.unk_id, prefix
        )


def _validate_lossless(model: ModelProto, piece_to_id: dict[str, int]) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    checks = {
        "is neither unigram nor BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "normalises its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "marks spaces in an unusual way": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "has no byte fallback": not trainer.byte_fallback,
        "has user-defined pieces": any(
            piece.type in (Piece.USER_DEFINED, Piece.UNUSED) for piece in model.pieces
        ),
        "has pieces whose characters are no pieces": not set("".join(piece_to_id))
        <= piece_to_id.keys(),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")


def _piece_to_bytes(piece: Piece, unk_surface: str) -> bytes:
    if piece.type == Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {Piece.UNKNOWN: unk_surface, Piece.CONTROL: ""}
        .get(piece.type, piece.piece.replace(SPACE_MARKER, " "))
        .encode()
    )


def _build_adjacency(piece_to_id: dict[str, int], scores: np.ndarray) -> TokenAdjacency:
    """Derive token adjacency from the BPE merges implied by the vocabulary.

    Two pieces merge if their concatenation is also a piece. Merges into higher-scoring pieces are applied first.
    """
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    char_ids = [[piece_id] for piece_id in range(len(scores))]
    merges = {}
    for piece, piece_id in piece_to_id.items():
        char_ids[piece_id] = [piece_to_id[character] for character in piece]
        for split in range(1, len(piece)):
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                merges[piece_to_id[piece[:split]], piece_to_id[piece[split:]]] = (
                    ranks[piece_id],
                    piece_id,
                )
    return TokenAdjacency(char_ids, merges)


class _Encoder:
    def __init__(self, segmenter: ViterbiSegmenter, prefix: str):
        self._segmenter, self._prefix = segmenter, prefix

    def __call__(self, texts: pa.Array) -> pa.Array:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, self._prefix
        )
        data, text_offsets = texts_to_buffers(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        word_offsets = self._segmenter.word_offsets(data, text_offsets)
        vocabulary, codes = distinct(buffers_to_binary_array(data, word_offsets))
        ids, offsets = self._segmenter.segment(*texts_to_buffers(vocabulary))
        ids_by_word = lists(offsets, ids).take(codes)
        return lists(
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
            ids_by_word.values,
        )


class _Decoder:
    """Decode ids with a lookup table holding each piece twice: as is, and without the dummy prefix for text starts."""

    def __init__(
        self,
        piece_bytes: list[bytes],
        is_normal: np.ndarray,
        unknown_id: int,
        prefix: str,
    ):
        unprefixed = [
            text.removeprefix(prefix.encode()) if normal else text
            for text, normal in zip(piece_bytes, is_normal)
        ]
        self._spellings = pa.array(piece_bytes + unprefixed)
        self._n_pieces = len(piece_bytes)
        self._unknown_id = unknown_id
        self._is_visible = np.array([bool(text) for text in piece_bytes])

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((0 <= ids) & (ids < self._n_pieces), ids, self._unknown_id)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self._n_pieces
        data, piece_offsets = texts_to_buffers(self._spellings.take(ids))
        return buffers_to_binary_array(data, piece_offsets[offsets])


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column with each text's piece ids, without BOS or EOS tokens.

    Texts are never truncated, and null or empty text produces an empty array. All rows, including duplicates, and all
    columns are preserved, except that an existing ``output`` column is replaced. Empty input produces empty output.
    """
    return docs.withColumn(
        output,
        sliced_udf(model.encoder, "array<int>", ENCODING_SLICE_BYTES)(text_of(text)),
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, *, ids: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """Add a column with the text decoded from ``ids``. It matches the original, except that U+2581 becomes a space.

    A null array decodes to an empty string. Control ids are dropped, null or invalid ids decode as the unknown piece,
    and invalid UTF-8 is replaced with U+FFFD. Rows and other columns are preserved, as in :func:`encode_pieces`.
    """
    decoded_bytes = sliced_udf(model.decoder, "binary")(
        coalesce(col(ids), array().cast("array<int>"))
    )
    return df.withColumn(output, make_valid_utf8(decoded_bytes.cast("string")))
