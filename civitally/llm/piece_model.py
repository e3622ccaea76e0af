"""Load a SentencePiece model as a table of pieces, with its word-splitting and decoding rules.

Pieces and words are stored with plain spaces in place of the model's whitespace marker.
"""

from __future__ import annotations

import codecs
import itertools
import math
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from civitally.llm.words import Words, lengths_to_offsets, string_bytes

SPACE_MARK = "▁"

# Sentinel for control ids, which decode to nothing but separate adjacent bytes. Never valid UTF-8.
_CONTROL = b"\xff"


class PieceModel(NamedTuple):
    """The SentencePiece model data that executor tasks need.

    ``joinable[a * 256 + b]`` is true if byte ``b`` directly follows byte ``a`` in any piece or
    character. ``surfaces`` holds the decoded bytes of each id, and ``openings`` holds those used at
    the start of a text. ``bare_definition`` is the serialised model with normalisation disabled.
    """

    definition: bytes
    bare_definition: bytes
    merges_pairs: bool
    is_normalising: bool
    adds_space: bool
    trims_spaces: bool
    unknown_id: int
    first_byte_id: int | None
    joinable: np.ndarray
    surfaces: pa.Array
    openings: pa.Array

    def words(self, texts: pa.Array) -> Words:
        """Normalise and split at boundaries no piece can span, so words encode independently."""
        data, text_offsets = string_bytes(
            self._normalised(texts.cast(pa.string()).fill_null(""))
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        encoded = pa.Array.from_buffers(
            pa.string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self.is_normalising:
            normalise = SentencePieceProcessor(model_proto=self.definition).normalize
            texts = pa.array(map(normalise, texts.to_pylist()), pa.string())
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def texts(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. A null list decodes to null."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self.surfaces)), self.unknown_id, flat_ids
        )
        data, byte_offsets = string_bytes(self.surfaces.take(flat_ids))
        codecs.register_error("replace_bytewise", _replace_byte)
        texts = []
        for start, end in itertools.pairwise(
            lengths_to_offsets(ids.value_lengths().fill_null(0)).tolist()
        ):
            prefix = b""
            while start < end and not prefix:
                token_id, start = flat_ids[start], start + 1
                prefix = self.openings[token_id].as_py().removeprefix(_CONTROL)
                if (
                    self.surfaces[token_id].as_py() != _CONTROL
                    and not self.trims_spaces
                ):
                    break
            rest = data[byte_offsets[start] : byte_offsets[end]].tobytes()
            texts.append((prefix + rest).decode(errors="replace_bytewise"))
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return (
        "" if error.object.startswith(_CONTROL, error.start) else "\ufffd"
    ), error.start + 1


@lru_cache(maxsize=4)
def load_model(path: str) -> tuple[PieceModel, pa.Table]:
    """Load a unigram or BPE model and its table of ``piece``, ``id``, ``score`` and ``joins``."""
    definition = Path(path).read_bytes()
    proto = sentencepiece_model_pb2.ModelProto.FromString(definition)
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    piece_type = proto.SentencePiece
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or proto.denormalizer_spec.precompiled_charsmap
        or any(
            piece.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for piece in proto.pieces
        )
    ):
        raise ValueError(f"{path} is not a plain unigram or BPE model")
    is_bpe = trainer.model_type == trainer.BPE
    adds_space = normaliser.add_dummy_prefix
    trims_spaces = normaliser.remove_extra_whitespaces
    is_normalising = trims_spaces or bool(normaliser.precompiled_charsmap)

    ids = {}
    scores = {}
    surfaces = []
    initial_surfaces = []
    for piece_id, piece in enumerate(proto.pieces):
        if piece.type == piece_type.NORMAL:
            text = piece.piece.replace(SPACE_MARK, " ")
            ids[text], scores[text], surface = piece_id, piece.score, text.encode()
        elif piece.type == piece_type.BYTE:
            surface = bytes.fromhex(piece.piece[3:5]).replace(
                _CONTROL, "\ufffd".encode()
            )
        else:
            surface = (
                trainer.unk_surface.encode()
                if piece.type == piece_type.UNKNOWN
                else _CONTROL
            )
        strip_leading_space = piece.type == piece_type.NORMAL and (
            adds_space or trims_spaces
        )
        surfaces.append(surface)
        initial_surfaces.append(
            surface.removeprefix(b" ") if strip_leading_space else surface
        )

    rows = [
        {"piece": text, "id": piece_id, "score": scores[text], "joins": merge_scores}
        for text, piece_id in ids.items()
        if (merge_scores := _compute_merge_scores(text, scores) if is_bpe else [])
        is not None
    ]
    if any(
        merge_score < row["score"] for row in rows for merge_score in row["joins"][1:-1]
    ):
        raise ValueError(
            f"{path} ranks a piece before the parts that it is merged from"
        )
    processor = SentencePieceProcessor(model_proto=definition)
    normaliser.precompiled_charsmap = b""
    normaliser.add_dummy_prefix = normaliser.remove_extra_whitespaces = False
    model = PieceModel(
        definition=definition,
        bare_definition=proto.SerializeToString(),
        merges_pairs=is_bpe,
        is_normalising=is_normalising,
        adds_space=adds_space,
        trims_spaces=trims_spaces,
        unknown_id=processor.unk_id(),
        first_byte_id=(
            processor.piece_to_id("<0x00>") if trainer.byte_fallback else None
        ),
        joinable=_build_joinable_table(list(ids)),
        surfaces=pa.array(surfaces),
        openings=pa.array(initial_surfaces),
    )
    score_type = pa.float32()
    fields = {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": score_type,
        "joins": pa.list_(score_type),
    }
    return model, pa.Table.from_pylist(rows, pa.schema(fields))


def _build_joinable_table(pieces: list[str]) -> np.ndarray:
    table = np.zeros((256, 256), bool)
    table[:, 0x80:0xC0] = True
    for left, right in {
        pair for piece in pieces for pair in itertools.pairwise(piece.encode())
    }:
        table[left, right] = True
    return table.ravel()


def _compute_merge_scores(piece: str, scores: dict[str, float]) -> list[float] | None:
    """Return the score of the BPE merge at each character boundary of a piece.

    The two outer boundaries are never merged. Returns None if BPE merges cannot produce the piece.
    """
    merge_scores = [-math.inf] * (len(piece) + 1)
    boundaries = list(range(len(piece) + 1))
    while len(boundaries) > 2:
        pair_scores = [
            scores.get(piece[a:b], -math.inf)
            for a, b in zip(boundaries, boundaries[2:])
        ]
        if (best_score := max(pair_scores)) == -math.inf:
            return None
        merge_scores[boundaries.pop(pair_scores.index(best_score) + 1)] = best_score
    return merge_scores
