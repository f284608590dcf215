"""SentencePiece model metadata for lattice encoding, and pre-tokenisation of text into words."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from candlemill.llm.arrays import TokenisedTexts, lengths_to_offsets

# SentencePiece represents a space with this marker. Pieces and words here use plain spaces instead.
_SPACE_MARKER = "▁"

# Used to detect normalisation: every common normalisation rule changes this text.
_PROBE_TEXT = "  Aﬁ①é\t\x07  x\n"


class Piece(NamedTuple):
    """A row of the piece table.

    A BPE model builds a piece by merging its characters. A merge's *time* is the negated score of its result.
    ``left[k - 1]`` is the time until which the piece's first ``k`` characters remain a single symbol, or
    negative infinity if they never form one. ``right`` holds the same for the last ``k`` characters.
    """

    piece: str
    id: int
    score: float
    left: list[float]
    right: list[float]


class PieceModel:
    """A unigram or BPE model with byte fallback, loaded from its serialised protobuf."""

    def __init__(self, proto: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=proto)
        self.first_byte_id = processor.piece_to_id("<0x00>")
        if any(
            processor.piece_to_id(f"<0x{byte:02X}>") != self.first_byte_id + byte
            for byte in range(256)
        ):
            raise ValueError(
                "The model has no byte fallback, so it cannot encode every text"
            )
        ids = list(range(processor.get_piece_size()))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._pieces = [
            piece.replace(_SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]
        self.prefix = " " * processor.normalize("a").startswith(_SPACE_MARKER)
        self._normalises = (
            processor.normalize(_PROBE_TEXT).replace(_SPACE_MARKER, " ")
            != self.prefix + _PROBE_TEXT
        )
        is_special = np.any([check(ids) for check in special_checks], axis=0)
        self._id_of = {
            self._pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~is_special).tolist()
        }
        # Lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._joins = np.zeros(2**16, bool)
        self._joins.reshape(256, 256)[:, 0x80:0xC0] = True
        self._joins[
            _byte_pairs(b"\xff".join(piece.encode() for piece in self._id_of))
        ] = True

    @property
    def is_unigram(self) -> bool:
        """Whether scores are log probabilities (unigram) rather than merge priorities (BPE)."""
        try:
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True

    def pieces(self) -> list[Piece]:
        """Return the non-special pieces that the encoder can produce."""
        scores = dict(
            zip(self._id_of, self.processor.get_score(list(self._id_of.values())))
        )
        if self.is_unigram:
            return [
                Piece(piece, self._id_of[piece], score, [], [])
                for piece, score in scores.items()
            ]
        merge_times = (
            (piece, _compute_boundary_merge_times(piece, scores)) for piece in scores
        )
        return [
            Piece(piece, self._id_of[piece], scores[piece], *times)
            for piece, times in merge_times
            if times
        ]

    def surfaces(self) -> pa.Array:
        """Return the surface form of each token id as bytes."""
        surface_forms = [
            (
                piece if piece in self._id_of else self.processor.decode([piece_id])
            ).encode()
            for piece_id, piece in enumerate(self._pieces)
        ]
        surface_forms[self.first_byte_id : self.first_byte_id + 256] = [
            bytes([byte]) for byte in range(256)
        ]
        return pa.array(surface_forms, pa.binary())

    def split(self, texts: pa.Array) -> TokenisedTexts:
        """Normalise texts and split at boundaries no piece can span, so words can be encoded independently."""
        if self._normalises:
            texts = pa.array(self.processor.normalize(texts.to_pylist()), pa.string())
        else:
            prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        normalised = [
            text.replace(_SPACE_MARKER.encode(), b" ")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        data = b"".join(normalised)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins[_byte_pairs(data)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return TokenisedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


def _byte_pairs(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8)
    return values[:-1].astype(np.uint16) << 8 | values[1:]


def _compute_boundary_merge_times(
    piece: str, scores: dict[str, float]
) -> tuple[list[float], list[float]] | None:
    """Return a piece's ``left`` and ``right`` merge times, or None if BPE merges cannot produce it."""
    left = [-math.inf] * len(piece)
    right = [-math.inf] * len(piece)
    symbols = list(piece)
    while len(symbols) > 1:
        merges = [
            (-scores[a + b], idx)
            for idx, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]
        if not merges:
            return None
        merge_time, idx = min(merges)
        for times, edge_symbol in ((left, symbols[0]), (right, symbols[-1])):
            times[len(edge_symbol) - 1] = max(times[len(edge_symbol) - 1], merge_time)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    left[-1] = right[-1] = math.inf
    return left, right
