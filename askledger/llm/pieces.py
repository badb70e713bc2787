"""A SentencePiece model as tables: its pieces, what each costs, and where no piece can lie.

Viterbi finds the cheapest way to cut a word into pieces. In a unigram model a piece costs minus its
log-probability, and costs add up. A byte-pair model has no such sum: it applies the best-ranked
merge again and again, the leftmost of equals. But each piece is always built by the same merges,
and of all ways to cut a word, the model's own is the one whose merges, sorted by rank and place,
come first in dictionary order. So there a piece costs the list of its merges, and costs are joined
and sorted. Either way the cheapest path has the ids that the SentencePiece library gives.
"""

import os
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from askledger.llm import batches

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"

# A merge is one number that holds its rank, its start and its length, each in this many bits.
MERGE_FIELD_BITS = 20
# A longer run of text without a certain break is cut between some of its tokens.
MAX_WORD_BYTES = 128

# The top two bits of a byte that continues a character.
_CONTINUATION = 0b10
# Of four bytes around a place: the inner two, with the first, with the last, and all.
_CONTEXT_BYTE_MASKS = np.array(
    [0x00FFFF00, 0x00FFFFFF, 0xFFFFFF00, 0xFFFFFFFF], np.uint32
)
_SLOT_BITS = 21
_EMPTY_SLOT = 2**30 + 1
_BYTES_PER_BATCH = 1 << 15
_NORMALISATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT}\n "
# Appended to a model, this protobuf field clears three settings of its `normalizer_spec`:
# `precompiled_charsmap`, `add_dummy_prefix` and `remove_extra_whitespaces`.
_WITHOUT_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


class TokenBoundaryFinder:
    """Finds places in a text at which a token is certain to end.

    A token that spans a place holds the bytes on both sides of it. In a byte-pair model it also
    holds whatever those are *bound* to: two characters always merge if every other piece that could
    take one of them ranks worse. Where no piece holds all these bytes, there is a break.
    """

    def __init__(self, pieces: list[bytes], ranks: dict[bytes, int]):
        data, bounds = batches.flatten_bytes(pieces)
        inner = np.delete(self._surroundings(data), bounds[:-1])
        self._in_no_piece = np.ones(1 << _SLOT_BITS, bool)
        self._in_no_piece[self._slots(inner[:, None] & _CONTEXT_BYTE_MASKS)] = False

        # For every two bytes, twice the best rank of a piece with them, plus 1 unless they are it.
        is_pair = [
            len(piece) == 2 and piece.isascii() and piece in ranks for piece in pieces
        ]
        claims = np.array([2 * ranks.get(piece, 0) + 1 for piece in pieces]) - is_pair
        self._claims = np.full(1 << 16, _EMPTY_SLOT, np.int32)
        np.minimum.at(
            self._claims,
            (inner >> 8).astype(np.uint16),
            claims.repeat(np.diff(bounds) - 1),
        )

    def before(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether there is a break before each byte, and at the end, of texts with these bounds."""
        around = self._surroundings(np.append(data, np.uint8(0)))
        claims = self._claims.take((around >> 8).astype(np.uint16))
        claims[bounds] |= 1
        bound = np.zeros(len(claims) + 2, np.uint8)
        own = claims[1:-1]
        rival = np.minimum(claims[:-2], claims[2:])
        bound[2:-2] = (own & 1 == 0) & (own + 1 < rival)
        held = around & _CONTEXT_BYTE_MASKS.take(bound[:-2] + 2 * bound[2:])
        breaks = self._in_no_piece.take(self._slots(held)) | (claims == _EMPTY_SLOT)
        breaks[:-1] &= data >> 6 != _CONTINUATION
        breaks[bounds] = True
        return breaks

    @staticmethod
    def _surroundings(data: np.ndarray) -> np.ndarray:
        """For the place before each byte, the two bytes on either side as one number."""
        return np.ndarray(len(data), "<u4", np.pad(data, 2), strides=1).copy()

    @staticmethod
    def _slots(held: np.ndarray) -> np.ndarray:
        """A slot that two values share can only hide a break, which does no harm."""
        return (held * np.uint32(0x9E3779B1)) >> (32 - _SLOT_BITS)


@dataclass(frozen=True)
class PieceModel:
    """What the tasks need of a model.

    `pieces` has each `piece` as UTF-8 with plain spaces, its `id` and its `cost`. Single characters
    and bytes are what remains where no other piece is chosen. They have no cost, and the cost of
    any other piece is counted against that of its characters. `mid_text` is the `processor` for
    a stretch from inside a text that is normalised already.
    """

    pieces: pa.Table
    is_byte_pair: bool
    breaks: TokenBoundaryFinder
    surfaces: pa.Array
    processor: sentencepiece.SentencePieceProcessor
    mid_text: sentencepiece.SentencePieceProcessor
    keeps_text: bool

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "PieceModel":
        """Read a model file; by default `DEFAULT_MODEL` in the folder that TOKENIZER_DIR names.

        If the model has no pieces for bytes, each byte of an unknown character gets the unknown id.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
        verbatim = model.serialized_model_proto() + _WITHOUT_NORMALISATION
        every_id = range(model.get_piece_size())
        special = model.is_control, model.is_unknown, model.is_byte, model.is_unused
        ids = {
            model.id_to_piece(i): i
            for i in every_id
            if not any(test(i) for test in special)
        }
        scores = {
            piece: model.get_score(i)
            for piece, i in ids.items()
            if set(piece) <= ids.keys()
        }
        is_byte_pair = all(score.is_integer() for score in scores.values())
        ranks = _merge_ranks(scores) if is_byte_pair else {}
        costs = _merge_costs(scores, ranks) if is_byte_pair else unigram_costs(scores)

        surfaces = [_token_to_bytes(model, i) for i in every_id]
        rows = {
            bytes([n]): (model.piece_to_id(f"<0x{n:02X}>"), None) for n in range(256)
        }
        rows |= {
            surfaces[ids[piece]]: (ids[piece], cost) for piece, cost in costs.items()
        }
        own_ids, own_costs = zip(*rows.values())
        probe = _NORMALISATION_PROBE
        return cls(
            pieces=pa.table({"piece": list(rows), "id": own_ids, "cost": own_costs}),
            is_byte_pair=is_byte_pair,
            breaks=TokenBoundaryFinder(list(rows), ranks),
            surfaces=pa.array(surfaces, pa.binary()),
            processor=model,
            mid_text=sentencepiece.SentencePieceProcessor(model_proto=verbatim),
            keeps_text=model.normalize(probe) == f" {probe}".replace(" ", SPACE),
        )

    def normalise(self, text: bytes) -> bytes:
        """The text as the model sees it, mostly with a space in front."""
        seen = (
            text and b" " + text if self.keeps_text else self.processor.normalize(text)
        )
        return seen.replace(SPACE.encode(), b" ")

    def split(self, texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
        """The words of all texts in order, and where those of each text begin.

        A word ends at each of the `breaks`, so words can be encoded apart.
        """
        data, bounds = batches.flatten_bytes([self.normalise(text) for text in texts])
        begins = np.ones(len(data) + 1, bool)
        for run in batches.slice_by_size(np.diff(bounds), _BYTES_PER_BATCH):
            first, *_, last = own = bounds[run.start : run.stop + 1]
            begins[first : last + 1] = self.breaks.before(data[first:last], own - first)
        cuts = np.flatnonzero(begins)
        if len(overlong := np.flatnonzero(np.diff(cuts) > MAX_WORD_BYTES)):
            for start, end in zip(cuts[overlong], cuts[overlong + 1]):
                begins[start + self._cuts_within(data[start:end])] = True
            cuts = np.flatnonzero(begins)
        buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)
        return words, np.searchsorted(cuts, bounds)

    def decode(self, token_ids: pa.ListArray) -> list[bytes]:
        """The UTF-8 of each list of ids. A null list, a null id and a stray id give nothing."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        is_stray = (ids < 0) | (ids >= len(self.surfaces))
        known = pa.array(ids, mask=is_stray if is_stray.any() else None)
        _, offsets, data = self.surfaces.take(known).buffers()
        first_tokens = batches.sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        bounds = np.frombuffer(offsets, np.int32, len(ids) + 1)[first_tokens].tolist()
        prefix = self.normalise(b"a").removesuffix(b"a")
        return [
            data[a:b].to_pybytes().removeprefix(prefix) for a, b in pairwise(bounds)
        ]

    def _cuts_within(self, run: np.ndarray) -> np.ndarray:
        """Places that divide an overlong run into words, without changing its tokens.

        In a run such as `aaa…`, where a token ends can depend on text any distance away, so the
        library is asked. Every stretch of a cheapest path is the cheapest path of its own text.
        """
        tokens = self.mid_text.encode(run.tobytes().decode(), out_type=str)
        sizes = {
            token: _piece_byte_length(self.mid_text, token) for token in set(tokens)
        }
        starts = batches.sizes_to_offsets([sizes[token] for token in tokens])
        starts = starts[starts < len(run)]
        starts = starts[run[starts] >> 6 != _CONTINUATION]
        return starts[batches.run_starts(starts // (MAX_WORD_BYTES // 2))]


def unigram_costs(scores: dict[str, float]) -> dict[str, float | None]:
    """How much less likely each piece is than its characters, from log-probabilities."""
    return {
        piece: sum(map(scores.get, piece)) - score if len(piece) > 1 else None
        for piece, score in scores.items()
    }


def _merge_ranks(scores: dict[str, float]) -> dict[bytes, int]:
    places = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    return {
        piece.replace(SPACE, " ").encode(): places[score]
        for piece, score in scores.items()
    }


def _merge_costs(
    scores: dict[str, float], ranks: dict[bytes, int]
) -> dict[str, list[int] | None]:
    """Pieces that their own characters never merge into are left out."""
    merges = {
        piece: _trace_merges(piece.replace(SPACE, " "), ranks) for piece in scores
    }
    return {
        piece: own or None
        for piece, own in merges.items()
        if len(own) == len(piece) - 1
    }


def _trace_merges(text: str, ranks: dict[bytes, int]) -> list[int]:
    """The merges that the model applies to a short text."""
    data, merges = text.encode(), []
    cuts = list(accumulate((len(character.encode()) for character in text), initial=0))
    while possible := [
        (ranks[data[a:b]], a, b - a)
        for a, b in zip(cuts, cuts[2:])
        if data[a:b] in ranks
    ]:
        rank, start, length = min(possible)
        merges.append((rank << MERGE_FIELD_BITS | start) << MERGE_FIELD_BITS | length)
        del cuts[cuts.index(start) + 1]
    return merges


def _piece_byte_length(model: sentencepiece.SentencePieceProcessor, piece: str) -> int:
    return (
        1
        if model.is_byte(model.piece_to_id(piece))
        else len(piece.replace(SPACE, " ").encode())
    )


def _token_to_bytes(model: sentencepiece.SentencePieceProcessor, token: int) -> bytes:
    piece = model.id_to_piece(token)
    if model.is_byte(token):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(token) or model.is_unknown(token):
        return model.decode([token]).encode()
    return piece.replace(SPACE, " ").encode()
