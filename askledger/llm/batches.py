"""Helpers for processing Arrow batches as flat NumPy arrays, chunked to bound task memory.

A text is never split, so task memory scales with the longest text rather than the batch size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds `limit` by at most one item."""
    starts = run_starts(np.cumsum(sizes, dtype=np.int64) // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with j < counts[i], in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that each contain about `limit` bytes of text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `limit` bytes in the `text` column."""
    return (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"], limit)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans batches. Assumes bounded group sizes."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(run_starts(combined[key].to_numpy())[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes. Null becomes empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text to a string. Null becomes '' and invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def flatten_bytes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    return np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(
        [len(text) for text in texts]
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit them."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return points.astype(np.intp), sizes_to_offsets([len(text) for text in texts])


def map_code_points(
    points: np.ndarray, func: Callable[[str], int], dtype=np.uint32
) -> np.ndarray:
    """Apply `func` to every character, calling it only once per distinct character."""
    counts = np.bincount(points)
    distinct_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_points] = [func(chr(point)) for point in distinct_points]
    return lookup_table[points]


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(
    units: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """Compute a 64-bit hash of each units[start:end], at a cost independent of span length."""
    prefix_sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(
        units * np.cumprod(np.full(len(units), _BASE, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(units) + 1, _INVERSE_BASE, np.uint64))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def rolling_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Compute `span_hashes` for every sliding window of `length` units."""
    return span_hashes(units, slice(None, -length), slice(length, None))


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits into 64-bit values; the inverse of `unpack_bits`."""
    return np.packbits(bits, bitorder="little").view(np.uint64)
