"""Find repeated byte strings using the LCP intervals of an enhanced suffix array.

A suffix array of the whole corpus does not fit on one machine, so suffixes are partitioned by the
minimizer of their first `min_length` bytes: the k-mer with the smallest hash. Suffixes that agree
on that many bytes have the same minimizer and go to the same task. Consecutive suffixes usually
share a minimizer and are shuffled as one context. Each task sorts its suffixes, scans the longest
common prefix (LCP) array with a stack, and keeps the left-maximal intervals. Each interval holds
all occurrences of a repeat that is maximal within its contexts. See Abouelhoda et al., "Replacing
suffix trees with enhanced suffix arrays", 2004. This is sufficient for deduplication; `repeats`
extends the groups beyond their contexts.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from askledger.llm import anchors, batches
from askledger.llm.staging import stage
from askledger.sources.files import scratch_folder

MIN_LENGTH = 100

VARIANTS_PER_BATCH = 256
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_NO_BYTE = -1


class Minimizers(anchors.AnchorStrategy):
    """Anchor each window at its leftmost minimum-hash k-mer, with k about a third of the window."""

    @property
    def reach(self) -> int:
        return min(self.window - self.window // 3, anchors.MAX_REACH)

    def units(self, text: bytes) -> bytes:
        return text

    def join(self, segments: Iterable[Sequence]) -> bytes:
        return b"".join(segments)

    def pick(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        data, bounds = batches.flatten_bytes([*texts, bytes(self.window)])
        hashes = batches.rolling_hashes(data, self.window - self.reach + 1)
        keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step

        starts = np.union1d(batches.run_starts(keys), bounds[:-1])
        text_idx = np.searchsorted(bounds, starts[:-1], "right") - 1
        n_windows = (
            np.minimum(starts[1:], bounds[text_idx + 1] - self.window + 1) - starts[:-1]
        )
        text_idx, starts, n_windows = (
            values[n_windows > 0] for values in (text_idx, starts[:-1], n_windows)
        )
        anchor_pos = (keys[starts] & _POSITION_MASK).astype(np.int64)
        return (
            text_idx,
            hashes[anchor_pos],
            starts - bounds[text_idx],
            anchor_pos - starts,
            n_windows,
        )


def enhanced_suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the given suffixes and each one's LCP length with its predecessor."""
    width = int(lengths.max()) + 1
    length_order = np.argsort(lengths, kind="stable")
    suffixes = sliding_window_view(np.pad(data, (0, width)), width)[
        starts[length_order]
    ]
    suffixes *= np.tri(width, k=-1, dtype=np.uint8)[lengths[length_order]]
    lexical_order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    order = length_order[lexical_order]
    suffixes = suffixes[lexical_order]

    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    max_lcp = np.minimum(lengths[order[1:]], lengths[order[:-1]])
    return order, np.concatenate(([0], np.minimum(mismatches.argmax(axis=1), max_lcp)))


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (length, first rank, end rank) for every LCP interval, children before parents."""
    stack = [(0, 0)]
    for rank, prefix_length in enumerate([*lcp[1:], 0], start=1):
        first = rank - 1
        while prefix_length < stack[-1][0]:
            length, first = stack.pop()
            yield length, first, rank
        if prefix_length > stack[-1][0]:
            stack.append((prefix_length, first))


def maximal_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the left-maximal `lcp_intervals` with a prefix length of at least `min_length`.

    `prev_bytes` holds the byte before each suffix. Subtrees in which it is constant are skipped.
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    changes = np.zeros(len(lcp), bool)
    changes[1:] = (lcp[1:] > 0) & (
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _NO_BYTE)
    )
    subtree_ids = np.cumsum(lcp == 0)
    ranks = np.flatnonzero(np.bincount(subtree_ids, changes)[subtree_ids])

    intervals = np.array(list(lcp_intervals(lcp[ranks].tolist())), np.int64).reshape(
        -1, 3
    )
    lengths = intervals[:, 0]
    first = ranks[intervals[:, 1]]
    last = ranks[intervals[:, 2] - 1]
    cum_changes = np.cumsum(changes)
    return np.stack((lengths, first, last + 1))[
        :, cum_changes[last] > cum_changes[first]
    ]


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_limit: int = anchors.BUCKET_LIMIT,
) -> DataFrame:
    """Remove all but the first occurrence of each repeat of at least `min_length` bytes.

    Texts are treated as UTF-8 bytes, and repeats never cross text boundaries. Occurrences are
    ordered by `doc_id` and then position; they may overlap, and are computed on the original input.
    Returns for every row `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`, and the
    remaining bytes as `kept`. Removing a span may split a multi-byte character.

    Null texts are treated as empty. Rows with the same id are treated as one document with shared
    offsets, so duplicate rows get the same result. Null ids are ordered last, and other columns
    are ignored.
    """
    strategy = Minimizers(min_length)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        contexts = anchors.build_contexts(docs, strategy, scratch_dir, bucket_limit)
        duplicates = contexts.by_bucket(
            lambda variants: _later_occurrences(variants, min_length),
            anchors.SPANS_SCHEMA,
            VARIANTS_PER_BATCH,
        )
        spans = contexts.cuts(
            stage(duplicates, scratch_dir), min_length, ["first_id", "start"]
        )
    return anchors.remove_spans(docs, spans, strategy).withColumnRenamed(
        "n_units", "n_bytes"
    )


def repeat_occurrences(
    variants: pa.RecordBatch, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return (group, variant, offset, length) for all maximal repeat occurrences, in group order."""
    data, bounds = batches.flatten_bytes(batches.as_bytes(variants["content"]))
    _, bucket, sizes = np.unique(
        variants["bucket"], return_inverse=True, return_counts=True
    )
    # A variant in a singleton bucket can only repeat in full.
    rows, offsets = batches.expand_counts(
        np.where(sizes[bucket] > 1, variants["n_windows"], 1)
    )
    starts = bounds[rows] + offsets
    order, lcp = enhanced_suffix_array(data, starts, bounds[rows + 1] - starts)
    rows = rows[order]
    offsets = offsets[order]
    starts = starts[order]
    prev_bytes = np.where(offsets > 0, data[starts - 1].astype(np.int16), _NO_BYTE)

    # A variant with multiple copies represents identical suffixes, which form their own interval.
    suffix_lengths = bounds[rows + 1] - starts
    has_copies = (offsets == 0) & (variants["copies"].to_numpy()[rows] > 1)
    leaves = np.flatnonzero(
        has_copies & (suffix_lengths > np.maximum(lcp, np.append(lcp[1:], 0)))
    )
    intervals = maximal_intervals(lcp, prev_bytes, min_length), (
        suffix_lengths[leaves],
        leaves,
        leaves + 1,
    )

    lengths, first, end = np.concatenate(intervals, axis=1)
    groups, member_idx = batches.expand_counts(end - first)
    ranks = first[groups] + member_idx
    return groups, rows[ranks], offsets[ranks], lengths[groups]


def _later_occurrences(variants: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return spans for all but each group's first occurrence, at each variant's first location."""
    groups, rows, offsets, lengths = repeat_occurrences(variants, min_length)
    context_starts = variants["start"].to_numpy()
    ids = variants["first_id"].to_numpy()[rows]
    starts = context_starts[rows] + offsets
    first_idx = np.lexsort((starts, ids, groups))[batches.run_starts(groups)][groups]
    is_duplicate = (ids != ids[first_idx]) | (starts != starts[first_idx])

    packed_starts = (rows << 32 | offsets)[is_duplicate]
    packed_starts, packed_ends = anchors.merge_spans(
        packed_starts, packed_starts + lengths[is_duplicate]
    )
    rows, offsets = np.divmod(packed_starts, 1 << 32)
    starts = context_starts[rows] + offsets
    return pa.record_batch(
        {
            "text_id": variants["text_id"].take(rows),
            "start": starts,
            "end": starts + packed_ends - packed_starts,
        }
    )
