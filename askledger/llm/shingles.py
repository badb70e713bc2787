"""Weighted word shingles and a bounded-size Bloom filter for finding texts that may quote items."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm import batches

MAX_FILTER_SLOTS = 1 << 23
ROUNDING_MARGIN = 1e-6

_BITS_PER_SHINGLE = 3
_UNMATCHABLE_WEIGHT = 1 << 62


class ShingleBatch:
    """Flattened shingles for a batch of texts. A text shorter than `width` words is one shingle."""

    def __init__(self, texts: list[str], width: int):
        code_points, self._text_bounds = batches.code_points(
            [f"{text} " for text in texts]
        )
        self._folded = batches.map_code_points(code_points, _normalise_character)
        starts, ends = batches.true_runs(self._folded != ord(" "))
        word_bounds = np.searchsorted(starts, self._text_bounds)
        n_words = np.diff(word_bounds)
        n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))

        text_idx, offsets = batches.expand_counts(n_shingles)
        shingle_starts = word_bounds[text_idx] + offsets
        shingle_ends = shingle_starts + np.minimum(n_words, width)[text_idx]
        char_offsets = batches.sizes_to_offsets(ends - starts)
        word_hashes = batches.span_hashes(self._folded, starts, ends)
        self.n_words = n_words
        self.bounds = batches.sizes_to_offsets(n_shingles)
        self.owners = text_idx
        self.hashes = batches.span_hashes(word_hashes, shingle_starts, shingle_ends)
        self.weights = char_offsets[shingle_ends] - char_offsets[shingle_starts]

    def of_text(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text's shingles."""
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.hashes[row_slice], self.weights[row_slice]

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.diff(batches.sizes_to_offsets(self.weights)[self.bounds])

    def words(self, row: int) -> list[str]:
        """Return the normalised words of one text."""
        normalised = self._folded[self._text_bounds[row] : self._text_bounds[row + 1]]
        return normalised.tobytes().decode("utf-32-le").split()


@dataclass(frozen=True)
class ShingleFilter:
    """A blocked Bloom filter of all items' shingles. `lightest` is the minimum item weight.

    Adding items raises the false positive rate but never causes false negatives.
    """

    slots: np.ndarray
    width: int
    lightest: int

    @classmethod
    def of(cls, items: DataFrame, width: int, n_slots: int) -> "ShingleFilter":
        """Build a filter from `items.text` with `n_slots` 64-bit slots, up to `MAX_FILTER_SLOTS`."""
        n_slots = min(n_slots, MAX_FILTER_SLOTS)

        def build_entries(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batches.text_chunks(record_batches):
                shingles = ShingleBatch(batches.as_strings(chunk["text"]), width)
                slot, masks = _filter_slots_and_masks(shingles.hashes, n_slots)
                totals = np.where(
                    shingles.n_words >= width, shingles.totals(), _UNMATCHABLE_WEIGHT
                )
                total = totals[shingles.owners]
                yield pa.record_batch(
                    {"slot": slot, "bits": masks.view(np.int64), "total": total}
                )

        entries = items.select("text").mapInArrow(
            build_entries, "slot int, bits long, total long"
        )
        aggregations = F.bit_or("bits").alias("bits"), F.min("total").alias("total")
        occupied = entries.groupBy("slot").agg(*aggregations).toArrow()
        slots = np.zeros(n_slots, np.uint64)
        slots[occupied["slot"].to_numpy()] = occupied["bits"].to_numpy().view(np.uint64)
        return cls(
            slots,
            width,
            int(occupied["total"].to_numpy().min(initial=_UNMATCHABLE_WEIGHT)),
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Test each shingle hash for membership. False positives are possible."""
        slot, masks = _filter_slots_and_masks(hashes, len(self.slots))
        return (self.slots[slot] & masks) == masks

    def passes(self, texts: list[str], min_overlap: float) -> np.ndarray:
        """Flag texts whose matched weight fraction reaches `min_overlap`, overall or in a span."""
        shingles = ShingleBatch(texts, self.width)
        is_hit = self.holds(shingles.hashes)
        surplus = np.cumsum(
            np.append(0, (is_hit - min_overlap + ROUNDING_MARGIN) * shingles.weights)
        )

        is_candidate = np.diff(surplus[shingles.bounds]) > 0
        cum_weights = batches.sizes_to_offsets(shingles.weights)
        hits = np.flatnonzero(is_hit)
        min_weight = (min_overlap - ROUNDING_MARGIN) * self.lightest
        starts = (
            np.searchsorted(cum_weights, cum_weights[hits + 1] - min_weight, "right")
            - 1
        )
        is_span_end = (starts >= 0) & (
            surplus[hits + 1] > np.minimum.accumulate(surplus)[starts]
        )
        is_candidate[shingles.owners[hits[is_span_end]]] = True
        return is_candidate


def _filter_slots_and_masks(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter slot index and bitmask for each shingle hash."""
    bits = [np.uint64(1) << (hashes >> 6 * n & 63) for n in range(_BITS_PER_SHINGLE)]
    return ((hashes >> 32) % n_slots).astype(np.int32), np.bitwise_or.reduce(bits)


def _normalise_character(character: str) -> int:
    return ord(character.lower()[0] if character.isalnum() else " ")
