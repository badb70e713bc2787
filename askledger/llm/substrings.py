"""Remove passages that appear in an earlier document, using difference-cover anchors.

A difference cover modulo v is a set of residues whose pairwise differences cover every residue.
Whatever their relative shift, two occurrences of a passage therefore reach a cover position at the
same offset within v words. Only anchors that start at cover positions are hashed, about one in
sqrt(v), and matching anchors are then extended word by word.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm import anchors, batches
from askledger.llm.staging import stage
from askledger.sources.files import scratch_folder

WINDOW_WORDS = 50

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_VARIANTS_PER_BATCH = 4096


class CoverAnchors(anchors.AnchorStrategy):
    """Anchor strategy based on difference covers.

    Uses the longest period that leaves a third of the window for the anchor, keeping it selective.
    """

    @property
    def reach(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period <= max(1, self.window * 2 / 3)
        )

    def units(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, segments: Iterable[Sequence]) -> bytes:
        return b" ".join(chain.from_iterable(segments))

    def pick(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        period = self.reach
        cover = np.array(DIFFERENCE_COVERS[self.reach])
        anchor_length = self.window - period + 1
        data, bounds = batches.flatten_bytes([text + b" " for text in texts])
        starts, ends = batches.true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        word_bounds = np.searchsorted(starts, bounds)
        n_words = np.diff(word_bounds)

        n_periods = np.where(n_words >= self.window, n_words // period + 1, 0)
        text_idx, anchor_idx = batches.expand_counts(n_periods * len(cover))
        position = anchor_idx // len(cover) * period + cover[anchor_idx % len(cover)]
        in_bounds = position + anchor_length <= n_words[text_idx]
        text_idx = text_idx[in_bounds]
        position = position[in_bounds]

        anchor_starts = word_bounds[text_idx] + position
        hashes = batches.span_hashes(
            batches.span_hashes(data, starts, ends),
            anchor_starts,
            anchor_starts + anchor_length,
        )
        first_start = np.maximum(position - period + 1, 0)
        last_start = np.minimum(position, n_words[text_idx] - self.window)
        return (
            text_idx,
            hashes,
            first_start,
            position - first_start,
            last_start - first_start + 1,
        )

    def extend(self, variants: pa.RecordBatch) -> pa.RecordBatch:
        """Return the spans of the windows each context shares with one from an earlier document.

        Contexts with the same anchor words form an equivalence class, which is refined separately
        to the left and to the right, one word at a time. Contexts that stay in the same class for
        enough words on both sides share a window. This avoids pairwise comparisons.
        """
        variants = variants.sort_by("first_id")
        ids = variants["first_id"].to_numpy()
        flank = self.reach - 1
        words = self._aligned_words(variants)
        anchor = np.ascontiguousarray(words[:, flank : self.window])
        classes = np.unique(
            anchor.view(f"V{anchor[0].nbytes}").ravel(), return_inverse=True
        )[1]
        left_classes = list(
            accumulate(words[:, :flank].T[::-1], _refine_classes, initial=classes)
        )
        right_classes = accumulate(
            words[:, self.window :].T, _refine_classes, initial=classes
        )

        is_duplicate = np.zeros((len(ids), self.reach + 1), bool)
        for shift, (left, right) in enumerate(
            zip(reversed(left_classes), right_classes)
        ):
            _, first_idx, group_idx = np.unique(
                left << 32 | right, return_index=True, return_inverse=True
            )
            is_full_window = (words[:, shift] > 0) & (
                words[:, shift + self.window - 1] > 0
            )
            is_duplicate[:, shift] = is_full_window & (ids > ids[first_idx[group_idx]])

        starts, ends = batches.true_runs(is_duplicate.ravel())
        rows, shifts = np.divmod(starts, self.reach + 1)
        span_starts = (
            (variants["start"].to_numpy() + variants["lead"].to_numpy())[rows]
            - flank
            + shifts
        )
        return pa.record_batch(
            {
                "text_id": variants["text_id"].take(rows),
                "start": span_starts,
                "end": span_starts + (ends - starts) + self.window - 1,
            }
        )

    def _aligned_words(self, variants: pa.RecordBatch) -> np.ndarray:
        """Return one row of word ids per context, aligned on the anchor and padded with 0."""
        words = pc.split_pattern(variants["content"], " ")
        rows, columns = batches.expand_counts(pc.list_value_length(words).to_numpy())
        columns += (self.reach - 1 - variants["lead"].to_numpy())[rows]
        aligned = np.zeros((len(variants), self.window + self.reach - 1), np.int32)
        aligned[rows, columns] = (
            words.flatten().dictionary_encode().indices.to_numpy() + 1
        )
        return aligned


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_limit: int = anchors.BUCKET_LIMIT,
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original
    input, and repeats within one document are kept. Returns for every row `doc_id`, `n_words`,
    `n_removed`, the removed `spans` as word offsets, and `kept`: the remaining words, space-joined.

    Null texts have no words. Rows with the same id are not deduplicated against each other, null
    ids are ordered last, and other columns are ignored.
    """
    strategy = CoverAnchors(window)
    with scratch_folder(docs.sparkSession) as scratch_dir:
        contexts = anchors.build_contexts(docs, strategy, scratch_dir, bucket_limit)
        duplicates = contexts.by_bucket(
            strategy.extend, anchors.SPANS_SCHEMA, _VARIANTS_PER_BATCH
        )
        spans = contexts.cuts(stage(duplicates, scratch_dir), window, ["first_id"])
    deduplicated = anchors.remove_spans(docs, spans, strategy).withColumnRenamed(
        "n_units", "n_words"
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


def _refine_classes(classes: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    return np.unique(classes << 32 | next_words, return_inverse=True)[1]
