"""Anchor-based bucketing of candidate duplicate passages, without shuffling every window.

A text is a sequence of units (words or bytes) and a window is a fixed-length run of units. An
`AnchorStrategy` selects short anchors such that identical windows always contain the same anchor
at the same offset. Only anchor hashes are counted across the corpus. A context is extracted around
each recurring anchor: `n_windows` consecutive windows from unit `start`, with the anchor at offset
`lead`. Contexts with the same anchor share a `bucket`, which colocates all occurrences of a window.

Identical texts are deduplicated first, and identical contexts are collapsed into one `variant`. A
bucket that still has too many variants is split on the units around its anchor, repeatedly if
needed, until in the worst case each bucket represents a single window. Splitting drops no windows.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.llm import batches
from askledger.llm.staging import stage, text_digest, text_or_empty
from askledger.operators.joins import semi_join, lookup, new_rows_only, union_by_name
from askledger.sources.files import scratch_folder

BUCKET_LIMIT = 2048
NULL_ID_SENTINEL = 2**63 - 1
SPANS_SCHEMA = "text_id long, start long, end long"

_FIELD_BITS = 12
MAX_REACH = (1 << _FIELD_BITS) - 1

_SPLIT_FACTOR = 4
_CONTEXTS_PER_BATCH = 8192
_ANCHORS_SCHEMA = "anchor long, text_id long, mark long"
_CONTEXTS_SCHEMA = (
    "variant binary, bucket long, text_id long, first_id long, start long, lead long,"
    " n_windows long, content binary"
)


@dataclass(frozen=True)
class AnchorStrategy(ABC):
    """Base class for selecting anchors in windows of `window` units."""

    window: int

    @property
    @abstractmethod
    def reach(self) -> int:
        """The number of possible anchor start offsets within a window, at most `MAX_REACH`."""

    @abstractmethod
    def pick(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return each anchor's text index, hash, and context `start`, `lead` and `n_windows`."""

    @abstractmethod
    def units(self, text: bytes) -> Sequence:
        """Split a text into units."""

    @abstractmethod
    def join(self, segments: Iterable[Sequence]) -> bytes:
        """Concatenate sequences of units into a text."""


@dataclass(frozen=True)
class Contexts:
    """The contexts of all recurring anchors.

    `texts` has the `digest`, `text_id` and minimum document id `first_id` of each distinct text.
    `places` has one row per context occurrence. `variants` has one row per distinct context, with
    its `content`, number of `copies` and first occurrence, ordered by `first_id` and then `start`.
    """

    texts: DataFrame
    places: DataFrame
    variants: DataFrame

    def by_bucket(
        self,
        search_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
        batch_size: int,
    ) -> DataFrame:
        """Apply `search_fn` to batches of about `batch_size` variants, never splitting a bucket."""

        def search_partition(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches.rebatch_by_key(partition, "bucket"):
                offsets = np.append(
                    batches.run_starts(batch["bucket"].to_numpy()), len(batch)
                )
                for bucket_slice in batches.slice_by_size(np.diff(offsets), batch_size):
                    yield search_fn(
                        batch[offsets[bucket_slice.start] : offsets[bucket_slice.stop]]
                    )

        partitioned = self.variants.repartition("bucket").sortWithinPartitions("bucket")
        return partitioned.mapInArrow(search_partition, schema)

    def cuts(self, spans: DataFrame, window: int, order_by: Sequence[str]) -> DataFrame:
        """Stage each text's `digest`, `first_id` and `cuts` in a table that outlives the contexts.

        `spans` are the spans to remove from the first occurrence of each variant. Any later
        occurrence, according to `order_by`, is removed entirely.
        """
        repeated = self.variants.filter(F.col("copies") > 1)
        first_occurrences = repeated.select(
            "variant", F.struct(*order_by).alias("first")
        )
        occurrences = lookup(self.places, first_occurrences, ["variant"], "inner")
        end = F.col("start") + F.col("n_windows") + window - 1
        duplicate_spans = occurrences.filter(
            F.struct(*order_by) > F.col("first")
        ).select("text_id", "start", end)
        cuts = F.collect_list(F.array("start", "end")).alias("cuts")
        cuts_by_text = spans.union(duplicate_spans).groupBy("text_id").agg(cuts)
        return stage(self.texts.join(cuts_by_text, "text_id", "left").drop("text_id"))


def build_contexts(
    docs: DataFrame,
    strategy: AnchorStrategy,
    scratch_dir: str,
    bucket_limit: int = BUCKET_LIMIT,
) -> Contexts:
    """Stage the contexts of `docs` in `scratch_dir`, capping buckets at `bucket_limit` variants."""
    with scratch_folder(docs.sparkSession) as temp_dir:
        hashed_docs = docs.select(
            text_digest(),
            text_or_empty().alias("text"),
            _doc_sort_key().alias("first_id"),
        )
        texts = hashed_docs.groupBy("digest").agg(
            F.min("first_id").alias("first_id"), F.first("text").alias("text")
        )
        texts = stage(
            texts.withColumn("text_id", F.monotonically_increasing_id()), temp_dir
        )
        anchored_texts = texts.join(
            _find_recurring_anchors(texts, strategy, temp_dir), "text_id"
        )
        contexts = stage(
            anchored_texts.mapInArrow(
                lambda partition: _extract_contexts(partition, strategy),
                _CONTEXTS_SCHEMA,
            ),
            scratch_dir,
        )
        texts = stage(texts.drop("text"), scratch_dir)

    context_dfs = []
    variant_dfs = []
    reach = strategy.reach
    while True:
        variants = stage(_aggregate_variants(contexts), scratch_dir)
        bucket_sizes = variants.groupBy("bucket").count()
        oversized_buckets = stage(
            bucket_sizes.filter(F.col("count") > bucket_limit), scratch_dir
        )
        if reach == 1 or oversized_buckets.isEmpty():
            return Contexts(
                texts,
                union_by_name(*context_dfs, contexts).drop("content"),
                union_by_name(*variant_dfs, variants),
            )
        context_dfs.append(new_rows_only(contexts, oversized_buckets, ["bucket"]))
        variant_dfs.append(new_rows_only(variants, oversized_buckets, ["bucket"]))
        reach = math.ceil(reach / _SPLIT_FACTOR)
        contexts = semi_join(contexts, oversized_buckets, ["bucket"])
        contexts = stage(_split_contexts(contexts, strategy, reach), scratch_dir)


def remove_spans(
    docs: DataFrame, cuts: DataFrame, strategy: AnchorStrategy
) -> DataFrame:
    """Apply `cuts`, returning `doc_id`, `n_units`, `n_removed`, merged `spans` and `kept` bytes.

    A duplicate of an earlier text is emptied if it is at least one window long.
    """
    docs_with_cuts = lookup(
        docs.select("doc_id", text_digest(), text_or_empty().alias("text")),
        cuts,
        ["digest"],
    )
    docs_with_cuts = docs_with_cuts.select(
        F.col("doc_id").cast("long"),
        "text",
        (_doc_sort_key() > F.col("first_id")).alias("is_copy"),
        F.coalesce(F.flatten("cuts"), F.array()).alias("cuts"),
    )
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove_from_text(text: bytes, is_duplicate: bool, cuts: np.ndarray) -> tuple:
        units = strategy.units(text)
        if is_duplicate and len(units) >= strategy.window:
            cuts = np.array([0, len(units)])
        spans = merge_spans(cuts[::2], cuts[1::2]) if len(cuts) else (cuts, cuts)
        starts, ends = (offsets.tolist() for offsets in spans)
        retained = (
            units[end:start] for end, start in zip([0, *ends], [*starts, len(units)])
        )
        return (
            len(units),
            sum(ends) - sum(starts),
            list(zip(starts, ends)),
            strategy.join(retained),
        )

    def remove_from_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.text_chunks(partition):
            texts = batches.as_bytes(chunk["text"])
            is_duplicate = chunk["is_copy"].to_pylist()
            cuts = chunk["cuts"].to_numpy(zero_copy_only=False)
            n_units, n_removed, spans, retained = zip(
                *map(remove_from_text, texts, is_duplicate, cuts)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_units": n_units,
                    "n_removed": n_removed,
                    "spans": pa.array(spans, spans_type),
                    "kept": pa.array(retained, pa.binary()),
                }
            )

    counts_schema = "doc_id long, n_units long, n_removed long"
    return docs_with_cuts.mapInArrow(
        remove_from_partition,
        f"{counts_schema}, spans array<struct<start:long,end:long>>, kept binary",
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _doc_sort_key() -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def _find_recurring_anchors(
    texts: DataFrame, strategy: AnchorStrategy, scratch_dir: str
) -> DataFrame:
    """Collect each text's `marks` for anchors whose hash occurs more than once in the corpus."""

    def select_anchors(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches.text_chunks(partition):
            text_indices, hashes, start, lead, n_windows = strategy.pick(
                batches.as_bytes(chunk["text"])
            )
            yield pa.record_batch(
                {
                    "anchor": hashes.view(np.int64),
                    "text_id": chunk["text_id"].take(text_indices),
                    "mark": (start << _FIELD_BITS | lead) << _FIELD_BITS | n_windows,
                }
            )

    with scratch_folder(texts.sparkSession) as temp_dir:
        selected = texts.select("text_id", "text").mapInArrow(
            select_anchors, _ANCHORS_SCHEMA
        )
        anchors = stage(selected, temp_dir)
        recurring = stage(
            anchors.groupBy("anchor").count().filter("count > 1").drop("count"),
            temp_dir,
        )
        marks = F.flatten(F.collect_list(F.array("anchor", "mark"))).alias("marks")
        anchors_by_text = anchors.join(recurring, "anchor", "left_semi").groupBy(
            "text_id"
        )
        return stage(anchors_by_text.agg(marks), scratch_dir)


def _extract_contexts(
    partition: Iterator[pa.RecordBatch], strategy: AnchorStrategy
) -> Iterator[pa.RecordBatch]:
    def iter_contexts(chunk: pa.RecordBatch) -> Iterator[tuple]:
        id_pairs = zip(chunk["text_id"].to_pylist(), chunk["first_id"].to_pylist())
        all_marks = chunk["marks"].to_numpy(zero_copy_only=False)
        for id_pair, text, marks in zip(
            id_pairs, batches.as_bytes(chunk["text"]), all_marks
        ):
            units = strategy.units(text)
            for mark, anchor in sorted(zip(marks[1::2].tolist(), marks[::2].tolist())):
                start, lead = divmod(mark >> _FIELD_BITS, 1 << _FIELD_BITS)
                n_windows = mark & MAX_REACH
                content = strategy.join(
                    [units[start : start + n_windows + strategy.window - 1]]
                )
                yield anchor, *id_pair, start, lead, n_windows, content

    return _to_record_batches(
        row for chunk in batches.text_chunks(partition) for row in iter_contexts(chunk)
    )


def _split_contexts(
    contexts: DataFrame, strategy: AnchorStrategy, reach: int
) -> DataFrame:
    """Split contexts so that the windows in each have at most `reach` distinct anchor offsets.

    These windows share a substring longer than the anchor, whose hash becomes the new bucket key.
    """
    window = strategy.window

    def split_context(
        bucket, text_id, first_id, start, lead, n_windows, content
    ) -> Iterator[tuple]:
        units = strategy.units(content)
        for band in range((lead - n_windows + 1) // reach, lead // reach + 1):
            max_start = lead - band * reach
            first = max(max_start - reach + 1, 0)
            last = min(max_start, n_windows - 1)
            common_substring = strategy.join(
                [units[max_start : max_start - reach + 1 + window]]
            )
            key = (
                xxhash.xxh3_64_intdigest(common_substring, (bucket + band) % 2**64) >> 1
            )
            segment = strategy.join([units[first : last + window]])
            yield key, text_id, first_id, start + first, lead - first, last - first + 1, segment

    def process_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in partition for record in zip(*batch.to_pydict().values())
        )
        return _to_record_batches(
            row for record in records for row in split_context(*record)
        )

    return contexts.drop("variant").mapInArrow(process_partition, _CONTEXTS_SCHEMA)


def _to_record_batches(contexts: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in _CONTEXTS_SCHEMA.split(",")]
    for batch in batched(contexts, _CONTEXTS_PER_BATCH):
        variant_hashes = [
            xxhash.xxh3_128_digest(content, (bucket + lead) % 2**64)
            for bucket, _, _, _, lead, _, content in batch
        ]
        yield pa.record_batch([variant_hashes, *zip(*batch)], column_names)


def _aggregate_variants(contexts: DataFrame) -> DataFrame:
    position = F.struct("first_id", "start", "text_id")
    variants = contexts.groupBy("variant", "bucket", "lead", "n_windows").agg(
        F.min(position).alias("first"),
        F.count("*").alias("copies"),
        F.first("content").alias("content"),
    )
    return variants.select("*", "first.*").drop("first")
