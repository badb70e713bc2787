"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Texts are tokenised into lowercase alphanumeric words, so matching ignores case, punctuation and
layout. Shingles are weighted by character count, since long words are more informative than short
ones. The similarity of a span and an item is the weighted Jaccard similarity of their shingle
multisets.

There is one window per start word and distinct item size. Windows with too little weight in
shingles from items of that size are pruned before fingerprinting, which loses no matches. Only
those shingles contribute to the fingerprint, so the words around a quote add no noise. A Hamming
block index returns all candidate items within the radius. Candidates are then verified against
spans of every length around the window, since a quote may have inserted or deleted words.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm import batches
from askledger.llm.shingles import ROUNDING_MARGIN, ShingleBatch, ShingleFilter
from askledger.llm.staging import (
    broadcast,
    stage,
    text_digest,
    row_struct,
    text_or_empty,
)
from askledger.operators.joins import lookup, new_rows_only
from askledger.sources.files import scratch_folder

SHARD_BYTES = 8 << 20

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_FILTER_BITS = 23
_WINDOWS_PER_BATCH = 64
_BYTES_PER_SLOT = 16
_ITEMS_SCHEMA = (
    "item_id long, words string, hashes array<long>, weight long, fingerprint long"
)
_LEAKS_SCHEMA = (
    "digest binary, item_id long, similarity double, start_word long, n_words long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a span of words to a benchmark item.

    At a similarity of 0.8, fingerprints differ in about 10 bits, and in more than 19 for about one
    pair in a thousand. An exact copy has Hamming distance 0.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19


class HammingBlockIndex:
    """Index of fingerprints keyed by each of their four 16-bit blocks.

    Two fingerprints within the radius differ by at most a quarter of it in at least one block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        values = np.arange(_BLOCK_VALUES)
        keys = self._keys(fingerprints).ravel()
        self._fingerprints = fingerprints
        self._radius = radius
        self._flips = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._counts = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES).astype(
            np.int32
        )
        self._starts = batches.sizes_to_offsets(self._counts).astype(np.int32)
        self._filed = np.argsort(keys) // _BLOCKS

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        probes = (self._keys(queries)[:, :, None] ^ self._flips).ravel()
        hits = np.flatnonzero(self._counts[probes])
        hit_idx, rank = batches.expand_counts(self._counts[probes[hits]])
        candidates = self._filed[self._starts[probes[hits[hit_idx]]] + rank]
        query_idx = hits[hit_idx] // (_BLOCKS * len(self._flips))
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidates])
            <= self._radius
        )
        size = len(self._fingerprints)
        return np.divmod(
            np.unique(query_idx[in_radius] * size + candidates[in_radius]), size
        )

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
        return blocks + np.arange(_BLOCKS) * _BLOCK_VALUES


class ItemIndex:
    """In-memory search index over one shard of `fingerprint_items` output."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._texts = items["words"].to_pylist()
        self._weights = items["weight"].to_numpy()
        fingerprints = items["fingerprint"].to_numpy().view(np.uint64)
        self._blocks = HammingBlockIndex(fingerprints, config.radius)

        item_hashes = items["hashes"].combine_chunks()
        self._sizes = item_hashes.value_lengths().to_numpy()
        self._lightest = np.full(self._sizes.max() + 1, np.inf)
        np.minimum.at(self._lightest, self._sizes, self._weights)
        hashes = item_hashes.flatten().to_numpy().view(np.uint64)
        sizes = np.repeat(self._sizes, self._sizes)
        order = np.lexsort((sizes, hashes))
        order = order[batches.run_starts(hashes[order], sizes[order])]
        self._shingles = hashes[order]
        self._shingle_sizes = sizes[order]
        self._maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_known[hashes >> (64 - _FILTER_BITS)] = True

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, float, int, int]]:
        """Find each text's best span per item as (row, item id, similarity, start, word count)."""
        shingled = ShingleBatch(texts, self._matching.shingle_words)
        best_matches, word_cache = {}, {}
        for row, size, weights, starts in self._promising_windows(shingled):
            if row not in word_cache:
                word_cache = {row: shingled.words(row)}
            hashes, _ = shingled.of_text(row)
            for item, offset, end in self._stretches(hashes, weights, starts, size):
                region = word_cache[row][offset:end]
                item_words = self._texts[item].split()
                score, start, n_words = find_best_span(
                    region, item_words, self._matching
                )
                if score > best_matches.get((row, item), [0])[0]:
                    best_matches[row, item] = score, offset + start, n_words
        return (
            (row, self._ids[item], *match)
            for (row, item), match in best_matches.items()
        )

    def _promising_windows(
        self, shingled: ShingleBatch
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (row, item size, weights of shingles in items of that size, candidate starts).

        A match of similarity s that fits in a window contributes s of the item's weight. Windows
        cover a longer match at most twice, so one has a matched fraction of at least s / (2 - s).
        """
        positions = np.flatnonzero(
            self._maybe_known[shingled.hashes >> (64 - _FILTER_BITS)]
        )
        lower = np.searchsorted(self._shingles, shingled.hashes[positions], "left")
        upper = np.searchsorted(self._shingles, shingled.hashes[positions], "right")
        hit_idx, rank = batches.expand_counts(upper - lower)
        positions = positions[hit_idx]
        sizes = self._shingle_sizes[lower[hit_idx] + rank]
        order = np.lexsort((sizes, shingled.owners[positions]))
        positions, sizes, rows = (
            positions[order],
            sizes[order],
            shingled.owners[positions[order]],
        )

        threshold = self._matching.min_similarity - ROUNDING_MARGIN
        groups = batches.run_starts(rows, sizes)
        for row, size, matched in zip(
            rows[groups], sizes[groups], np.split(positions, groups[1:])
        ):
            weights = shingled.of_text(row)[1]
            matched = matched - shingled.bounds[row]
            matched_weights = np.bincount(
                matched, weights[matched], len(weights)
            ).astype(np.int64)
            overlap = batches.sizes_to_offsets(matched_weights)
            total = batches.sizes_to_offsets(weights)
            span = min(size, len(weights))
            overlap = overlap[span:] - overlap[:-span]
            total = total[span:] - total[:-span]
            min_overlap = threshold * np.minimum(
                self._lightest[size], total / (2 - threshold)
            )
            if len(starts := np.flatnonzero(overlap >= min_overlap)):
                yield int(row), int(size), matched_weights, starts

    def _stretches(
        self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item, start, end) regions covering all matches that overlap in-radius windows."""
        starts_by_item = defaultdict(list)
        for chunk in np.split(starts, batches.run_starts(starts // _WINDOWS_PER_BATCH))[
            1:
        ]:
            fingerprints = window_fingerprints(hashes, weights, chunk, size)
            windows, items = self._blocks.within_radius(fingerprints)
            same_size = self._sizes[items] == size
            for start, item in zip(
                chunk[windows[same_size]].tolist(), items[same_size].tolist()
            ):
                starts_by_item[item].append(start)

        width = self._matching.shingle_words
        threshold = self._matching.min_similarity
        for item, item_starts in starts_by_item.items():
            # The threshold bounds a match's extra weight, and each shingle weighs at least `width`.
            max_extra_weight = self._weights[item] * (
                1 / max(threshold, ROUNDING_MARGIN) - 1
            )
            max_span = size + width + int(max_extra_weight / width)
            for run in np.split(
                item_starts,
                np.flatnonzero(np.diff(item_starts) > size + 2 * max_span) + 1,
            ):
                yield item, max(int(run[0]) - max_span, 0), int(
                    run[-1]
                ) + size + max_span


def fingerprint_items(
    items: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute `words`, shingle `hashes`, `weight` and `fingerprint` for items with any words."""
    for chunk in batches.text_chunks(items):
        shingled, rows = ShingleBatch(batches.as_strings(chunk["text"]), width), range(
            len(chunk)
        )
        fingerprints = [
            window_fingerprints(hashes, weights, np.array([0]), len(hashes))
            for hashes, weights in map(shingled.of_text, rows)
        ]
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "words": [" ".join(shingled.words(row)) for row in rows],
                "hashes": pa.ListArray.from_arrays(
                    shingled.bounds, shingled.hashes.view(np.int64)
                ),
                "weight": shingled.totals(),
                "fingerprint": np.concatenate(fingerprints).view(np.int64),
            }
        ).filter(shingled.n_words > 0)


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Compute the weighted SimHash of up to `size` shingles from each of the ascending `starts`."""
    region = slice(starts[0], starts[-1] + size)
    votes = (batches.unpack_bits(hashes[region]).astype(np.int64) * 2 - 1) * weights[
        region, None
    ]
    prefix_sums = np.concatenate((np.zeros((1, 64), np.int64), votes.cumsum(axis=0)))
    offsets = starts - starts[0]
    return batches.pack_bits(
        prefix_sums[np.minimum(offsets + size, len(votes))] > prefix_sums[offsets]
    )


def find_best_span(
    words: list[str], item_words: list[str], config: MatchConfig
) -> tuple[float, int, int]:
    """Return (similarity, start, word count) of the earliest best match, or zeros if none."""
    width = config.shingle_words
    threshold = config.min_similarity
    best = (0.0, 0, 0)
    if min(len(words), len(item_words)) < width:
        return (1.0, 0, len(words)) if words == item_words else best
    item_counts = Counter(_shingles(item_words, width))
    shingles = _shingles(words, width)
    item_weight = sum(
        n * (len(shingle) - width + 1) for shingle, n in item_counts.items()
    )
    weights = [len(shingle) - width + 1 for shingle in shingles]

    # The best span always starts and ends with a shingle from the item.
    starts = [i for i, shingle in enumerate(shingles) if shingle in item_counts]
    remaining_weight = sum(weights[start] for start in starts)
    for start in starts:
        unmatched = dict(item_counts)
        intersection = 0
        union = item_weight
        for end in range(start, starts[-1] + 1):
            if unmatched.get(shingles[end]):
                unmatched[shingles[end]] -= 1
                intersection += weights[end]
                if (score := intersection / union) >= threshold and score > best[0]:
                    best = score, start, end - start + width
            else:
                union += weights[end]
                if item_weight / union < max(threshold, best[0]):
                    break
        remaining_weight -= weights[start]
        if best[0] == 1 or remaining_weight / item_weight < max(threshold, best[0]):
            break
    return best


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `matches` for every row of `docs`, including duplicates.

    `benchmark` must have `item_id` and `text`. `matches` lists the `item_id`, `similarity`,
    `start_word` and `n_words` of each item's most similar span, with ties going to the earliest.
    A span may be longer or shorter than the item. Items shorter than a shingle are too common to
    flag unless they match a whole document. Texts that are null or have no words never match, on
    either side. Items are deduplicated, ids may be null, and other columns are ignored.
    """
    match = F.struct("item_id", "similarity", "start_word", "n_words")
    leaks = _find_leaks(docs, benchmark, config, shard_bytes)
    matches = leaks.groupBy("digest").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    return lookup(docs.select("doc_id", text_digest()), matches, ["digest"]).select(
        "doc_id",
        F.isnotnull("matches").alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    leaks = _find_leaks(docs, benchmark, config, shard_bytes)
    return new_rows_only(
        docs.select(row_struct(), text_digest()), leaks, ["digest"]
    ).select("row.*")


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, shard_bytes: int
) -> DataFrame:
    """Fingerprint the items on the executors and find matches in a single scan of the corpus.

    A benchmark of up to `shard_bytes` is broadcast. A larger one stays on the executors in shards
    of about that size. In that case the scan only prefilters texts that may match any item, and
    each candidate text is then searched against its candidate shards.
    """
    texts = docs.select(text_digest(), text_or_empty().alias("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    fingerprint = partial(fingerprint_items, width=config.shingle_words)
    if total_bytes <= shard_bytes:
        if len(item_table := items.mapInArrow(fingerprint, _ITEMS_SCHEMA).toArrow()):
            return _scan(texts, ItemIndex(item_table, config))
        return docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA).filter(F.lit(False))

    shard = F.pmod(
        F.xxhash64("item_id", "words"), F.lit(math.ceil(total_bytes / shard_bytes))
    )
    with scratch_folder(docs.sparkSession) as scratch:
        items = stage(items, scratch)
        shingle_filter = ShingleFilter.of(
            items, config.shingle_words, total_bytes // _BYTES_PER_SLOT + 1
        )
        shingle_filter = broadcast(docs.sparkSession, shingle_filter)
        items = stage(
            items.mapInArrow(fingerprint, _ITEMS_SCHEMA).withColumn("shard", shard),
            scratch,
        )
        texts = stage(
            _prefilter_texts(texts, shingle_filter, config.min_similarity), scratch
        )
        routed = stage(
            _route_to_shards(texts, items, shingle_filter, config.min_similarity),
            scratch,
        )
        return stage(_search_shards(routed, items, config, shard_bytes))


def _prefilter_texts(
    texts: DataFrame, filter_bc: Broadcast, threshold: float
) -> DataFrame:
    """Return the texts that pass the shingle filter, deduplicated by digest."""

    def filter_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.text_chunks(batch_iter):
            yield chunk.filter(
                filter_bc.value.passes(batches.as_strings(chunk["text"]), threshold)
            )

    return texts.mapInArrow(
        filter_batches, "digest binary, text string"
    ).dropDuplicates(["digest"])


def _route_to_shards(
    texts: DataFrame, items: DataFrame, filter_bc: Broadcast, threshold: float
) -> DataFrame:
    """Pair each text with every `shard` that may contain a matching item.

    The shared shingles must weigh at least `threshold` times an item that contains one of them.
    """

    def extract_shingles(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.text_chunks(batch_iter):
            shingled = ShingleBatch(
                batches.as_strings(chunk["text"]), filter_bc.value.width
            )
            in_filter = filter_bc.value.holds(shingled.hashes)
            yield pa.record_batch(
                {
                    "digest": chunk["digest"].take(shingled.owners[in_filter]),
                    "hash": shingled.hashes[in_filter].view(np.int64),
                    "shared": shingled.weights[in_filter],
                }
            )

    min_weight = F.min("weight").alias("weight")
    item_shingles = items.select(F.explode("hashes").alias("hash"), "shard", "weight")
    text_shingles = texts.mapInArrow(
        extract_shingles, "digest binary, hash long, shared long"
    )
    joined = text_shingles.join(
        item_shingles.groupBy("hash", "shard").agg(min_weight), "hash"
    )
    routes = joined.groupBy("digest", "shard").agg(
        F.sum("shared").alias("shared"), min_weight
    )
    routes = routes.filter(
        F.col("shared") >= (threshold - ROUNDING_MARGIN) * F.col("weight")
    )
    return lookup(routes.select("digest", "shard"), texts, ["digest"], "inner")


def _search_shards(
    routed: DataFrame, items: DataFrame, config: MatchConfig, tile_bytes: int
) -> DataFrame:
    """Search each shard's texts, salted into tiles of about `tile_bytes` to reduce skew."""

    def search_tile(texts: pa.Table, shard_items: pa.Table) -> pa.Table:
        leaks = list(
            _find_leaks_in_batches(texts.to_batches(), ItemIndex(shard_items, config))
        )
        return pa.Table.from_batches(leaks) if leaks else pa.table({})

    n_tiles = F.ceil(F.sum(F.octet_length("text")) / tile_bytes).alias("n_tiles")
    tile_counts = routed.groupBy("shard").agg(n_tiles)
    texts = lookup(routed, tile_counts, ["shard"], "inner").select(
        "shard",
        F.pmod(F.xxhash64("digest"), F.col("n_tiles")).alias("tile"),
        "digest",
        "text",
    )
    replicated_items = lookup(items, tile_counts, ["shard"], "inner").select(
        *items.columns,
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile"),
    )
    cogrouped = texts.groupBy("shard", "tile").cogroup(
        replicated_items.groupBy("shard", "tile")
    )
    return cogrouped.applyInArrow(search_tile, _LEAKS_SCHEMA)


def _scan(texts: DataFrame, index: ItemIndex) -> DataFrame:
    index_bc = broadcast(texts.sparkSession, index)
    leaks = stage(
        texts.mapInArrow(
            lambda batch_iter: _find_leaks_in_batches(batch_iter, index_bc.value),
            _LEAKS_SCHEMA,
        )
    )
    index_bc.destroy()
    return leaks


def _find_leaks_in_batches(
    texts: Iterable[pa.RecordBatch], index: ItemIndex
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.text_chunks(texts):
        if matches := list(index.search(batches.as_strings(chunk["text"]))):
            row_indices, item_ids, scores, starts, lengths = zip(*matches)
            yield pa.record_batch(
                {
                    "digest": chunk["digest"].take(list(row_indices)),
                    "item_id": pa.array(item_ids, pa.int64()),
                    "similarity": scores,
                    "start_word": starts,
                    "n_words": lengths,
                }
            )


def _shingles(words: list[str], width: int) -> list[str]:
    return list(map(" ".join, zip(*(words[offset:] for offset in range(width)))))
