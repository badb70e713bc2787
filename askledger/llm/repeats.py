"""Find the maximal repeats in a corpus and all their occurrences.

The suffix arrays in `suffixes` report a long repeat as overlapping fragments, one per context.
This module merges fragments with the same occurrences and extends them until those diverge.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askledger.llm import anchors, batches, suffixes
from askledger.llm.staging import digest_of, stage, text_digest, text_or_empty
from askledger.operators.joins import lookup, union_by_name
from askledger.sources.files import scratch_folder

_FRAGMENTS_SCHEMA = "variant binary, piece long, offset long, length long"
_REACH_FACTOR = 16


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = suffixes.MIN_LENGTH,
    bucket_limit: int = anchors.BUCKET_LIMIT,
) -> DataFrame:
    """Return `repeat_id`, `length`, `doc_id` and `start` (in bytes) for each repeat occurrence.

    A repeat is at least `min_length` bytes long and maximal: extending it at either end would lose
    an occurrence. Its id is a digest of its bytes. Every repeated string of `min_length` lies
    within a reported repeat. Repeats that only arise where more frequent ones overlap are omitted.

    Null texts have no repeats, duplicate rows count once, ids may be null, and other columns are
    ignored.
    """
    doc_digests = docs.select(text_digest(), "doc_id").distinct()
    with scratch_folder(docs.sparkSession) as scratch_dir:
        contexts = anchors.build_contexts(
            docs, suffixes.Minimizers(min_length), scratch_dir, bucket_limit
        )
        fragments = stage(_find_fragments(contexts, min_length), scratch_dir)
        texts = docs.select(text_digest(), text_or_empty().cast("binary").alias("data"))
        texts = stage(texts.dropDuplicates(["digest"]), scratch_dir)
        substring_repeats = _extend_fragments(
            stage(_merge_fragments(fragments), scratch_dir), texts, scratch_dir
        )

        duplicates = texts.join(
            doc_digests.groupBy("digest").count().filter("count > 1"), "digest"
        )
        whole_texts = duplicates.withColumns(
            {"start": F.lit(0), "length": F.length("data")}
        )
        repeats = union_by_name(
            substring_repeats.join(texts, "digest"),
            whole_texts.filter(F.col("length") >= min_length),
        )
        repeat_id = digest_of(F.substr("data", F.col("start") + 1, "length")).alias(
            "repeat_id"
        )
        occurrences = repeats.select(repeat_id, "length", "digest", "start").distinct()
        return stage(
            occurrences.join(doc_digests, "digest").select(
                "repeat_id", "length", "doc_id", "start"
            )
        )


def _find_fragments(contexts: anchors.Contexts, min_length: int) -> DataFrame:
    """Return `piece`, `length`, `digest` and `start` for each repeat occurrence in the contexts."""

    def list_occurrences(variants: pa.RecordBatch) -> pa.RecordBatch:
        _, rows, offsets, lengths = suffixes.repeat_occurrences(variants, min_length)
        data, bounds = batches.flatten_bytes(batches.as_bytes(variants["content"]))
        starts = bounds[rows] + offsets
        return pa.record_batch(
            {
                "variant": variants["variant"].take(rows),
                "piece": batches.span_hashes(data, starts, starts + lengths).view(
                    "int64"
                ),
                "offset": offsets,
                "length": lengths,
            }
        )

    fragments = contexts.by_bucket(
        list_occurrences, _FRAGMENTS_SCHEMA, suffixes.VARIANTS_PER_BATCH
    )
    occurrences = contexts.places.join(fragments, "variant").join(
        contexts.texts, "text_id"
    )
    start = (F.col("start") + F.col("offset")).alias("start")
    return occurrences.select(
        F.struct("bucket", "piece", "length").alias("piece"), "length", "digest", start
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping fragments that occur in the same texts at the same relative offsets."""
    origins = fragments.groupBy("piece").agg(
        F.min(F.struct("digest", "start")).alias("origin")
    )
    start = F.col("origin.start")
    end = F.col("origin.start") + F.col("length")
    layout_hash = F.bit_xor(F.xxhash64("digest", F.col("start") - start)).alias(
        "layout"
    )
    layouts = (
        lookup(fragments, origins, ["piece"])
        .groupBy("piece", "origin", "length")
        .agg(layout_hash)
    )

    window = Window.partitionBy("origin.digest", "layout").orderBy(start, end)
    prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = layouts.withColumn(
        "opening", F.when(F.coalesce(start > prev_end, F.lit(True)), start)
    )
    runs = runs.withColumn("opening", F.max("opening").over(window))
    merged = runs.groupBy("origin.digest", "layout", "opening").agg(
        F.min_by("piece", start).alias("piece"),
        (F.max(end) - F.min(start)).alias("length"),
    )
    return lookup(
        fragments.drop("length"), merged.select("piece", "length"), ["piece"], "inner"
    )


def _extend_fragments(
    fragments: DataFrame, texts: DataFrame, scratch_dir: str
) -> DataFrame:
    """Extend each fragment both ways while all occurrences match, widening the scan each pass.

    The longest common prefix of a set of strings equals that of its lexicographic min and max.
    """
    start, length = F.col("start"), F.col("length")
    finished, scan_bytes = [fragments.limit(0)], 1
    while not fragments.isEmpty():
        scan_bytes *= _REACH_FACTOR
        lookback = F.least(start, F.lit(scan_bytes))
        left_hex = F.reverse(F.hex(F.substr("data", start - lookback + 1, lookback)))
        right_hex = F.hex(F.substr("data", start + length + 1, F.lit(scan_bytes)))
        extensions = (
            fragments.join(texts, "digest")
            .groupBy("piece")
            .agg(
                _common_prefix_length(F.min(left_hex), F.max(left_hex)).alias("left"),
                _common_prefix_length(F.min(right_hex), F.max(right_hex)).alias(
                    "right"
                ),
            )
        )
        left, right = F.col("left"), F.col("right")
        extended = lookup(fragments, extensions, ["piece"]).withColumns(
            {"start": start - left, "length": left + length + right}
        )
        extended = stage(extended, scratch_dir)
        hit_limit = F.greatest(left, right) == scan_bytes
        finished.append(extended.filter(~hit_limit))
        fragments = extended.filter(hit_limit).drop("left", "right")
    return union_by_name(*finished)


def _common_prefix_length(hex_a: Column, hex_b: Column) -> Column:
    digits = (
        F.split(F.concat(text, F.lit(sentinel)), "")
        for text, sentinel in ((hex_a, "<"), (hex_b, ">"))
    )
    return F.floor(
        (F.array_position(F.zip_with(*digits, lambda a, b: a == b), False) - 1) / 2
    )
