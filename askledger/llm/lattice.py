"""SentencePiece encoding using a DataFrame-based lattice, and the corresponding decoding.

Each distinct word in the corpus is encoded once: its substrings are joined to the piece table, the
resulting edges are grouped by word, and Viterbi runs as a fold over them. The encodings are then
mapped back to the documents. A bounded number of frequent words is broadcast; the rest are joined.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.llm import batches
from askledger.llm.pieces import MERGE_FIELD_BITS, PieceModel
from askledger.llm.staging import broadcast, stage, text_or_empty
from askledger.operators.joins import lookup
from askledger.sources.files import scratch_folder

FREQUENT_WORDS = 100_000
MAX_BROADCAST_PIECES = 1 << 20

_CHUNK_BYTES = 2 << 20
_BYTES_PER_TASK = 100_000
_MAX_TASKS = 1 << 16
# Hash-aggregate edges, falling back to a sort that can spill once a task has this many words.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "20000"
}

# Terminates every merge list, so that an additional merge always lowers the cost.
_MERGE_SENTINEL = 2**63 - 1
# Bit widths of a packed step's fields. A single character's preference is its length in bytes.
_PLACE_BITS = 9
_PREFERENCE_BITS = 18
_ID_BITS = 24
_MULTI_CHAR_PREFERENCE = 5


def encode(
    docs: DataFrame, model: PieceModel, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `round_trip` per row, including duplicates.

    Token ids match the SentencePiece library, without BOS or EOS tokens. `round_trip` indicates
    whether decoding reproduces the text, which holds unless the model normalises the text or it
    contains the model's whitespace marker. Null and empty texts produce no tokens. Document ids
    may be null, and other columns are ignored.
    """
    spark = docs.sparkSession
    model_bc = broadcast(spark, model)
    text = F.make_valid_utf8(text_or_empty())
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )
    with scratch_folder(spark) as scratch:
        word_counts = stage(_count_words(texts, model_bc), scratch)
        lexicon = stage(encode_words(word_counts, model), scratch, _HASH_AGGREGATE_CONF)
        frequent_lexicon = lexicon.filter(
            F.col("n") > _rare_count_threshold(word_counts, frequent_words)
        )
        frequent_lexicon = spark.sparkContext.broadcast(
            frequent_lexicon.select("word", "ids").toArrow()
        )
        rare_words = _extract_rare_words(texts, model_bc, frequent_lexicon).join(
            lexicon, "word"
        )
        rare_words = stage(rare_words.drop("word", "n"), scratch)
        ordered_ids = F.sort_array(F.collect_set(F.struct("slot", "ids")))["ids"]
        rare_tokens = stage(
            rare_words.groupBy("doc_id", "version").agg(ordered_ids.alias("rare"))
        )
    # Without a shuffle between them, compression and assembly would each hold a Python worker.
    joined = lookup(
        _compress_texts(texts), rare_tokens.hint("merge"), ["doc_id", "version"]
    )
    return _assemble_tokens(joined, model_bc, frequent_lexicon)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `text` for every row.

    A null list decodes to null, null or invalid ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    model_bc = broadcast(encoded.sparkSession, model)

    @F.arrow_udf("binary")
    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        slices = batches.slice_by_size(
            token_ids.value_lengths().fill_null(0).to_numpy(), _CHUNK_BYTES
        )
        return pa.array(
            [
                text
                for row_slice in slices
                for text in model_bc.value.decode(token_ids[row_slice])
            ]
        )

    text = F.when(
        F.isnotnull("token_ids"),
        F.make_valid_utf8(decode_tokens("token_ids").cast("string")),
    )
    return encoded.select("doc_id", text.alias("text"))


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token `ids` for each distinct `word` produced by `PieceModel.split`."""
    spark = words.sparkSession
    total_bytes = words.agg(F.sum(F.length("word"))).first()[0] or 0
    n_partitions = min(math.ceil(total_bytes / _BYTES_PER_TASK), _MAX_TASKS)
    n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
    max_piece_len = pc.max(pc.binary_length(model.pieces["piece"])).as_py()
    pieces = spark.createDataFrame(model.pieces)
    if len(model.pieces) <= MAX_BROADCAST_PIECES:
        pieces = F.broadcast(pieces)

    start, end = F.col("start"), F.col("end")
    edges = (
        words.repartition(n_partitions, "word")
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(F.sequence(F.greatest(end - max_piece_len, F.lit(0)), end - 1)),
        )
        .withColumn("piece", F.substr("word", start + 1, end - start))
        .join(pieces, "piece")
    )
    # Prefer a whole character over its last byte.
    single_char_step = F.when(
        F.isnull("cost"), _pack_step(end, end - start, start, F.col("id"))
    )
    multi_char_edge = F.when(
        F.isnotnull("cost"), F.struct("end", "start", "id", "cost")
    )
    lattices = edges.groupBy(words.columns).agg(
        F.collect_list(single_char_step).alias("singles"),
        F.sort_array(F.collect_list(multi_char_edge)).alias("edges"),
    )
    steps = F.concat("singles", _viterbi(F.col("edges"), model.is_byte_pair))
    return lattices.select(*words.columns, _backtrack(steps).alias("ids"))


def _viterbi(edges: Column, is_byte_pair: bool) -> Column:
    """Fold over edges sorted by end position, returning the steps that lowered the path cost.

    Single characters have zero cost, so the best path to a position is that of the last step
    ending at or before it.
    """

    def add_cost(path_cost: Column, edge: Column) -> Column:
        if not is_byte_pair:
            return path_cost + edge["cost"]
        offset = F.shiftleft(edge["start"].cast("long"), MERGE_FIELD_BITS)
        merges = F.transform(edge["cost"], lambda merge: merge + offset)
        return F.sort_array(F.flatten(F.array(path_cost, merges)))

    def make_path(end: Column, start: Column, piece_id: Column, cost: Column) -> Column:
        return F.array(
            F.struct(
                end.alias("end"),
                start.alias("start"),
                piece_id.alias("id"),
                cost.alias("cost"),
            )
        )

    def relax_edge(paths: Column, edge: Column) -> Column:
        def keep_if_cheaper(paths: Column, cost: Column) -> Column:
            extended = F.flatten(
                F.array(paths, make_path(edge["end"], edge["start"], edge["id"], cost))
            )
            return F.when(cost < F.element_at(paths, -1)["cost"], extended).otherwise(
                paths
            )

        predecessor = F.element_at(
            F.filter(paths, lambda path: path["end"] <= edge["start"]), -1
        )
        # Aggregate over a one-element array so the cost is evaluated once, though used twice.
        return F.aggregate(
            F.array(add_cost(predecessor["cost"], edge)), paths, keep_if_cheaper
        )

    initial_cost = F.array(F.lit(_MERGE_SENTINEL)) if is_byte_pair else F.lit(0.0)
    paths = F.aggregate(
        edges,
        make_path(F.lit(0), F.lit(0), F.lit(0).cast("long"), initial_cost),
        relax_edge,
    )
    return F.transform(
        F.filter(paths, lambda path: path["end"] > 0),
        lambda path, i: _pack_step(
            path["end"], i + _MULTI_CHAR_PREFERENCE, path["start"], path["id"]
        ),
    )


def _pack_step(
    end: Column, preference: Column, start: Column, piece_id: Column
) -> Column:
    """Pack a piece and its position in a word into a long that sorts by end, then preference."""
    packed = end.cast("long")
    for field, bits in (
        (preference, _PREFERENCE_BITS),
        (start, _PLACE_BITS),
        (piece_id, _ID_BITS),
    ):
        packed = F.shiftleft(packed, bits) + field
    return packed


def _backtrack(steps: Column) -> Column:
    """Backtrack from the end of the word along the highest-preference steps to get token ids."""

    def extend_path(path: Column, step: Column) -> Column:
        end = F.shiftright(step, _PREFERENCE_BITS + _PLACE_BITS + _ID_BITS)
        path_start = F.shiftright(F.get(path, 0), _ID_BITS) % (1 << _PLACE_BITS)
        return F.when(end != path_start, path).otherwise(F.array_prepend(path, step))

    best_path = F.aggregate(
        F.sort_array(steps, asc=False), F.array().cast("array<long>"), extend_path
    )
    return F.transform(best_path, lambda step: (step % (1 << _ID_BITS)).cast("int"))


def _split_batches(
    batch_iter: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    for chunk in batches.text_chunks(batch_iter, _CHUNK_BYTES):
        yield chunk, *model.split(batches.as_bytes(chunk["text"]))


def _count_words(texts: DataFrame, model_bc: Broadcast) -> DataFrame:
    def count_per_chunk(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _split_batches(batch_iter, model_bc.value):
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    partial_counts = texts.select("text").mapInArrow(
        count_per_chunk, "word binary, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _rare_count_threshold(word_counts: DataFrame, frequent_words: int) -> int:
    """Return the smallest count exceeded by at most `frequent_words` words.

    The histogram is safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    """
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > frequent_words
    return int(histogram["n"].to_numpy()[exceeds_limit].max(initial=0))


def _extract_rare_words(
    texts: DataFrame, model_bc: Broadcast, frequent_bc: Broadcast
) -> DataFrame:
    """Return each text's words that are not in the frequent lexicon, numbered by `slot`."""

    def extract_words(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, bounds in _split_batches(batch_iter, model_bc.value):
            positions = np.flatnonzero(
                pc.invert(pc.is_in(words, frequent_bc.value["word"]))
            )
            row_indices, slots = batches.expand_counts(
                np.diff(np.searchsorted(positions, bounds))
            )
            keys = {
                name: chunk[name].take(row_indices) for name in ("doc_id", "version")
            }
            yield pa.record_batch(
                {**keys, "slot": slots, "word": words.take(positions)}
            )

    return texts.mapInArrow(
        extract_words, "doc_id long, version long, slot long, word binary"
    )


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts with zstd, to about half the size the shuffle codec would produce."""

    @F.arrow_udf("binary")
    def compress(raw_texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        chunks = (
            batches.as_bytes(raw_texts[row_slice])
            for row_slice in batches.chunk_slices(raw_texts)
        )
        return pa.array(
            [compressor.compress(text) for chunk in chunks for text in chunk],
            pa.binary(),
        )

    return texts.withColumns({"size": F.octet_length("text"), "text": compress("text")})


def _assemble_tokens(
    docs: DataFrame, model_bc: Broadcast, frequent_bc: Broadcast
) -> DataFrame:
    def assemble(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        frequent_ids = (
            frequent_bc.value["ids"].combine_chunks().cast(pa.list_(pa.int32()))
        )
        for batch in batch_iter:
            for row_slice in batches.slice_by_size(
                batch["size"].to_numpy(), _CHUNK_BYTES
            ):
                chunk = batch[row_slice]
                texts = list(
                    map(decompressor.decompress, batches.as_bytes(chunk["text"]))
                )
                words, bounds = model_bc.value.split(texts)

                indices = (
                    pc.index_in(words, frequent_bc.value["word"])
                    .fill_null(-1)
                    .to_numpy()
                    .copy()
                )
                rare_ids = chunk["rare"].flatten().cast(frequent_ids.type)
                indices[indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))
                ids_by_word = pa.concat_arrays([frequent_ids, rare_ids]).take(indices)
                token_ids = pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(bounds), ids_by_word.values
                )
                decoded = model_bc.value.decode(token_ids)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                        "token_ids": token_ids,
                        "round_trip": [
                            actual == expected
                            for actual, expected in zip(decoded, texts)
                        ],
                    }
                )

    schema = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"
    return docs.mapInArrow(assemble, schema)
