"""Jobs that run each operator with its default parameters on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.llm import (
    credentials,
    decontamination,
    embeddings,
    language,
    lattice,
    personal_data,
    quality,
    simhash,
    spans,
    substrings,
    suffixes,
)
from askledger.llm.inputs import Folder, held_out, read, read_documents
from askledger.llm.pieces import PieceModel


def simhash_near_duplicates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_documents(spark, folder))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, folder: Folder) -> DataFrame:
    """Flag documents that contain benchmark items, listing the items and their positions."""
    docs = read_documents(spark, folder)
    benchmark = read(spark, folder, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def embedding_near_duplicates(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each vector's near-duplicate count, the first id in its cluster and a keep flag."""
    return embeddings.cluster_embeddings(read(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's PII counts by kind and all spans to mask."""
    detections = personal_data.find_personal_data(read_documents(spark, folder))
    report_cols = _span_report(
        personal_data.ENTITY_KINDS, personal_data.KINDS, by_start=False
    )
    return detections.select("doc_id", *report_cols)


def document_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    model = language.train_language_model(
        read_documents(spark, folder).filter(~held_out())
    )
    predictions = language.identify_languages(read_documents(spark, folder), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated = substrings.remove_repeated_passages(read_documents(spark, folder))
    return deduplicated.select("doc_id", "n_words", "n_removed", _kept_digest())


def repeated_bytes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove repeated byte strings; return byte and span counts and a digest of the rest."""
    deduplicated = suffixes.remove_repeated_bytes(read_documents(spark, folder))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _kept_digest()
    )


def document_quality(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document's quality, excluding held-out labels from training."""
    labels = read(spark, folder, "labels").filter(~held_out())
    scored = quality.score_by_labels(read_documents(spark, folder), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_tokens(
    spark: SparkSession, folder: Folder, model_path: Folder | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    return lattice.encode(read_documents(spark, folder), PieceModel.load(model_path))


def secret_spans(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's secret counts by kind and the spans of all credential parts."""
    detections = credentials.find_secrets(read_documents(spark, folder))
    report_cols = _span_report(
        credentials.STRONG_KINDS, credentials.KINDS, by_start=True
    )
    return detections.select("doc_id", *report_cols)


JOBS = (
    simhash_near_duplicates,
    benchmark_contamination,
    embedding_near_duplicates,
    personal_data_spans,
    document_languages,
    repeated_passages,
    repeated_bytes,
    document_quality,
    document_tokens,
    secret_spans,
)


def _kept_digest() -> Column:
    return F.sha2("kept", 256).alias("kept_sha256")


def _span_report(
    base_kinds: tuple[str, ...], kinds: tuple[str, ...], by_start: bool
) -> list[Column]:
    """Build report columns: counts and a digest of pattern-only spans, and a list of all spans."""
    spans_col = F.col("spans")
    base_listing = spans.format_spans(
        spans.filter_by_kind(spans_col, base_kinds), kinds, by_start
    )
    return [
        *(
            F.size(spans.filter_by_kind(spans_col, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(base_listing, 256).alias("base_sha256"),
        spans.format_spans(spans_col, kinds, by_start).alias("spans"),
    ]
