"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the previous stage's full output. All but the last preserve the columns of `docs`. See the operator
docstrings for how nulls, ties and duplicate rows are handled. Every stage returns empty output for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.llm import decontamination, language, lattice, personal_data, simhash
from askledger.llm.inputs import Folder, held_out, read, read_documents
from askledger.llm.pieces import PieceModel
from askledger.llm.staging import stage
from askledger.sources.files import scratch_folder


def identify_language(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Train a classifier on the documents' language labels and drop texts matching no language."""
    return language.filter_by_language_score(
        docs, language.train_language_model(docs.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Mask PII and the words that reveal it, then recompute `n_chars` if present."""
    masked = personal_data.sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Encode each text with SentencePiece and check that the token IDs decode to the original."""
    return lattice.encode(docs, PieceModel.load())


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as staging_dir:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir), staging_dir)
        return stage(final_stage(spark, docs, sf_dir))
