"""Read-only data quality checks on the screening inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.domain import DUPLICATE
from askledger.functions.labels import all_matching_labels, first_matching_label
from askledger.functions.text import is_blank
from askledger.operators.joins import flag_present, lookup, union_by_name
from askledger.operators.profile import profile_nulls
from askledger.operators.screening import (
    clean_candidates,
    duplicate_ids,
    is_ready,
    readiness_summary,
)
from askledger.sources.inputs import (
    InputSource,
    list_corpus_years,
    read_table,
    read_verdicts,
)


def profile_intake_inputs(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile the row counts, columns and missing values of the candidates, corpora and verdicts."""
    table_names = [
        "qa_candidates",
        *(f"corpus_{year}" for year in list_corpus_years(spark, data)),
    ]
    tables = {
        name: read_table(spark, data, name).drop("row_ord") for name in table_names
    }
    tables["review_verdicts"] = read_verdicts(spark, data).drop("row_ord")
    return union_by_name(
        *(
            profile_nulls(df, df.columns).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        )
    )


def candidate_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count missing and duplicate IDs, missing text and ready rows, per source type and overall."""
    candidates = read_table(spark, data, "qa_candidates")
    return union_by_name(
        readiness_summary(candidates, ["source_type"]).select(
            F.lit(False).alias("is_total"), "*"
        ),
        readiness_summary(candidates).select(F.lit(True).alias("is_total"), "*"),
    )


def candidate_findings(spark: SparkSession, data: InputSource) -> DataFrame:
    """List issues an editor must fix: duplicate IDs, blank questions and answers without an ID."""
    candidates = read_table(spark, data, "qa_candidates")
    duplicate_id_counts = candidates.groupBy("qa_id").count().filter(F.col("count") > 1)
    findings = all_matching_labels(
        repeated_id=F.col("id_repeats"),
        blank_question=is_blank("question_raw"),
        answered_without_id=F.isnull("qa_id") & is_ready(),
    )
    return (
        flag_present(
            clean_candidates(candidates), duplicate_id_counts, ["qa_id"], "id_repeats"
        )
        .withColumn("finding", F.explode(findings))
        .select(
            "row_ord", "finding", "qa_id", "source_id", "question_raw", "answer_clean"
        )
        .orderBy("finding", F.asc_nulls_last("qa_id"), "row_ord")
    )


def review_verdict_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report each review verdict's effect and the number of candidates matching its ID."""
    verdicts = read_verdicts(spark, data)
    candidates_with_id = read_table(spark, data, "qa_candidates").filter(
        F.isnotnull("qa_id")
    )
    id_stats = (
        union_by_name(
            candidates_with_id.select("qa_id", "row_ord"), duplicate_ids(verdicts)
        )
        .groupBy("qa_id")
        .agg(
            F.count("row_ord").alias("candidate_rows"),
            F.bool_or(F.isnull("row_ord")).alias("called_duplicate"),
        )
    )
    effect = first_matching_label(
        no_id=F.isnull("qa_id"),
        unknown_id=F.col("candidate_rows") == 0,
        removes=F.col("review_result") == DUPLICATE,
        overruled=F.col("called_duplicate"),
        undecided=F.coalesce("review_result", F.lit("")) == "",
        otherwise="keeps",
    )
    return (
        lookup(verdicts, id_stats, ["qa_id"])
        .fillna({"candidate_rows": 0})
        .select(
            "row_ord",
            "qa_id",
            "review_result",
            "candidate_rows",
            effect.alias("effect"),
        )
    )
