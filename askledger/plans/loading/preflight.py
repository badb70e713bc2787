"""Read-only profiling and validation of exported sheets before they are loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askledger.functions.labels import first_matching_label
from askledger.operators import checks
from askledger.operators.dedup import duplicate_report, keep_first_flagged, top_k
from askledger.operators.joins import flag_present, union_by_name
from askledger.operators.loading import date_rule, sheet_rules
from askledger.operators.profile import summarize_duplicates, value_counts
from askledger.plans.loading.store import read_labelled_sheet
from askledger.schemas import LOAD_KEY, SHEET_COLUMNS, VERDICT_COLUMNS
from askledger.sources.inputs import InputSource, read_table


def profile_test_sheet(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile the sheets: shape, non-null counts, value counts, and a deduplication dry run."""
    sheet = read_labelled_sheet(spark, data).withColumnRenamed("batch_id", "batch")
    source_columns = {
        name: "raw_batch" if name == "batch_id" else name for name in SHEET_COLUMNS
    }
    totals = sheet.agg(
        F.count("*").alias("rows"),
        F.count_if(date_rule().broken).alias("bad_dates"),
        *(F.count(column).alias(name) for name, column in source_columns.items()),
    )
    profile_metrics = {
        "shape": {"rows": F.col("rows"), "columns": F.lit(len(SHEET_COLUMNS))},
        "non_null": {name: F.col(name) for name in SHEET_COLUMNS},
        "checks": {
            "null_question": F.col("rows") - F.col("question"),
            "unparsable_batch": F.col("bad_dates"),
        },
    }
    dedup_metrics = {
        "duplicate_rows": F.col("duplicate_count"),
        "after_dedup": F.col("kept_count"),
        "removed": F.col("removed_count"),
    }
    frequencies = value_counts(sheet, ["evaluation", "category", "raw_batch", "batch"])
    is_null_batch = (F.col("column_name") == "batch") & F.isnull("value")
    return union_by_name(
        _unpivot_summary(totals, profile_metrics),
        frequencies.filter(~is_null_batch).toDF("section", "item", "n"),
        _unpivot_summary(
            summarize_duplicates(sheet, ["test_id"]),
            {"checks": {"surplus_test_id": F.col("removed_count")}},
        ),
        _unpivot_summary(
            summarize_duplicates(sheet, ["batch", "question"]),
            {"checks": dedup_metrics},
        ),
    ).orderBy("section", F.desc("n"), F.asc_nulls_last("item"))


def _unpivot_summary(
    summary: DataFrame, sections: dict[str, dict[str, Column]]
) -> DataFrame:
    """Unpivot the metrics of a one-row summary into rows of `section`, `item` and `n`."""
    metric_structs = [
        F.struct(
            F.lit(section).alias("section"), F.lit(item).alias("item"), n.alias("n")
        )
        for section, items in sections.items()
        for item, n in items.items()
    ]
    return summary.select(F.inline(F.array(*metric_structs)))


def preview_exports(
    spark: SparkSession, data: InputSource, rows_per_export: int = 5
) -> DataFrame:
    """Return the first `rows_per_export` raw rows of each export."""
    sheet = read_table(spark, data, "test_sheet")
    first_rows = top_k(sheet, ["export_id"], ["row_ord"], rows_per_export, "row_no")
    return first_rows.select("export_id", "row_no", "row_ord", *SHEET_COLUMNS)


def parse_batch_dates(spark: SparkSession, data: InputSource) -> DataFrame:
    """Parse each sheet row's batch date into a timestamp and month label, flagging parse errors."""
    return read_labelled_sheet(spark, data).select(
        "row_ord",
        "raw_batch",
        "tested_at",
        "batch_id",
        date_rule().broken.alias("parse_error"),
    )


def validate_sheet_rows(spark: SparkSession, data: InputSource) -> DataFrame:
    """List each row's violations of results table constraints, checking uniqueness per export."""
    sheet = read_labelled_sheet(spark, data)
    id_columns = "row_ord", "export_id"
    duplicate_ids = checks.check_unique(sheet, ["export_id", "test_id"])
    duplicate_keys = checks.check_unique(sheet, ["export_id", *LOAD_KEY])
    return union_by_name(
        checks.find_violations(sheet, sheet_rules(), *id_columns),
        checks.as_violations(duplicate_ids, "primary_key", "test_id", *id_columns),
        checks.as_violations(duplicate_keys, "unique_pair", "question", *id_columns),
    )


def validate_exports(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report whether each export passes initial load validation, with its deduplication counts."""
    sheet = read_labelled_sheet(spark, data)
    violation_counts = {
        "bad_dates": F.count_if(date_rule().broken),
        "null_ids": F.count_if(F.isnull("test_id")),
        "null_questions": F.count_if(F.isnull("question")),
        "surplus_ids": F.count("*") - 1,
    }
    per_id = sheet.groupBy("export_id", "test_id").agg(
        *(count.alias(name) for name, count in violation_counts.items())
    )
    per_export = per_id.groupBy("export_id").agg(
        *(F.sum(name).alias(name) for name in violation_counts)
    )
    return per_export.join(
        summarize_duplicates(sheet, LOAD_KEY, by=["export_id"]), "export_id"
    ).select(
        "export_id",
        "row_count",
        *violation_counts,
        "kept_count",
        "removed_count",
        (F.greatest(*violation_counts) == 0).alias("passes"),
    )


def check_against_stored(spark: SparkSession, data: InputSource) -> DataFrame:
    """Classify each exported test as new, already stored, a verdict change, or an id conflict."""
    results = read_table(spark, data, "test_results")
    sheet = read_labelled_sheet(spark, data).filter(
        ~date_rule().broken & F.isnotnull("question")
    )
    tests = sheet.select("row_ord", "test_id", *LOAD_KEY, *VERDICT_COLUMNS)

    tests = keep_first_flagged(tests, results, LOAD_KEY, "pair_stored")
    tests = flag_present(
        tests, results, [*LOAD_KEY, *VERDICT_COLUMNS], "verdict_stored"
    )
    tests = flag_present(tests, results, ["test_id"], "id_stored")
    status = first_matching_label(
        stored=F.col("verdict_stored"),
        verdict_differs=F.col("pair_stored"),
        id_taken=F.col("id_stored"),
        otherwise="new",
    )
    return tests.select("row_ord", "test_id", *LOAD_KEY, status.alias("status"))


def duplicate_tests_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the sheet rows that share a month and question, flagging the one a load keeps."""
    tests = read_labelled_sheet(spark, data).select(
        "row_ord", "test_id", *LOAD_KEY, "evaluation"
    )
    is_first = (F.col("row_ord") == F.col("first_row_ord")).alias("kept")
    return duplicate_report(tests, LOAD_KEY).select(
        *tests.columns, "group_size", is_first
    )
