"""Validate and deduplicate sheet rows for loading into the results table."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.domain import EVALUATIONS, LENGTH_LIMITS, SUCCESS
from askledger.functions.dates import batch_label, parse_batch_date
from askledger.operators import checks
from askledger.operators.checks import Rule
from askledger.operators.dedup import INPUT_ORDER, Order, keep_first_flagged
from askledger.operators.joins import flag_present, new_rows_only, union_by_name
from askledger.schemas import LOAD_KEY, RESULT_COLUMNS, SHEET_COLUMNS
from askledger.workspace import materialize, run_concurrently


def label_batches(sheet_df: DataFrame) -> DataFrame:
    """Replace the date in `batch_id` with its month label.

    The original value is kept in `raw_batch` and the parsed date in `tested_at`.
    """
    parsed_df = sheet_df.withColumns(
        {"raw_batch": F.col("batch_id"), "tested_at": parse_batch_date("batch_id")}
    )
    return parsed_df.withColumn("batch_id", batch_label("tested_at"))


def date_rule() -> Rule:
    """Require a labelled row's batch date to be null or parseable."""
    return Rule(
        "date_form", "batch_id", F.isnotnull("raw_batch") & F.isnull("tested_at")
    )


def identity_rules() -> list[Rule]:
    """Return the key column rules that a labelled row must pass before deduplication."""
    return [date_rule(), *checks.not_null("test_id", "question")]


def content_rules() -> list[Rule]:
    """Return the domain and length constraints of the results table."""
    limited_columns = [
        name for name in SHEET_COLUMNS if name in LENGTH_LIMITS and name != "batch_id"
    ]
    return [
        *checks.in_domain("evaluation", EVALUATIONS),
        *checks.max_length({name: LENGTH_LIMITS[name] for name in limited_columns}),
    ]


def sheet_rules() -> list[Rule]:
    """Return all row-level rules for labelled sheet rows."""
    return identity_rules() + content_rules()


def conform_results(labelled_df: DataFrame) -> DataFrame:
    """Conform labelled rows to the results schema.

    Sheets contain only successfully collected replies and have no retest links.
    """
    return labelled_df.withColumns(
        {
            "collection_status": F.lit(SUCCESS),
            "retest_of_test_id": F.lit(None).cast("string"),
        }
    ).select(*RESULT_COLUMNS)


@dataclass(frozen=True)
class RowValidationResult:
    """The result of validating labelled sheet rows individually."""

    rows: DataFrame
    """All input rows."""

    offered: DataFrame
    """One valid row per batch and question; `pair_stored` flags pairs already in the table."""

    inserted: DataFrame
    """The `offered` rows to insert: the first per test_id among those with a new pair and id."""

    def rejected(self) -> DataFrame:
        """Return invalid rows and new questions with a conflicting test_id, with a `reason`."""
        rules = sheet_rules()
        invalid_df = self.rows.filter(checks.violates_any(rules))
        new_pairs_df = self.offered.filter(~F.col("pair_stored")).drop("pair_stored")
        conflicts_df = new_pairs_df.join(self.inserted, "row_ord", "left_anti")
        return union_by_name(
            invalid_df.withColumns(
                {"outcome": F.lit("invalid"), "reason": checks.violation_reasons(rules)}
            ),
            conflicts_df.withColumns(
                {
                    "outcome": F.lit("id_conflict"),
                    "reason": F.lit("primary_key(test_id)"),
                }
            ),
        )

    def outcomes(self) -> DataFrame:
        """Return all rows with an `outcome`: invalid, repeat, stored, id_conflict or inserted."""
        flagged_df = self.rows.join(
            self.offered.select("row_ord", "pair_stored"), "row_ord", "left"
        )
        inserted_df = self.inserted.select("row_ord", F.lit(True).alias("_added"))
        outcome = (
            F.when(checks.violates_any(sheet_rules()), "invalid")
            .when(F.isnull("pair_stored"), "repeat")
            .when(F.col("pair_stored"), "stored")
            .when(F.isnull("_added"), "id_conflict")
            .otherwise("inserted")
        )
        return flagged_df.join(inserted_df, "row_ord", "left").select(
            *self.rows.columns, outcome.alias("outcome")
        )


def validate_rows(
    labelled_df: DataFrame,
    stored_pairs_df: DataFrame,
    stored_ids_df: DataFrame,
    order_by: Order = INPUT_ORDER,
) -> RowValidationResult:
    """Validate rows against the stored keys, keeping the first per batch and question by `order_by`.

    Both deduplication steps use aggregation, so a heavily skewed question adds no extra cost.
    """
    valid_df = labelled_df.filter(~checks.violates_any(sheet_rules()))
    candidates_df = materialize(
        keep_first_flagged(valid_df, stored_pairs_df, LOAD_KEY, "pair_stored", order_by)
    )
    new_pairs_df = candidates_df.filter(~F.col("pair_stored")).drop("pair_stored")
    first_per_id_df = keep_first_flagged(
        new_pairs_df, stored_ids_df, ["test_id"], "id_stored"
    )
    inserted_df = materialize(
        first_per_id_df.filter(~F.col("id_stored")).drop("id_stored")
    )
    return RowValidationResult(labelled_df, candidates_df, inserted_df)


@dataclass(frozen=True)
class ExportValidationResult:
    """The result of validating labelled sheet rows, accepting or rejecting each export as a whole."""

    invalid: DataFrame
    """`export_id` and `reason` of the exports that fail key validation."""

    offered: DataFrame
    """The distinct batch and question pairs of each export that passes key validation."""

    remaining: DataFrame
    """`export_id` and `row_ord` of the first row of each `offered` pair not already stored."""

    rejected: DataFrame
    """`export_id` and `reason` of the exports with a `remaining` row that violates a constraint."""

    inserted: DataFrame
    """The `remaining` rows of the accepted exports, conformed to the results schema."""


def validate_exports(
    labelled_df: DataFrame, read_keys: Callable[[], tuple[DataFrame, DataFrame]]
) -> ExportValidationResult:
    """Validate exports against the stored pairs and ids returned by `read_keys`.

    Only keys and violation flags are shuffled during validation. The other columns are fetched
    once at the end, for the rows to insert.
    """
    (stored_pairs_df, stored_ids_df), invalid_df = run_concurrently(
        labelled_df.sparkSession,
        read_keys,
        lambda: materialize(
            checks.refusals(labelled_df, "export_id", identity_rules(), "test_id")
        ),
    )
    rules = {f"_breaks_{i}": rule for i, rule in enumerate(content_rules())}
    violation_flags = (rule.broken.alias(name) for name, rule in rules.items())
    keys_df = labelled_df.select(
        "row_ord", "export_id", "test_id", *LOAD_KEY, *violation_flags
    )
    valid_df = new_rows_only(keys_df, invalid_df, ["export_id"])
    deduped_df = keep_first_flagged(valid_df, stored_pairs_df, LOAD_KEY, "pair_stored")
    new_pairs_df = materialize(deduped_df.filter(~F.col("pair_stored")).drop(*LOAD_KEY))

    id_counts_df = (
        union_by_name(new_pairs_df.select("test_id"), stored_ids_df)
        .groupBy("test_id")
        .count()
    )
    flagged_df = flag_present(
        new_pairs_df, id_counts_df.filter(F.col("count") > 1), ["test_id"], "id_taken"
    )
    table_rules = [
        Rule("primary_key", "test_id", F.col("id_taken")),
        *(replace(rule, broken=F.col(name)) for name, rule in rules.items()),
    ]
    rejected_df = materialize(checks.refusals(flagged_df, "export_id", table_rules))

    accepted_df = new_rows_only(new_pairs_df, rejected_df, ["export_id"]).select(
        "row_ord"
    )
    inserted_df = materialize(
        conform_results(labelled_df.join(accepted_df, "row_ord", "left_semi"))
    )
    candidates_df = valid_df.select("export_id", *LOAD_KEY).distinct()
    return ExportValidationResult(
        invalid_df, candidates_df, new_pairs_df, rejected_df, inserted_df
    )
