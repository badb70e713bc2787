"""Data quality checks that report constraint violations, since Parquet enforces no constraints."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.errors import ValidationError
from askledger.functions.labels import is_one_of
from askledger.functions.text import is_blank
from askledger.operators.dedup import duplicate_rows
from askledger.operators.joins import new_rows_only


@dataclass(frozen=True)
class Rule:
    """A row-level constraint. `broken` is the violation predicate and is never null."""

    name: str
    column: str
    broken: Column


def not_null(*columns: str) -> list[Rule]:
    """Require each column to be non-null. Empty strings are allowed."""
    return [Rule("not_null", column, F.isnull(column)) for column in columns]


def non_blank(*columns: str) -> list[Rule]:
    """Require each column to contain a non-whitespace character."""
    return [Rule("non_blank", column, is_blank(column)) for column in columns]


def in_domain(column: str, allowed: Iterable[str]) -> list[Rule]:
    """Require the column to be null or exactly match one of `allowed`."""
    return [Rule("domain", column, F.isnotnull(column) & ~is_one_of(column, *allowed))]


def max_length(limits: Mapping[str, int]) -> list[Rule]:
    """Limit the length of each column, measured in code points."""
    return [
        Rule(
            "max_length", column, F.isnotnull(column) & (F.char_length(column) > limit)
        )
        for column, limit in limits.items()
    ]


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return whether the row violates at least one of `rules`."""
    return reduce(or_, (rule.broken for rule in rules))


def violation_reasons(rules: Sequence[Rule]) -> Column:
    """The rules that the row breaks, as text such as 'not_null(question), domain(evaluation)'."""
    return F.concat_ws(
        ", ", *(F.when(r.broken, f"{r.name}({r.column})") for r in rules)
    )


def find_violations(
    df: DataFrame, rules: Sequence[Rule], *id_columns: str
) -> DataFrame:
    """Return one row per violation, with `id_columns`, `rule_name` and `column_name`."""
    violations = [
        F.when(rule.broken, F.struct(*_rule_label_columns(rule.name, rule.column)))
        for rule in rules
    ]
    invalid_df = df.filter(violates_any(rules))
    return invalid_df.select(
        *id_columns, F.inline(F.array_compact(F.array(*violations)))
    )


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `rule_name`, `column_name` and `breach_count` for each rule, in a single pass."""
    counts = [
        F.struct(
            *_rule_label_columns(rule.name, rule.column),
            F.count_if(rule.broken).alias("breach_count"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def as_violations(
    df: DataFrame, rule_name: str, column: str, *id_columns: str
) -> DataFrame:
    """Convert the output of a table-level check to the `find_violations` schema."""
    return df.select(*id_columns, *_rule_label_columns(rule_name, column))


def _rule_label_columns(rule_name: str, column: str) -> tuple[Column, Column]:
    return F.lit(rule_name).alias("rule_name"), F.lit(column).alias("column_name")


def refusals(
    df: DataFrame,
    group_column: str,
    rules: Sequence[Rule],
    primary_key: str | None = None,
) -> DataFrame:
    """Return each export or file (`group_column`) with violations, listing the rules in `reason`.

    If `primary_key` is given, a duplicate key within a group is also a violation.
    """
    flags = [
        F.bool_or(rule.broken).alias(f"_broken_{i}") for i, rule in enumerate(rules)
    ]
    group_rules = [
        replace(rule, broken=F.col(f"_broken_{i}")) for i, rule in enumerate(rules)
    ]
    if primary_key:
        per_key_df = df.groupBy(group_column, primary_key).agg(
            F.count(primary_key).alias("_uses"), *flags
        )
        unique_rule = Rule("primary_key", primary_key, F.col("_uses") > 1)
        return refusals(per_key_df, group_column, [*group_rules, unique_rule])
    rejected_df = df.groupBy(group_column).agg(*flags).filter(violates_any(group_rules))
    return rejected_df.select(
        group_column, violation_reasons(group_rules).alias("reason")
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. As in SQL, keys containing a null are exempt."""
    return duplicate_rows(df.dropna(subset=list(keys)), keys).select(*df.columns)


def check_foreign_key(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose non-null `column` has no matching `parent_key` in `parent_df`."""
    parent_keys_df = parent_df.select(F.col(parent_key).alias(column))
    return new_rows_only(df.filter(F.isnotnull(column)), parent_keys_df, [column])


def check_headers(files_df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return missing, extra and duplicate column names in each file's `header`, ignoring order."""
    header = F.array_compact("header")
    expected_header = F.lit(list(expected))
    problems = {
        "missing": F.array_except(expected_header, header),
        "extra": F.array_except(header, expected_header),
        "repeated": F.array_distinct(
            F.filter(
                header, lambda name, index: F.array_position(header, name) <= index
            )
        ),
    }
    names_by_problem = F.map_from_arrays(
        F.lit(list(problems)), F.array(*problems.values())
    )
    return files_df.select(
        "file_id", F.explode(names_by_problem).alias("problem", "names")
    ).select("file_id", "problem", F.explode("names").alias("column_name"))


def require_columns(
    actual: Sequence[str], expected: Sequence[str], table_name: str
) -> None:
    """Raise unless a table has exactly the expected column names, in any order."""
    if sorted(actual) != sorted(expected):
        missing = [name for name in expected if name not in actual]
        extra = [name for name in actual if name not in expected]
        raise ValidationError(
            f"{table_name} has the wrong columns: missing {missing}, extra {extra}"
        )
