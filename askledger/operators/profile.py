"""Data profiling for any table: row counts, null counts, value frequencies and duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_columns(
    columns: Mapping[str, Column | str], name_column: str, value_column: str
) -> Column:
    """Return a generator that unpivots same-typed columns into (`name_column`, `value_column`) rows."""
    return F.stack(
        F.lit(len(columns)),
        *(arg for label, column in columns.items() for arg in (F.lit(label), column)),
    ).alias(name_column, value_column)


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the table's shape and each column's null and non-null counts in a single pass."""
    counts_df = df.agg(
        F.count("*").alias("row_count"), *(F.count(c).alias(c) for c in columns)
    )
    per_column_df = counts_df.select(
        "row_count",
        unpivot_columns({c: c for c in columns}, "column_name", "non_null_count"),
    )
    return per_column_df.select(
        "column_name",
        F.lit(len(columns)).alias("column_count"),
        "row_count",
        "non_null_count",
        (F.col("row_count") - F.col("non_null_count")).alias("null_count"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (`n`) of each `value` per string column, including nulls, in one pass."""
    unpivoted_df = df.select(
        unpivot_columns({c: c for c in columns}, "column_name", "value")
    )
    return unpivoted_df.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def summarize_duplicates(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the effect of deduplicating on `keys` within each `by` group.

    Returns `row_count`, `kept_count`, `removed_count` (rows after the first for each key) and
    `duplicate_count` (all rows with a duplicate key, including the first).
    """
    group_size = F.col("count")
    return (
        df.groupBy(*by, *keys)
        .count()
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum(group_size)).alias("row_count"),
            F.count("*").alias("kept_count"),
            F.zeroifnull(F.sum(group_size - 1)).alias("removed_count"),
            F.zeroifnull(F.sum(F.when(group_size > 1, group_size))).alias(
                "duplicate_count"
            ),
        )
    )
