"""Deduplicate rows by key and report duplicates. All key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askledger.operators.joins import lookup, union_by_name

Order = Sequence[Column | str]
INPUT_ORDER = ("row_ord",)


def _keep_one(
    df: DataFrame, keys: Sequence[str], order_by: Order, agg_func: Callable
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_kept")
    )
    return deduped_df.select(*keys, "_kept.*").select(*df.columns)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Order = INPUT_ORDER
) -> DataFrame:
    """Return the first row per key, using partial aggregation before the shuffle."""
    return _keep_one(df, keys, order_by, F.min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Order = INPUT_ORDER
) -> DataFrame:
    """Return the last row per key, using partial aggregation before the shuffle."""
    return _keep_one(df, keys, order_by, F.max_by)


def keep_first_flagged(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_column: str,
    order_by: Order = INPUT_ORDER,
) -> DataFrame:
    """Return the first row per key and flag keys that exist in `other_df`, in a single shuffle."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    combined_df = union_by_name(
        df.select(*keys, payload.alias("_kept"), F.struct(*order_by).alias("_order")),
        other_df.select(*keys),
    )
    return (
        combined_df.groupBy(*keys)
        .agg(
            F.min_by("_kept", "_order").alias("_kept"),
            F.bool_or(F.isnull("_order")).alias(flag_column),
        )
        .filter(F.isnotnull("_kept"))
        .select(*keys, "_kept.*", flag_column)
        .select(*df.columns, flag_column)
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_column: str
) -> DataFrame:
    """Return the first `k` rows per key, with a 1-based rank in `rank_column`.

    For k up to 1000 Spark applies the limit inside each task first, so a hot key sends no more
    than k rows per task into the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row of each duplicate key, including the first, with `group_size` and `first_row_ord`."""
    key_stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("group_size"), F.min("row_ord").alias("first_row_ord")
    )
    return lookup(df, key_stats_df.filter(F.col("group_size") > 1), keys, "inner")


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `duplicate_rows` output sorted by key (nulls last), then by input order."""
    return duplicate_rows(df, keys).orderBy(*map(F.asc_nulls_last, keys), "row_ord")
