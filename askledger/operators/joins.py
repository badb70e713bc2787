"""Many-to-one joins that tolerate heavy key skew on the left side.

The right side always has one row per key, so these joins never fan out. Join keys are compared
null-safely, as in a groupBy; to keep null keys from matching, filter them out of the right side.

No broadcast hints are used: Spark broadcasts a small side automatically, and otherwise adaptive
query execution (AQE) splits skewed partitions across tasks. AQE can only do so when both sides
come directly from a shuffle, which is not the case for a side just grouped by the join key.
The null-safe comparison has the useful side effect of giving that side its own shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` null-safely on `keys` to `lookup_df`, which must have one row per key."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def flag_present(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean `flag_column` indicating whether the row's keys exist in `other_df`."""
    keys_df = other_df.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return lookup(df, keys_df, keys).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in `other_df`."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def new_rows_only(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not exist in `other_df`."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df
