"""Skew-tolerant row numbers, running sums and lag/lead values over ordered groups of any size.

A standard window sends each group to a single task. Here, large groups are first split into range
buckets of consecutive rows. The window runs per bucket, and one aggregate per bucket carries the
result across bucket boundaries. The result is identical to that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askledger.workspace import materialize, parallelism

BOUNDARIES_PER_TASK = 8
MAX_BOUNDARIES = 1 << 15


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows, or over the following rows if `backwards` is set."""

    value: Column
    """The per-row input expression."""

    fold: Callable[[Column], Column]
    """The aggregate function applied over an ordered window."""

    total: Callable[[Column], Column]
    """The equivalent aggregate over a whole bucket's unordered rows, given their sort key."""

    combine: Callable[[Column, Column], Column]
    """Merges the aggregate within the row's bucket with the one carried from other buckets."""

    backwards: bool = False

    def over(self, value: Column, partition_by: Sequence[str], order_by: str) -> Column:
        sort_order = F.desc(order_by) if self.backwards else F.asc(order_by)
        window = Window.partitionBy(*partition_by).orderBy(sort_order)
        return self.fold(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return RunningAggregate(
        F.lit(1),
        fold=F.sum,
        total=F.count,
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry) + 1,
    )


def sum_preceding(value: Column) -> RunningAggregate:
    """Return the sum of `value` over the group's preceding rows, or 0 for the first row."""
    return RunningAggregate(
        value,
        fold=F.sum,
        total=lambda sort_key: F.sum(value),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null `value` among the group's preceding rows."""
    return _nearest_non_null(value, F.max_by, backwards=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Return the first non-null `value` among the group's following rows."""
    return _nearest_non_null(value, F.min_by, backwards=True)


def _nearest_non_null(
    value: Column, agg_func: Callable[[Column, Column], Column], backwards: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        fold=partial(F.last, ignorenulls=True),
        total=lambda sort_key: agg_func(value, F.when(value.isNotNull(), sort_key)),
        combine=F.coalesce,
        backwards=backwards,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of `aggregates`, partitioned by `keys` and ordered by `order_by`.

    `df` is read three times, so materialize it first if it is expensive to compute.
    """
    keyed_df = df.withColumns(
        {"_group": F.struct(*keys), "_place": F.struct(*order_by)}
    )
    bucketed_df = _with_range_buckets(keyed_df)

    total_exprs = []
    carry_exprs = []
    local_exprs = {}
    result_exprs = []
    for name, aggregate in aggregates.items():
        total_exprs.append(aggregate.total(F.col("_place")).alias(name))
        carry_exprs.append(
            aggregate.over(F.col(name), ["_group"], "_span").alias(f"_carried_{name}")
        )
        local_exprs[name] = aggregate.over(aggregate.value, [*keys, "_span"], "_place")
        result_exprs.append(
            aggregate.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
        )

    bucket_keys = ["_group", "_span"]
    carry_df = (
        bucketed_df.filter("_is_cut")
        .groupBy(*bucket_keys)
        .agg(*total_exprs)
        .select(*bucket_keys, *carry_exprs)
    )
    # There are at most two buckets per boundary, so MAX_BOUNDARIES bounds the broadcast size.
    joined_df = bucketed_df.withColumns(local_exprs).join(
        F.broadcast(carry_df), bucket_keys, "left"
    )
    return joined_df.select(*df.columns, *result_exprs)


def assign_row_ord_after(
    existing_df: DataFrame, df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign `row_ord` by `order_by`, continuing from the maximum in `existing_df`, and materialize."""
    offset = existing_df.agg(F.max("row_ord")).first()[0] or 0
    numbered_df = with_running_aggregates(
        df, [], order_by, row_ord=running_row_number()
    )
    return materialize(numbered_df.withColumn("row_ord", F.col("row_ord") + offset))


def _with_range_buckets(keyed_df: DataFrame) -> DataFrame:
    """Add the bucket index `_span`: the number of the group's boundaries at or before the row.

    Boundaries are rows sampled by hash, so each group gets a share proportional to its size and
    task retries select the same ones. At most MAX_BOUNDARIES of them are broadcast.
    """
    boundary_count = min(
        BOUNDARIES_PER_TASK * parallelism(keyed_df.sparkSession), MAX_BOUNDARIES
    )
    row_hash = F.xxhash64("_group", "_place")
    boundaries_df = (
        keyed_df.groupBy(F.pmod(row_hash, F.lit(boundary_count)))
        .agg(F.min(F.struct(row_hash, "_group", "_place")).alias("picked"))
        .groupBy("picked._group")
        .agg(F.sort_array(F.collect_list("picked._place")).alias("_cuts"))
        .filter(F.size("_cuts") > 1)
    )
    bucketed_df = keyed_df.join(
        F.broadcast(boundaries_df), "_group", "left"
    ).withColumn("_span", F.lit(0))
    # Binary search with one projection per step, which keeps it within whole-stage codegen.
    for power in reversed(range(boundary_count.bit_length())):
        candidate_bucket = F.col("_span") + (1 << power)
        boundary_reached = F.get("_cuts", candidate_bucket - 1) <= F.col("_place")
        bucketed_df = bucketed_df.withColumn(
            "_span",
            F.when(boundary_reached, candidate_bucket).otherwise(F.col("_span")),
        )
    # The optimizer traces a join key back through projections by inlining them, which would take
    # exponential time for these steps. The explode generator acts as an optimization barrier.
    flagged_df = bucketed_df.withColumn("_is_cut", F.isnotnull("_cuts")).drop("_cuts")
    return flagged_df.withColumn("_span", F.explode(F.array("_span")))
