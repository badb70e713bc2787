"""Expressions that map conditions to labels. Null conditions are treated as false."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_of(column: str, *values: str) -> Column:
    """Check whether a column equals one of `values`. Never null, so it is safe to negate."""
    if len(values) == 1:
        return F.col(column).eqNullSafe(*values)
    return F.isnotnull(column) & F.col(column).isin(*values)


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or `otherwise` if none is true."""
    labels = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def all_matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of all true conditions."""
    labels = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*labels))


def build_tags(**attributes: Column) -> Column:
    """Build an array with one 'name=value' tag per attribute; a null value gives just 'name'."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in attributes.items())
    )
