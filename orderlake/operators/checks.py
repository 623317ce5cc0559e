"""Data tests.  Each returns the violating rows; an empty result means it passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def negative_values(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose `column` is negative (NULL passes)."""
    return df.where(F.col(column) < 0).select(*keep)


def out_of_bounds(df: DataFrame, column: str, keep: Sequence[str], lo: float = 0.0,
                  hi: float = 1.0) -> DataFrame:
    """Rows whose `column` is NULL, NaN or outside the closed interval [lo, hi]."""
    c = F.col(column)
    bad = c.isNull() | F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi))
    return df.where(bad).select(*keep)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (NULLs compare equal) occurring in more than one row, with their row count.

    A partial aggregation counts keys on the map side first, so a hot key
    costs one row per map task in the shuffle.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_rows) for each listed column with at least one NULL; one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long_form = counts.unpivot([], list(columns), "column_name", "null_rows")
    return long_form.where(F.col("null_rows") > 0)


def missing_parents(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key exactly (anti join).

    An anti join, unlike NOT IN, is not emptied by a NULL parent key.
    """
    parents = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(child_key).isNotNull())
            .join(parents, F.col(child_key) == F.col("_parent_key"), "left_anti"))


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside `accepted` (exact match) with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
