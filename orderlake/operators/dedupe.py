"""Keep the most recent version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_order(recency: str, tiebreak: Sequence[str]) -> list:
    """Newest first, then each tie-break column ascending with NULLs last."""
    return [F.col(recency).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def latest_per_key(df: DataFrame, keys: Sequence[str], recency: str,
                   tiebreak: Sequence[str]) -> DataFrame:
    """One row per key (NULL keys form one group): the newest by `recency`.

    Ties are broken by `tiebreak` ascending, NULLs last; when every column
    takes part in the ordering, rows that still tie are identical, so the
    result is deterministic.  The `row_number() = 1` filter lets Spark keep
    only the top row per key on the map side before the shuffle, so a hot
    key does not ship all of its versions to one task.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*version_order(recency, tiebreak))
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
