"""Top-k with a 1-based position column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, position: str = "position") -> DataFrame:
    """The first n rows by `order`, numbered 1..n in that order.

    Spark plans ORDER BY + LIMIT as a per-partition top-n merged once
    (TakeOrderedAndProject), so only n rows per partition move; the
    numbering window then runs on at most n rows.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)))
