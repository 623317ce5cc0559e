"""Row-by-row difference between two builds of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_difference(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, change, changed_columns) for every key whose row differs.

    change is 'added', 'removed' or 'changed'; changed_columns names the
    differing columns in table order and is NULL unless 'changed'.  NULL
    equals NULL and NaN equals NaN, also in keys.  Both tables meet in one
    aggregation by key, so one shuffle serves the comparison and the search
    for repeated keys, which stop the job with an error.
    """
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(f"the tables have different columns: {sorted(set(old.columns) ^ set(new.columns))}")
    values = [c for c in new.columns if c not in keys]

    def side(df: DataFrame, is_new: bool) -> DataFrame:
        row = F.struct(F.lit(True).alias("present"), *[F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(values)])
        return df.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keys)],
                         F.lit(is_new).alias("is_new"), row.alias("row"))

    key_names = [f"k{i}" for i in range(len(keys))]
    one = side(old, False).unionByName(side(new, True)).groupBy(*key_names).agg(
        F.count_if(~F.col("is_new")).alias("olds"), F.count_if("is_new").alias("news"),
        F.first(F.when(~F.col("is_new"), F.col("row")), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("is_new"), F.col("row")), ignorenulls=True).alias("new"))
    differing = F.filter(F.array(F.lit(None).cast("string"), *[
        F.when(~F.col(f"old.v{i}").eqNullSafe(F.col(f"new.v{i}")), F.lit(c)) for i, c in enumerate(values)]),
        lambda name: name.isNotNull())
    change = (F.when((F.col("olds") > 1) | (F.col("news") > 1), F.raise_error(
                  F.concat(F.lit("key occurs more than once in one table: "), F.to_json(F.struct(*key_names)))).cast("string"))
              .when(F.col("olds") == 0, "added").when(F.col("news") == 0, "removed")
              .when(F.size("differing") > 0, "changed"))
    return one.withColumn("differing", differing).withColumn("change", change).where("change is not null").select(
        *[F.col(k).alias(c) for k, c in zip(key_names, keys)], "change",
        F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns"))
