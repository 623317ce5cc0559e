"""Read the tables of a folder of Parquet files, and Parquet or JDBC sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("raw_orders", "raw_customers", "raw_products")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """`<folder>/<name>.parquet` as a DataFrame (filters and columns push down)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder, e.g. ``Tables(spark, d).raw_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def scan_parquet(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Read a Parquet folder written over time, merging the schemas of its files."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict | None = None, first_row_only: bool = False) -> DataFrame:
    """Read a table or parenthesised query from a relational database over JDBC.

    With a numeric partition column and bounds, Spark issues num_partitions
    range queries in parallel (one per task); `first_row_only` returns at
    most one row.  Filters and column selections on the result are pushed
    into the database queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    return df.limit(1) if first_row_only else df


def save_bucketed(df: DataFrame, table: str, keys: list[str], buckets: int, sort_by: list[str] | None = None,
                  path: str | None = None) -> DataFrame:
    """Store df as a catalog table bucketed (and sorted) by `keys`.

    Jobs that group, de-duplicate or join on those keys then read each
    bucket as one partition and skip the shuffle; for the raw order lines,
    bucketing by (order_id, order_item_id) removes the de-duplication
    exchange, the largest shuffle of the staging step.
    """
    writer = df.write.mode("overwrite").format("parquet").bucketBy(buckets, *keys)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
