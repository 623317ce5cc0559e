"""Keep the current version of every order line from a stream of landed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.incremental import batch_tag, is_committed, read_target, upsert_order_lines
from orderlake.plans.staging import clean_orders


def apply_versions(spark: SparkSession, versions: DataFrame, table: str, root: str, tag: str) -> None:
    """Merge one micro-batch of raw order-line versions into the current-state table.

    A version replaces the stored one only if it ranks first by the staging
    order, so an older version arriving late never wins.  Only the purchase
    months the batch touches are rewritten; a replayed batch whose tag is
    already committed is skipped, and a half-applied one is simply merged
    again (merging is idempotent).
    """
    if is_committed(spark, root, tag):
        return
    upsert_order_lines(spark, table, root, clean_orders(versions), tag)


def start_current_state(spark: SparkSession, source_dir: str, schema, table: str, root: str, checkpoint: str,
                        files_per_batch: int = 50, available_now: bool = True) -> StreamingQuery:
    """Stream raw order-line files (Parquet) into the current-state table."""
    versions = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                .parquet(source_dir))
    writer = (versions.writeStream
              .foreachBatch(lambda df, bid: apply_versions(spark, df, table, root, batch_tag(spark, bid)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, table: str) -> DataFrame:
    return read_target(spark, table)
