"""Keep daily revenue current from a stream of order-line versions, with corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.incremental import batch_tag, is_committed, read_target, refresh_revenue
from orderlake.plans.marts import REVENUE_STATUSES
from orderlake.plans.staging import clean_orders


def apply_revenue_batch(spark: SparkSession, versions: DataFrame, lines_table: str, lines_root: str,
                        mart_table: str, mart_root: str, tag: str,
                        statuses: Sequence[str] = REVENUE_STATUSES) -> None:
    """Fold one micro-batch into the current lines and correct the touched revenue days.

    Each arriving version replaces its key's version when it ranks first;
    the purchase days of changed keys (old and new day) are recomputed, so
    a line leaving the revenue statuses or moving day corrects both days.
    A batch already committed (by tag) is skipped on replay.
    """
    if is_committed(spark, lines_root, tag):
        return
    refresh_revenue(spark, lines_table, lines_root, mart_table, mart_root, clean_orders(versions), statuses, tag)


def start_revenue_stream(spark: SparkSession, source_dir: str, schema, lines_table: str, lines_root: str,
                         mart_table: str, mart_root: str, checkpoint: str, files_per_batch: int = 50,
                         available_now: bool = True) -> StreamingQuery:
    versions = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                .parquet(source_dir))
    writer = (versions.writeStream
              .foreachBatch(lambda df, bid: apply_revenue_batch(spark, df, lines_table, lines_root, mart_table,
                                                                mart_root, batch_tag(spark, bid)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_revenue(spark: SparkSession, mart_table: str) -> DataFrame:
    return read_target(spark, mart_table)
