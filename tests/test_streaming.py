"""Streams reach the same result as the batch jobs, and a restart adds nothing."""

import tempfile

from pyspark.sql import functions as F

from orderlake.plans import staging
from orderlake.sources.tables import read_table
from orderlake.streaming import current_state
from tests.compare import normalise


def batches(spark, folder):
    raw = read_table(spark, folder, "raw_orders")
    path = tempfile.mkdtemp(prefix="batches-") + "/src"
    raw.withColumn("m", F.date_format("_ingested_at", "yyyy-MM")).write.partitionBy("m").parquet(path)
    return raw, path, raw.schema


def test_current_state_stream_equals_staging_and_survives_restart(spark, sf001):
    raw, src, schema = batches(spark, sf001)
    state, ckpt = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="ckpt-")
    current_state.start_current_state(spark, src, schema, "t_state", state, ckpt, files_per_batch=6).awaitTermination()
    first = current_state.current_state(spark, "t_state")
    want = normalise(tuple(r) for r in staging.stg_orders(raw).collect())
    assert normalise(tuple(r) for r in first.collect()) == want
    current_state.start_current_state(spark, src, schema, "t_state", state, ckpt, files_per_batch=6).awaitTermination()
    assert normalise(tuple(r) for r in current_state.current_state(spark, "t_state").collect()) == want
