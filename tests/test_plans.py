"""The physical plans keep the properties the jobs are designed around."""

import datetime as dt
import re
import tempfile

from orderlake import entrypoints


def plan(df) -> str:
    df._jdf.queryExecution().executedPlan()
    return df._jdf.queryExecution().toString()


def test_dedupe_keeps_top_row_before_and_after_the_shuffle(spark, sf001):
    text = plan(entrypoints.stg_orders(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2
    assert text.count("Exchange hashpartitioning(order_id") == 1


def test_revenue_mart_reads_no_products(spark, sf001):
    text = plan(entrypoints.mart_revenue_daily(spark, sf001))
    assert "Join" not in text and "raw_products" not in text


def test_status_filter_stays_above_the_dedupe(spark, sf001):
    text = entrypoints.model(spark, sf001).mart_revenue_daily._jdf.queryExecution().optimizedPlan().toString()
    window_at = text.index("Window [row_number()")
    filter_at = text.index("order_status#")
    assert filter_at < window_at


def test_top_k_reports_are_bounded(spark, sf001):
    text = plan(entrypoints.top_customers(spark, sf001))
    assert "TakeOrderedAndProject" in text and "limit=5" in text


def test_count_only_scans_read_no_columns(spark, sf001):
    text = plan(entrypoints.entity_counts(spark, sf001))
    assert text.count("ReadSchema: struct<>") == 3


def test_dedupe_over_a_bucketed_raw_table_needs_no_shuffle(spark, sf001):
    from orderlake.plans import staging
    from orderlake.sources.tables import read_table, save_bucketed
    path = tempfile.mkdtemp(prefix="bucketed-") + "/raw"
    raw = save_bucketed(read_table(spark, sf001, "raw_orders"), "raw_orders_bucketed",
                        ["order_id", "order_item_id"], 8, path=path)
    stg = staging.stg_orders(raw)
    assert "Exchange" not in plan(stg)
    assert stg.count() == staging.stg_orders(read_table(spark, sf001, "raw_orders")).count()
    spark.sql("DROP TABLE raw_orders_bucketed")


def test_drift_never_sorts_lines(spark, sf001):
    text = plan(entrypoints.schema_drift(spark, sf001))
    assert "HashAggregate" in text and "ObjectHashAggregate" not in text


def test_checkpoints_are_read_by_column(spark):
    from orderlake.session import checkpointed

    kept = checkpointed(spark.range(5).selectExpr("id", "repeat('x', 100) AS text"))
    assert kept.inputFiles() and sorted(r.id for r in kept.select("id").collect()) == list(range(5))
    assert "ReadSchema: struct<id:bigint>" in plan(kept.select("id"))


def test_training_tables_have_few_partitions(spark):
    from orderlake.plans.models import PARTS_PER_CORE, persisted_for_fit

    table = persisted_for_fit(spark.range(0, 1000, 1, 90))
    assert table.rdd.getNumPartitions() == PARTS_PER_CORE * spark.sparkContext.defaultParallelism
    assert table.count() == 1000
    table.unpersist()
