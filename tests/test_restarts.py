"""Runs that are repeated, restarted or start anew must neither lose nor repeat rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import orphans
from orderlake.plans import jobs, metrics
from orderlake.session import scratch_dir
from orderlake.sources import landing
from orderlake.sources.tables import Tables
from orderlake.streaming import current_state, revenue


def _land(spark, root, entity, day, lines):
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.mode("overwrite").text(
        f"{root}/{entity}/ingestion_date={day}")


def test_refresh_keeps_only_records_of_the_files_that_exist(spark):
    target = scratch_dir(spark, "raw")
    first, second = scratch_dir(spark, "landing"), scratch_dir(spark, "landing")
    _land(spark, first, "orders", "2024-01-01", ['{"order_id": "a"}'])
    _land(spark, first, "orders", "2024-01-02", ['{"order_id": "b"}'])
    # Made up for the test: lines that are no single object.
    _land(spark, second, "orders", "2024-01-02", ['{"order_id": "c"}', '[{"order_id": "x"}, {"order_id": "y"}]',
                                                  '{"order_id": "x"} {"order_id": "y"}', '{"order_id"', "", "7"])
    assert [tuple(r) for r in landing.load_raw_refresh(spark, first, target, ["orders"]).collect()] == [("orders", 2)]
    assert [tuple(r) for r in landing.load_raw_refresh(spark, second, target, ["orders"]).collect()] == [("orders", 1)]
    assert [r.order_id for r in spark.read.parquet(f"{target}/raw_orders").collect()] == ["c"]


def _versions(spark, sf001, where, name):
    path = scratch_dir(spark, name)
    raw = Tables(spark, sf001).raw_orders
    raw.where(where).coalesce(1).write.parquet(path)
    return path, raw.schema


def test_a_second_stream_into_one_target_loses_nothing(spark, sf001):
    root = scratch_dir(spark, "state")
    ids = [r[0] for r in Tables(spark, sf001).raw_orders.select("order_id").distinct().orderBy("order_id").limit(2).collect()]
    for i, key in enumerate(ids):
        source, schema = _versions(spark, sf001, F.col("order_id") == key, "source")
        current_state.start_current_state(spark, source, schema, "two_streams", root, f"{root}-checkpoint-{i}").awaitTermination()
    assert {r.order_id for r in current_state.current_state(spark, "two_streams").collect()} == set(ids)
    spark.sql("drop table two_streams")


def test_a_first_batch_without_revenue_starts_an_empty_mart(spark, sf001):
    root = scratch_dir(spark, "revenue")
    status = F.lower(F.trim("order_status"))
    for i, where in enumerate((status == "canceled", status == "shipped")):
        source, schema = _versions(spark, sf001, where, "source")
        revenue.start_revenue_stream(spark, source, schema, "first_lines", f"{root}/lines", "first_mart", f"{root}/mart",
                                     f"{root}/checkpoint-{i}").awaitTermination()
        assert revenue.current_revenue(spark, "first_mart").isEmpty() == (i == 0)
    spark.sql("drop table first_lines")
    spark.sql("drop table first_mart")


def test_the_latest_status_of_a_stage_counts(spark):
    root = scratch_dir(spark, "run")
    for status in ("failed", "success"):
        jobs._record(spark, root, "load", status, 3)
    assert jobs._done(spark, root) == {"load": ("success", 3)}


def test_a_repeated_load_leaves_one_copy(spark, sf001):
    lines = Tables(spark, sf001).landing_records.where("entity = 'products'")
    root = scratch_dir(spark, "typed")
    for _ in range(2):
        counts = landing.load_raw_typed(lines, root, ["products"], replace=True).first()
    assert spark.read.parquet(f"{root}/raw_products").count() == counts["loaded"]


def test_orphans_need_a_place_to_go(spark):
    with pytest.raises(ValueError, match="path"):
        orphans.resolve_orphans(None, None, "quarantine")


def _lines(spark, *rows):
    return spark.createDataFrame([("orders", dt.date(2024, 1, d), "f", i, line) for i, (d, line) in enumerate(rows)],
                                 "entity string, ingestion_date date, file_path string, line_no int, line string")


def test_a_fraction_makes_a_number_decimal(spark):
    drift = landing.schema_drift(_lines(spark, (1, '{"n": 3, "m": 1}'), (2, '{"n": 3.0, "m": 2}'))).collect()
    assert [(r.field, r.old_types, r.new_types) for r in drift] == [("n", "integer", "decimal")]


def test_a_load_error_shows_the_number_as_it_was_written(spark):
    typed = landing.type_landed_lines(_lines(spark, (1, '{"order_id": "a", "price_cents": 12.50}')), "orders")
    assert typed.select("colname", "raw_field_value").first() == ("price_cents", "12.50")


def test_days_without_revenue_count_in_the_baseline(spark):
    days = [(dt.date(2024, 1, d), None if d == 3 else 10.0) for d in range(1, 10)] + [(None, 5.0)]
    rows = metrics.revenue_anomalies(spark.createDataFrame(days, "order_date date, gross_revenue_dollars double")).collect()
    assert {r.order_date.day: r.baseline_days for r in rows if r.order_date} == {d: d - 1 for d in range(1, 10)}
