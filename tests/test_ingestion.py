"""API page unnesting, record validation, lineage stamping and the landing zone."""

import datetime as dt
import json
import tempfile


from orderlake.sources import landing

PAGES_SCHEMA = ("page_id long, entity string, request_url string, page_skip int, page_limit int, "
                "http_status int, fetched_at timestamp_ntz, attempt int, body string")
AT = dt.datetime(2024, 9, 1)


def pages(spark, rows):
    full = [(i + 1, e, f"https://api.example/{e}", 0, 100, s, AT, 1, b) for i, (e, s, b) in enumerate(rows)]
    return spark.createDataFrame(full, PAGES_SCHEMA)


def test_parquet_round_trip_keeps_rows_and_types(spark):
    from tests.rows import RAW_ORDERS_SCHEMA, order
    df = spark.createDataFrame([order(), order(), order(order_id="o2", price=None)], RAW_ORDERS_SCHEMA)
    back = landing.land_parquet(df, tempfile.mkdtemp(prefix="pq-") + "/batch")
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


LINES_SCHEMA = "entity string, ingestion_date date, file_path string, line_no int, line string"


def lines(spark, rows):
    return spark.createDataFrame([("orders", dt.date(2024, 9, 1), "f1", i + 1, t) for i, t in enumerate(rows)],
                                 LINES_SCHEMA)


def test_typed_load_converts_cuts_and_rejects(spark):
    good = {"order_id": "x" * 60, "price_cents": "123", "order_item_id": 2,
            "order_purchase_timestamp": "2024-09-01 10:00:00+00:00", "customer_id": 42, "payment_type": "card"}
    # made-up lines for the test, including deliberately broken JSON and bad values
    rows = [json.dumps(good), "", "{bad", json.dumps({"order_id": "a", "price_cents": "12,50"}),
            json.dumps({"order_id": "b", "order_item_id": 70000}), json.dumps({"order_id": "c", "price_cents": 2.5})]
    typed = landing.type_landed_lines(lines(spark, rows), "orders").checkpoint()
    got = {r.line_no: r for r in typed.collect()}
    ok = got[1]
    assert ok.err_reason is None and len(ok.order_id) == 50 and ok.price_cents == 123 and ok.order_item_id == 2
    assert ok.customer_id == "42" and ok.order_purchase_timestamp == dt.datetime(2024, 9, 1, 10)
    assert (got[2].colname, got[2].err_reason) == (None, "empty line")
    assert got[3].colname is None and got[3].err_reason
    assert (got[4].colname, got[4].raw_field_value) == ("price_cents", "12,50")
    assert got[5].colname == "order_item_id"
    assert got[6].colname == "price_cents"


def test_scan_json_reads_mixed_ids_as_text(spark):
    # made-up lines for the test; the last one is deliberately not JSON
    rows = [json.dumps({"order_id": 12}), json.dumps({"order_id": "ab"}), "", "not json"]
    got = {r.line_no: (r.entity_id, r._corrupt_record) for r in
           landing.scan_json(lines(spark, rows), "orders").collect()}
    assert got == {1: ("12", None), 2: ("ab", None), 4: (None, "not json")}


def test_schema_drift_reports_added_removed_retyped(spark):
    day1, day2 = dt.date(2024, 9, 1), dt.date(2024, 9, 3)
    rows = [("orders", day1, "f1", 1, json.dumps({"a": 1, "b": "x", "c": 1})),
            ("orders", day2, "f2", 1, json.dumps({"a": "1", "c": 2, "d": None}))]
    df = spark.createDataFrame(rows, LINES_SCHEMA)
    got = sorted((r.field, r.change, r.old_types, r.new_types, r.previous_date) for r in
                 landing.schema_drift(df).collect())
    assert got == [("a", "retyped", "integer", "string", day1), ("b", "removed", "string", None, day1),
                   ("d", "added", None, "", day1)]


def test_freshness_and_missing_dates(spark):
    d = [dt.date(2024, 9, 1), dt.date(2024, 9, 2), dt.date(2024, 9, 5)]
    df = spark.createDataFrame([("orders", x, "f", 1, "{}") for x in d], LINES_SCHEMA)
    (r,) = landing.source_freshness(df, dt.date(2024, 9, 8), 1).collect()
    assert (r.days_stale, r.is_stale, r.missing_dates) == (3, True, 2)
    missing = sorted(x.missing_date for x in landing.missing_partition_dates(df).collect())
    assert missing == [dt.date(2024, 9, 3), dt.date(2024, 9, 4)]


def test_landing_files_read_back_with_line_numbers(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    df = spark.createDataFrame([("a", dt.date(2024, 9, 1)), ("b", dt.date(2024, 9, 1))], "line string, ingestion_date date")
    df.coalesce(1).write.partitionBy("ingestion_date").text(f"{root}/orders")
    got = sorted((r.line_no, r.line, r.ingestion_date) for r in landing.read_landing_lines(spark, root, "orders").collect())
    assert got == [(1, "a", dt.date(2024, 9, 1)), (2, "b", dt.date(2024, 9, 1))]
