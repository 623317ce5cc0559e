"""Erasing customers: every store against plain Python, restarts, and unchanged revenue."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from orderlake.plans.model import RetailModel
from orderlake.session import scratch_dir
from orderlake.sources import erasure
from orderlake.sources.tables import Tables
from tests.rows import customer, frames, order

DAY = "2024-01-10"

# Made-up landed lines: (entity, text, text afterwards; None if the line goes).
LINES = [
    ("customers", '{"customer_id": "c1", "customer_city": "x"}', None),
    ("customers", '{"customer_id": "c1", "customer_city": "x"}', None),
    ("customers", '{"customer_id": "c10"}', "same"),
    ("orders", '{"order_id": "o1", "customer_id" : "c1", "price": 1.50, "note": null}',
     '{"order_id": "o1", "customer_id" : null, "price": 1.50, "note": null}'),
    ("orders", '{"customer_id": "\\u00631", "gift": {"customer_id": "c9"}}', "escaped"),
    ("orders", '{"customer_id": "a.b$1", "note": "a.b$1"}', '{"customer_id": null, "note": "a.b$1"}'),
    ("orders", '{"customer_id": "c1 "}', "same"),
    ("orders", '{"customer_id": null, "order_id": "c1"}', "same"),
    ("products", '{"product_id": "p", "customer_id": "c1"}', "same"),
    ("products", '{"product_id": "c1', "same"),
    ("products", '{"product_id": "c1", ', None),
    ("orders", 'c1', "same"),
    ("orders", '["c1"]', None),
    ("orders", '', "same"),
]


def store(rows, file_format, by):
    return erasure.create_store(rows, f"t_{uuid.uuid4().hex}", file_format, scratch_dir(rows.sparkSession, "erasure"), by)


def stores(spark, lines, customers, orders):
    month = F.date_format("_ingested_at", "yyyy-MM").alias("month")
    return (store(lines, "text", ["entity", "ingestion_date"]), store(customers.select("*", month), "parquet", ["month"]),
            store(orders.select("*", month), "parquet", ["month"]))


def requests(spark, *keys):
    return spark.createDataFrame([("customers", k) for k in keys] + [("orders", "c10")], "entity string, requested_key string")


def small_stores(spark):
    lines = spark.createDataFrame([(text, entity, DAY) for entity, text, _ in LINES], "value string, entity string, day string")
    orders, customers, _ = frames(spark, [order("o1", "c1"), order("o2", "c1"), order("o2", "c1"), order("o3", "c10"), order("o4", None)],
                                  [customer("c1"), customer("c1", city="rio"), customer("c10"), customer("C1")])
    return stores(spark, lines.select("value", "entity", F.col("day").cast("date").alias("ingestion_date")), customers, orders)


def report(df):
    return {r.store: (r.removed, r.emptied, r.remaining) for r in df.collect()}


def test_each_kind_of_line_and_row(spark):
    landing, customers, orders = small_stores(spark)
    wanted = requests(spark, "c1", "c1", "a.b$1", None, " ", "nobody")
    gone = []
    found = report(erasure.erase_customers(spark, wanted, landing, customers, orders, gone.append))
    assert found == {"landing_records": (4, 3, 10), "raw_customers": (2, 0, 2), "raw_orders": (0, 3, 5)}
    after = [r.value for r in spark.table(landing.table).collect()]
    expected = [text if then == "same" else then for _, text, then in LINES if then not in (None, "escaped")]
    escaped = [v for v in after if v not in expected]
    assert sorted(v for v in after if v in expected) == sorted(expected)
    assert [json.loads(v)["customer_id"] for v in escaped] == [None]
    assert sorted(r.customer_id for r in spark.table(customers.table).collect()) == ["C1", "c10"]
    assert sorted((r.order_id, r.customer_id or "") for r in spark.table(orders.table).collect()) == \
        [("o1", ""), ("o2", ""), ("o2", ""), ("o3", "c10"), ("o4", "")]
    assert len(gone) == 5  # three entities of one day, and one month of each raw table
    again = report(erasure.erase_customers(spark, wanted, landing, customers, orders, lambda folder: None))
    assert again == {name: (0, 0, remaining) for name, (_, _, remaining) in found.items()}


@pytest.mark.parametrize("stop", ["switch", "remove"])
def test_a_stopped_run_is_finished_by_the_next(spark, monkeypatch, stop):
    landing, customers, orders = small_stores(spark)
    first = {r.f for s in (landing, customers, orders)
             for r in spark.table(s.table).select(F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("f")).collect()}

    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        if stop == "switch":
            m.setattr(erasure, "_switch", fail)
        erasure.erase_customers(spark, requests(spark, "c1"), landing, customers, orders, fail)
    gone = []
    # Nobody asks any more: what is in use stays, replaced copies still go.
    erasure.erase_customers(spark, requests(spark), landing, customers, orders, gone.append)
    assert bool(gone) == (stop == "remove")
    erasure.erase_customers(spark, requests(spark, "c1"), landing, customers, orders, gone.append)
    assert set(gone) == first
    assert spark.table(customers.table).where("customer_id = 'c1'").isEmpty()
    assert spark.table(orders.table).where("customer_id = 'c1'").isEmpty()


def test_revenue_stays_and_nobody_returns(spark, odd):
    t = Tables(spark, odd)
    lines = t.landing_records.where("entity = 'customers'").select(F.col("line").alias("value"), "entity", "ingestion_date")
    landing, customers, orders = stores(spark, lines, t.raw_customers, t.raw_orders)
    ids = {r.requested_key for r in t.lookup_requests.where("entity = 'customers'").collect() if (r.requested_key or "").strip()}
    counted = sum(r.customer_id in ids for r in t.raw_orders.select("customer_id").collect())
    leaving = sum(r.customer_id in ids for r in t.raw_customers.select("customer_id").collect())
    found = report(erasure.erase_customers(spark, t.lookup_requests, landing, customers, orders, lambda folder: None))
    assert found["raw_orders"] == (0, counted, t.raw_orders.count())
    assert found["raw_customers"] == (leaving, 0, t.raw_customers.count() - leaving)
    after = RetailModel(spark.table(orders.table), spark.table(customers.table), t.raw_products)
    revenue = lambda m: {r.order_date: r.gross_revenue_dollars for r in m.mart_revenue_daily.collect()}
    assert revenue(after) == revenue(RetailModel(t.raw_orders, t.raw_customers, t.raw_products))
    assert not ids & {r.customer_id for r in after.mart_customers.select("customer_id").collect()}
    assert not ids & {r.customer_id for r in after.mart_orders.select("customer_id").collect()}


def test_few_ids_erase_without_moving_rows(spark, monkeypatch):
    orders = frames(spark, [order(customer_id=c, order_id=f"o-{c}") for c in ("c1", "c2", "c3")])[0].withColumn("month", F.lit("2024-01"))
    ids = spark.createDataFrame([("c2",)], "erased_id string")
    moved = []
    monkeypatch.setattr(type(orders), "repartitionByRange", lambda df, *by: moved.append(by) or df.repartition(*by))
    for most, moves in ((1, 0), (0, 1)):
        monkeypatch.setattr(erasure, "MOST_SENT", most)
        kept = store(orders, "parquet", ["month"])
        assert erasure.erase_from(spark, kept, erasure.judged_orders, ids, lambda folder: None) == (0, 1, 3)
        assert len(moved) == moves and spark.table(kept.table).where("customer_id IS NULL").count() == 1
