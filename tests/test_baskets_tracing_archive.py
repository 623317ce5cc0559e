"""Baskets, revenue tracing, carts, the archive and the connected run against plain Python."""

import datetime as dt
import itertools
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.plans import carts, staging, tracing
from orderlake.session import scratch_dir
from orderlake.sources import archive
from orderlake.sources.tables import Tables
from tests.rows import customer, frames, order, product

DAY = dt.datetime(2024, 1, 10, 12)


def month(t):
    return t.date().replace(day=1) if t else None


def recommended(rows, products, as_of, k, prior):
    """The scores of baskets.product_recommendations for every unbought product (with all links in use)."""
    rows = [r for r in rows if r[3] < as_of]
    held = defaultdict(set)
    for order_id, _, product_id, _ in rows:
        held[order_id].add(product_id)
    sold = Counter(p for ps in held.values() for p in ps if p)
    n = sum(sold[p] for p in products)
    places = sorted(products, key=lambda p: (-sold[p], p))
    out = set()
    for c in {r[1] for r in rows}:
        bought = {r[2] for r in rows if r[1] == c and r[2]}
        unknown = sum(prior / (sold[q] + prior) for q in bought) if bought else 1.0
        link = lambda p: sum(sum({p, q} <= ps for ps in held.values()) / (sold[q] + prior) for q in bought)
        best = sorted((-round(link(p) + unknown * sold[p] / n, 12), places.index(p), p) for p in products if p not in bought)
        out |= {(c, i, p) for i, (_, _, p) in enumerate(best[:k], 1)}
    return out


def test_each_snapshot_equals_staging_at_that_time(spark, odd):
    raw = Tables(spark, odd).raw_orders
    want, before = set(), {}
    months = sorted({month(r[0]) for r in raw.select(F.col("_ingested_at").cast("timestamp_ntz")).collect()})
    current = months[0]
    while current <= months[-1]:
        following = (current + dt.timedelta(days=32)).replace(day=1)
        now = defaultdict(lambda: [0, 0])
        seen = raw.where(F.col("_ingested_at").cast("timestamp_ntz") < F.lit(following).cast("timestamp_ntz"))
        for r in staging.stg_orders(seen).where("order_status in ('completed', 'shipped') and order_purchase_timestamp is not null").collect():
            now[month(r.order_purchase_timestamp)][0] += 1
            now[month(r.order_purchase_timestamp)][1] += r.price_cents or 0
        for m in now.keys() | before.keys():
            lines, cents = now.get(m, (0, 0))
            want.add((current, m, lines, cents, cents - before.get(m, (0, 0))[1]))
        current, before = following, dict(now)
        if len(want) > 400:
            break
    rows = tracing.revenue_restatements(raw).where(F.col("snapshot_month") < F.lit(current)).collect()
    got = {(r[0], r[1], r[2], round(100 * r[3]), round(100 * r[4])) for r in rows}
    assert len(rows) == len(got) and got == want


def test_identical_and_unpriced_rows_are_traced(spark):
    orders, _, _ = frames(spark, [order(), order(), order(price=None, item=2), order(price=None, item=2), order(status=" LOST ", item=3)])
    rows = {(r.outcome, r.order_status): (r.raw_rows, r.price_cents) for r in tracing.revenue_trace(orders, staging.stg_orders(orders)).collect()}
    assert rows == {("counted", "shipped"): (2, 1000), ("superseded", "shipped"): (2, 1000), ("other_status", "lost"): (1, 1000)}


def test_redelivered_records(spark):
    later = DAY + dt.timedelta(days=9)
    orders, customers, products = frames(
        spark, [order(batch="a"), order(batch="a"), order(status=" SHIPPED", batch="b", ingested=later), order(price=5, batch="b", ingested=later)],
        [customer(batch="a"), customer(city="Sao Paulo ", batch="b", ingested=later), customer(zip_code=None, batch="b", ingested=later),
         customer(zip_code=None, batch="c", ingested=later)],
        [product(batch="a"), product(batch="b")])
    rows = {tuple(r) for r in tracing.redelivered_records(orders, customers, products).collect()}
    assert rows == {("raw_orders", "a", 2, 1, 0), ("raw_orders", "b", 2, 2, 1), ("raw_customers", "a", 1, 1, 0),
                    ("raw_customers", "b", 2, 2, 1), ("raw_customers", "c", 1, 1, 0),  # delivered at the same time as b
                    ("raw_products", "a", 1, 1, 0), ("raw_products", "b", 1, 1, 0)}


def test_archive_keeps_every_line_and_survives_a_stop(spark):
    texts = {("orders", "2024-11-30", "a.json"): ["{}", "", "x\ry", "{}"], ("orders", "2024-12-01", "a.json"): ["1"],
             ("users", "2024-11-02", "b.json"): ["é"], ("users", "2024-11-02", "c.json"): ["", ""]}
    lines = [(*k, i, line) for k, of_file in texts.items() for i, line in enumerate(of_file, 1)]
    zone, store = scratch_dir(spark, "zone"), scratch_dir(spark, "archive")
    key = ["entity", "ingestion_date", "file_path"]
    (spark.createDataFrame(lines, "entity string, ingestion_date string, file_path string, line_no int, line string").coalesce(1)
     .sortWithinPartitions(*key, "line_no").select("line", *key).write.partitionBy(*key).text(zone))

    def content():
        return sorted((r.entity, str(r.ingestion_date), r.file_path, r.line_no, r.line, r.archived) for r in archive.read_zone(spark, zone, store).collect())

    moved = lambda day: sorted((*line, line[1] < day) for line in lines)
    assert content() == moved("2024-01-01")

    def stop(folder):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):  # after the move, before anything is removed
        archive.archive_partitions(spark, zone, store, dt.date(2024, 12, 1), stop)
    assert content() == moved("2024-12-01")
    offered = []
    assert archive.archive_partitions(spark, zone, store, dt.date(2024, 12, 1), offered.append) == 0
    assert sorted(f.removeprefix(zone) for f in offered) == ["/entity=orders/ingestion_date=2024-11-30", "/entity=users/ingestion_date=2024-11-02"]
    assert content() == moved("2024-12-01")
    assert archive.archive_partitions(spark, zone, store, dt.date(2025, 1, 1)) == 1 and content() == moved("2025-01-01")
