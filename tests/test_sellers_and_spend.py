"""Seller punctuality, predicted customer spend and distributed positions, checked by hand-made rows."""

from __future__ import annotations

import datetime as dt

from orderlake.functions import month_start
from orderlake.operators import lookup
from orderlake.plans import metrics, models
from orderlake.plans.model import RetailModel
from tests.rows import customer, frames, order

DAY = dt.timedelta(days=1)


def test_seller_quarters_and_trend(spark):
    def line(n, seller, month, late):
        at = dt.datetime(2024, month, 5)
        return order(f"o{n}", seller_id=seller, purchased=at, delivered=at + 3 * DAY,
                     estimated=None if late is None else at + (1 if late else 5) * DAY)
    rows = [line(1, "s1", 1, False), line(2, "s1", 1, True), line(3, "s1", 3, False), line(4, "s1", 4, False),
            line(5, "s1", 7, None), line(6, None, 1, False), order("o7", seller_id="s1", purchased=dt.datetime(2024, 4, 1))]
    lines = RetailModel(*frames(spark, rows)).lines.withColumn("order_month", month_start("order_purchase_timestamp"))
    got = {(r.seller_id, r.order_month.month): tuple(r)[2:] for r in metrics.seller_delivery_sla(lines).collect()}
    assert got == {
        ("s1", 1): (2, 1, 0.5, 0.5, None, None),
        ("s1", 3): (1, 1, 1.0, 2 / 3, None, None),
        ("s1", 4): (1, 1, 1.0, 1.0, 0.5, "up"),
        ("s1", 7): (1, 0, 0.0, 0.0, 1.0, "down"),
        (None, 1): (1, 1, 1.0, 1.0, None, None)}


def test_steady_buyers_rank_first_and_later_orders_change_nothing(spark):
    as_of = dt.date(2025, 1, 1)
    rows = [order(f"o{c}-{m}", f"c{c:02d}", purchased=dt.datetime(2023 + m // 12, m % 12 + 1, 3), price=1000 * (c + 1), freight=0)
            for c in range(30) for m in range(24)]
    people = [customer(f"c{c:02d}") for c in range(40)]  # the last ten never order
    def run(lines):
        m = RetailModel(*frames(spark, lines, people))
        forecast = models.customer_lifetime_value(m.lines, m.stg_customers, as_of)
        return forecast, {r.customer_id: r for r in forecast.scores.collect()}
    forecast, got = run(rows)
    assert len(got) == 40 and got["c29"].position == 1 and got["c39"].spend_last_12m_dollars == 0
    assert got["c29"].spend_last_12m_dollars == 12 * 300 and forecast.holdout_error < 100
    assert all(r.predicted_12m_dollars >= 0 for r in got.values())
    assert run([*rows, order("late", "c39", purchased=dt.datetime(2025, 1, 1), price=10 ** 9)])[1] == got


def test_no_customers_give_no_forecast(spark):
    m = RetailModel(*frames(spark))
    assert models.customer_lifetime_value(m.lines, m.stg_customers, dt.date(2025, 1, 1)).scores.count() == 0


def test_a_year_of_history_is_enough_to_rank(spark):
    rows = [order(f"o{c}-{m}", f"c{c:02d}", purchased=dt.datetime(2024, m, 3), price=1000 * (c + 1), freight=0)
            for c in range(30) for m in range(1, 13)]
    m = RetailModel(*frames(spark, rows, [customer(f"c{c:02d}") for c in range(30)]))
    got = models.customer_lifetime_value(m.lines, m.stg_customers, dt.date(2025, 1, 1)).scores
    assert {r.customer_id for r in got.where("position <= 3").collect()} == {"c27", "c28", "c29"}


def test_only_requested_keys_are_looked_up(spark):
    raw = RetailModel(*frames(spark, [order("o1", item=1), order("o1", item=2), order("o1", item=2, batch="b2"), order("o2")],
                              [customer("c1"), customer("o2")]))
    requests = spark.createDataFrame([(1, "orders", "o1"), (2, "orders", "o3"), (3, "customers", "o2"), (4, "orders", "o1"),
                                      (5, "orders", None)], "request_id int, entity string, requested_key string")
    few = RetailModel(lookup.requested_versions(raw.raw_orders, requests, "orders", "order_id"),
                      lookup.requested_versions(raw.raw_customers, requests, "customers", "customer_id"), raw.raw_products)
    assert few.raw_orders.count() == 3
    got = lookup.lookup_by_key(requests, few.stg_orders, few.stg_customers, few.stg_products)
    assert {r.request_id: r.matches for r in got.collect()} == {1: 2, 2: 0, 3: 1, 4: 2, 5: 0}
