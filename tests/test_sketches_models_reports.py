"""Approximate aggregates within their bounds, models beat chance, report shapes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import entrypoints
from orderlake.plans import metrics, models, reports
from orderlake.plans.model import RetailModel
from tests.rows import customer, frames, order, product


@pytest.fixture(scope="module")
def m(spark, sf001):
    return entrypoints.model(spark, sf001)


def test_distinct_customer_estimates_within_bounds(m):
    est = {r.order_date: r.est_customers for r in metrics.approx_daily_unique_customers(m.lines).collect()}
    exact = {r.d: r.n for r in m.lines.groupBy(F.col("order_purchase_timestamp").cast("date").alias("d"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= max(1.0, 0.05 * n)


def test_price_quantiles_have_small_rank_error(m):
    lines = m.mart_order_lines.where(F.col("price_cents").isNotNull())
    got = {r.product_category_name: r for r in metrics.approx_price_quantiles(m.mart_order_lines).collect()}
    prices = {}
    for r in lines.select("product_category_name", "price_cents").collect():
        prices.setdefault(r.product_category_name, []).append(r.price_cents / 100.0)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            below = sum(x < v for x in values) / n
            at_or_below = sum(x <= v for x in values) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_top_products_are_the_heaviest(m):
    top = metrics.approx_top_products(m.lines, 5).collect()
    exact = m.lines.where(F.col("product_id").isNotNull()).groupBy("product_id").count() \
        .orderBy(F.col("count").desc(), "product_id").limit(5).collect()
    assert [(r.product_id, r.est_lines) for r in top] == [(r.product_id, r["count"]) for r in exact]


def test_models_beat_chance_on_held_out_rows(m):
    churn = models.churn_propensity_model(m.lines, m.stg_customers, m.as_of)
    assert churn.holdout_auc is not None and churn.holdout_auc > 0.5
    late = models.late_delivery_model(m.order_lines_enriched, m.stg_customers)
    assert late.holdout_auc > 0.6
    seg = models.customer_segments_kmeans(m.lines, m.as_of, k=4)
    assert {r.segment for r in seg.scores.select("segment").distinct().collect()} == {0, 1, 2, 3}


def test_churn_features_ignore_what_happens_after_the_cutoff(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    orders = [order("o1", purchased=day(2), delivered=day(5), estimated=day(6)),
              order("o2", purchased=day(3), delivered=day(20), estimated=day(9)),
              order("o3", purchased=day(15), delivered=day(16), estimated=day(18))]
    made = RetailModel(*frames(spark, orders, [customer()], [product()]))
    got = models.customer_features(made.lines, made.stg_customers, dt.date(2024, 1, 10)).collect()
    assert [(r.orders, r.on_time_share) for r in got] == [(2.0, 1.0)]


def test_top_customers_break_ties_by_id(spark):
    df = spark.createDataFrame([("b", 1, 5.0, 1.0, None), ("a", 1, 5.0, 1.0, None), ("c", 1, 9.0, 1.0, None)],
                               "customer_id string, total_orders long, lifetime_total_dollars double, "
                               "avg_order_value_dollars double, last_active_at timestamp_ntz")
    got = [(r.position, r.customer_id) for r in reports.top_customers(df, 3).collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_report_sections_and_batch_audit_total(m):
    rep = reports.analytics_report(m).collect()
    sections = {}
    for r in rep:
        sections.setdefault(r.section, []).append(r.position)
    assert {k: sorted(v) for k, v in sections.items()} == {
        "entity_counts": [1, 2, 3, 4], "mart_rows": [1, 2, 3, 4, 5], "first_days": [1, 2, 3, 4, 5, 6],
        "top_customers": [1, 2, 3, 4, 5], "top_categories": [1, 2, 3], "recent_churn": [1, 2, 3]}
    days = {r.position: r for r in rep if r.section == "first_days"}
    assert days[6].label == "total" and days[6].value == pytest.approx(sum(days[i].value for i in range(1, 6)))
    audit = reports.batch_audit(m.raw_orders, m.raw_customers, m.raw_products)
    total = audit.where(F.col("_source") == "TOTAL").first().records
    assert total == audit.where(F.col("_source") != "TOTAL").agg(F.sum("records")).first()[0]
    assert total == m.raw_orders.count() + m.raw_customers.count() + m.raw_products.count()


def test_keyset_pages_walk_the_same_rows_as_offset_pages(m):
    from orderlake.operators import lookup
    by_offset = [r.customer_id for p in (1, 2, 3) for r in lookup.page_slice(m.stg_customers, p, 7).collect()]
    walked, after = [], None
    for _ in range(3):
        page = [r.customer_id for r in lookup.page_after(m.stg_customers, after, 7).collect()]
        walked += page
        after = page[-1]
    assert walked == by_offset
