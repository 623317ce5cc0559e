"""Hand-computed cases for staging, marts, churn and data tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orderlake.plans import churn, quality
from orderlake.plans.model import RetailModel
from tests.rows import T0, customer, frames, order, product

AS_OF = dt.date(2025, 1, 1)


def model(spark, orders=(), customers=(), products=(), **kw):
    return RetailModel(*frames(spark, orders, customers, products), as_of=kw.pop("as_of", AS_OF), **kw)


def test_latest_version_wins_and_status_filter_runs_after_it(spark):
    m = model(spark, [order(status="shipped", batch="b1", ingested=T0 + dt.timedelta(days=1)),
                      order(status="cancelled", batch="b2", ingested=T0 + dt.timedelta(days=2))])
    rows = m.stg_orders.collect()
    assert [r.order_status for r in rows] == ["cancelled"]
    assert m.mart_revenue_daily.count() == 0


def test_ties_on_ingestion_time_go_to_smallest_product_then_seller(spark):
    same = T0 + dt.timedelta(days=1)
    m = model(spark, [order(product_id="p2", ingested=same), order(product_id="p1", seller_id="s9", ingested=same),
                      order(product_id="p1", seller_id="s2", ingested=same)])
    (r,) = m.stg_orders.collect()
    assert (r.product_id, r.seller_id) == ("p1", "s2")


def test_exact_repeats_are_one_row_and_null_keys_group(spark):
    rows = [order(), order(), order(order_id="o2", item=None), order(order_id="o2", item=None, price=5)]
    m = model(spark, rows)
    assert m.stg_orders.count() == 2


def test_normalising_trims_only_spaces(spark):
    m = model(spark, [order(status=" SHIPPED "), order(order_id="o2", status="\tSHIPPED ")],
              [customer(city="  São Paulo ", state=" sp")])
    statuses = sorted(r.order_status for r in m.stg_orders.collect())
    assert statuses == ["\tshipped", "shipped"]
    (c,) = m.stg_customers.collect()
    assert (c.customer_city, c.customer_state, c.customer_zip_code_prefix) == ("são paulo", "SP", "01234")


def test_multi_line_order_counts_lines(spark):
    rows = [order(item=1, price=1000, status="delivered"), order(item=2, price=3000, status="delivered")]
    m = model(spark, rows, [customer()])
    (c,) = m.customer_orders.collect()
    assert (c.total_orders, c.total_items, c.avg_order_value_dollars, c.delivered_orders) == (1, 2, 20.0, 2)
    assert m.mart_orders.count() == 2


def test_null_freight_counts_in_revenue_not_in_total(spark):
    m = model(spark, [order(price=1000, freight=None)])
    (d,) = m.mart_revenue_daily.collect()
    assert d.gross_revenue_dollars == 10.0 and d.total_revenue_with_freight_dollars is None
    (line,) = m.order_lines_enriched.collect()
    assert line.price_dollars == 10.0 and line.total_line_dollars is None


def test_on_time_compares_full_timestamps(spark):
    est = T0 + dt.timedelta(days=10)
    m = model(spark, [order(order_id="a", delivered=est, estimated=est),
                      order(order_id="b", delivered=est + dt.timedelta(seconds=1), estimated=est),
                      order(order_id="c", delivered=None, estimated=est)])
    flags = {r.order_id: r.delivered_on_time for r in m.order_lines_enriched.collect()}
    assert flags == {"a": True, "b": False, "c": False}


def test_unknown_product_keeps_line_with_null_product(spark):
    m = model(spark, [order(product_id="nope")], [], [product("p1")])
    (line,) = m.order_lines_enriched.collect()
    assert line.product_id is None and line.product_category_name is None


def test_customer_without_orders_gets_zeros(spark):
    m = model(spark, [order(customer_id="c1")], [customer("c1"), customer("c2")])
    rows = {r.customer_id: r for r in m.mart_customers.collect()}
    c2 = rows["c2"]
    assert (c2.total_orders, c2.lifetime_total_dollars, c2.customer_tenure_days, c2.is_active) == (0, 0.0, 0, False)
    assert c2.first_order_at is None and c2.days_since_last_order is None


def test_recency_boundary(spark):
    as_of = dt.date(2024, 6, 1)
    at = dt.datetime.combine(as_of, dt.time(8))
    m = model(spark, [order(customer_id="x", purchased=at - dt.timedelta(days=90)),
                      order(order_id="o2", customer_id="y", purchased=at - dt.timedelta(days=91))], as_of=as_of)
    flags = {r.customer_id: r.is_active for r in m.customer_activity.collect()}
    assert flags == {"x": True, "y": False}


def test_tenure_counts_calendar_days(spark):
    m = model(spark, [order(purchased=dt.datetime(2024, 1, 1, 23)),
                      order(order_id="o2", purchased=dt.datetime(2024, 1, 2, 1))])
    (c,) = m.customer_orders.collect()
    assert c.customer_tenure_days == 1


def churn_input(spark):
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    return model(spark, [order(order_id="a1", customer_id="A", purchased=jan),
                         order(order_id="a2", customer_id="A", purchased=feb),
                         order(order_id="b1", customer_id="B", purchased=jan)])


def test_churn_as_coded(spark):
    rows = sorted(tuple(r) for r in churn_input(spark).churn_monthly.collect())
    assert rows == [(dt.date(2024, 2, 1), 1, 1, 1.0), (dt.date(2024, 3, 1), 1, 1, 1.0)]


def test_churn_as_documented_and_without_trailing_month(spark):
    m = churn_input(spark)
    rows = sorted(tuple(r) for r in m.churn_monthly_history.collect())
    assert rows == [(dt.date(2024, 2, 1), 2, 1, 0.5), (dt.date(2024, 3, 1), 1, 1, 1.0)]
    trimmed = churn.churn_monthly_history(m.lines, include_trailing=False).collect()
    assert [r.cohort_month for r in trimmed] == [dt.date(2024, 2, 1)]


def test_churn_rate_rounds_half_away_from_zero(spark):
    rates = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (0, 5)], "n long, d long")
    from orderlake.functions import ratio_half_up
    got = [r[0] for r in rates.select(ratio_half_up("n", "d", 4)).collect()]
    assert got == [0.0713, 0.3333, 0.6667, 0.0]


def test_negative_revenue_day_fails_the_check(spark):
    m = model(spark, [order(price=-500)])
    (bad,) = quality.check_non_negative(m.mart_revenue_daily).collect()
    assert bad.gross_revenue_dollars == -5.0


def test_checks_find_their_violations(spark):
    m = model(spark, [order(customer_id="ghost", product_id="nope", status="shipped "), order(order_id="o2")],
              [customer("c1")], [product("p1")])
    rel = sorted((r.relationship, r.missing_key) for r in
                 quality.check_relationships(m.stg_orders, m.stg_customers, m.stg_products).collect())
    assert rel == [("customer", "ghost"), ("product", "nope")]
    bad = quality.check_accepted_values(m.stg_orders).collect()
    assert [(r.order_status, r.rows) for r in bad] == [("shipped ", 1)]
    rates = spark.createDataFrame([(dt.date(2024, 1, 1), float("nan")), (dt.date(2024, 2, 1), 1.5),
                                   (dt.date(2024, 3, 1), None), (dt.date(2024, 4, 1), 1.0)],
                                  "cohort_month date, churn_rate double")
    assert quality.check_bounds(rates).count() == 3


def test_churn_snapshots_by_inactivity(spark):
    m = model(spark, [order(customer_id="A", purchased=dt.datetime(2024, 1, 15))], as_of=dt.date(2024, 7, 1))
    rows = {r.month: (r.churned_customers, r.cohort_size) for r in
            churn.churn_snapshots(m.lines, dt.date(2024, 7, 1), 90).collect()}
    # Idle 16, 45 and 76 days at the January to March month ends (active), 106 days at April 30: churn in April.
    assert rows[dt.date(2024, 1, 1)] == (0, 1)
    assert rows[dt.date(2024, 3, 1)] == (0, 1)
    assert rows[dt.date(2024, 4, 1)] == (1, 1)
    assert rows[dt.date(2024, 5, 1)] == (0, 1)
    assert max(rows) == dt.date(2024, 6, 1)


def test_reconcile_finds_nothing_on_a_consistent_mart(spark):
    m = model(spark, [order(), order(order_id="o2", purchased=T0 + dt.timedelta(days=3))])
    assert quality.reconcile_revenue(m.stg_orders, m.mart_revenue_daily).count() == 0
    unnumbered = model(spark, [order(), order(item=None)])
    assert quality.reconcile_revenue(unnumbered.stg_orders, unnumbered.mart_revenue_daily).count() == 0
    broken = m.mart_revenue_daily.withColumn("total_items", F.col("total_items") + 1)
    assert quality.reconcile_revenue(m.stg_orders, broken).count() == 2


def test_churn_equals_sets_of_customers(spark, sf001):
    from orderlake import entrypoints
    lines = entrypoints.model(spark, sf001).lines
    pairs = churn.activity_months(lines)
    window_form = sorted(tuple(r) for r in churn.churn_from_pairs(pairs).collect())
    months = {}
    for r in pairs.collect():
        months.setdefault(r.month, set()).add(r.customer_id)
    following = lambda month: (month + dt.timedelta(days=32)).replace(day=1)
    lost = {following(month): (len(known), len(known - months.get(following(month), set()))) for month, known in months.items()}
    by_hand = sorted((month, n, gone, math.floor(10**4 * gone / n + 0.5) / 10**4) for month, (n, gone) in lost.items())
    assert window_form == by_hand


def test_orphan_policies(spark):
    import tempfile

    from orderlake.operators import orphans
    m = model(spark, [order(order_id="known", customer_id="c1"), order(order_id="late", customer_id="c9"),
                      order(order_id="none", customer_id=None)], [customer("c1")])
    flagged = {r.order_id: (r.customer_id, r.is_orphan) for r in
               orphans.resolve_orphans(m.stg_orders, m.stg_customers, "flag").collect()}
    assert flagged == {"known": ("c1", False), "late": ("c9", True), "none": (None, False)}
    unknown = {r.order_id: r.customer_id for r in
               orphans.resolve_orphans(m.stg_orders, m.stg_customers, "unknown").collect()}
    assert unknown == {"known": "c1", "late": orphans.UNKNOWN_CUSTOMER, "none": None}
    path = tempfile.mkdtemp(prefix="quarantine-") + "/orphans"
    kept = orphans.resolve_orphans(m.stg_orders, m.stg_customers, "quarantine", path)
    assert sorted(r.order_id for r in kept.collect()) == ["known", "none"]
    assert [r.order_id for r in spark.read.parquet(path).collect()] == ["late"]


def test_period_grains_and_paging_limits(spark):
    import pytest

    from orderlake.operators import lookup
    from orderlake.plans import metrics
    days = [dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 7, 9), dt.datetime(2024, 1, 8, 9), dt.datetime(2024, 4, 2, 9)]
    m = model(spark, [order(order_id=f"o{i}", purchased=d, status="delivered") for i, d in enumerate(days)],
              [customer()], [product()])
    weeks = {r.period_start: r.lines for r in metrics.metric_revenue(m.order_lines_enriched, grain="week",
                                                                    by_category=False).collect()}
    assert weeks == {dt.date(2024, 1, 1): 2, dt.date(2024, 1, 8): 1, dt.date(2024, 4, 1): 1}
    months = {(r.period_start, r.product_category_name): r.revenue_dollars for r in
              metrics.metric_revenue(m.order_lines_enriched, grain="month").collect()}
    assert months == {(dt.date(2024, 1, 1), "books"): 30.0, (dt.date(2024, 4, 1), "books"): 10.0}
    history = spark.createDataFrame([(dt.date(2024, 2, 1), 0.5), (dt.date(2024, 3, 1), 1.0), (dt.date(2024, 4, 1), 0.0)],
                                    "cohort_month date, churn_rate double")
    quarters = {r.period_start: (r.months, r.avg_churn_rate) for r in churn.metric_churn(history, "quarter").collect()}
    assert quarters == {dt.date(2024, 1, 1): (2, 0.75), dt.date(2024, 4, 1): (1, 0.0)}
    for page, limit in ((0, 10), (1, 0), (1, 501)):
        with pytest.raises(ValueError):
            lookup.page_slice(m.stg_customers, page, limit)


def test_revenue_range_bounds_and_month_lookup(spark):
    from orderlake.plans import metrics
    days = [dt.datetime(2024, 1, d, 9) for d in (1, 2, 3, 4)]
    m = model(spark, [order(order_id=f"o{i}", purchased=d) for i, d in enumerate(days)])
    got = [r.order_date for r in metrics.gross_revenue_range(m.mart_revenue_daily, dt.date(2024, 1, 2),
                                                               dt.date(2024, 1, 3)).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert len(metrics.gross_revenue_range(m.mart_revenue_daily, start=dt.date(2024, 1, 3)).collect()) == 2
    history = churn_input(spark).churn_monthly_history
    (row,) = churn.churn_for_month(history, dt.date(2024, 2, 17)).collect()
    assert (row.cohort_month, row.churn_rate) == (dt.date(2024, 2, 1), 0.5)
    assert churn.churn_for_month(history, dt.date(2023, 5, 5)).count() == 0
    (latest,) = churn.churn_for_month(history).collect()
    assert latest.cohort_month == dt.date(2024, 3, 1)


def test_revenue_anomaly_rule(spark):
    from orderlake.plans import metrics
    base = dt.date(2024, 3, 1)
    rows = [(base + dt.timedelta(days=i), 100.0 + (i % 2)) for i in range(10)] + [(base + dt.timedelta(days=10), 500.0)]
    daily = spark.createDataFrame(rows, "order_date date, gross_revenue_dollars double")
    got = {r.order_date: r for r in metrics.revenue_anomalies(daily, window=28, min_days=7, threshold=3.0).collect()}
    assert got[base + dt.timedelta(days=3)].z is None            # only 3 baseline days
    spike = got[base + dt.timedelta(days=10)]
    assert spike.baseline_days == 10 and spike.is_anomaly and spike.z > 3
    flat = spark.createDataFrame([(base + dt.timedelta(days=i), 50.0) for i in range(9)],
                                 "order_date date, gross_revenue_dollars double")
    last = metrics.revenue_anomalies(flat).orderBy(F.col("order_date").desc()).first()
    assert last.baseline_std == 0 and last.z is None and last.is_anomaly is False


def test_purchase_after_as_of_gives_negative_recency(spark):
    m = model(spark, [order(customer_id="x", purchased=dt.datetime(2024, 6, 5, 10))], as_of=dt.date(2024, 6, 1))
    (r,) = m.customer_activity.collect()
    assert (r.days_since_last_order, r.is_active, r.last_active_month) == (-4, True, dt.date(2024, 6, 1))
