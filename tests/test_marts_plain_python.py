"""Marts and metrics against plain Python over the staged rows of the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from orderlake import entrypoints as E
from orderlake.sources.tables import Tables

AS_OF = dt.date(2025, 1, 1)


class Staged:
    def __init__(self, spark, folder):
        m = E.model(spark, folder)
        self.lines = m.stg_orders.collect()
        self.customers = {r.customer_id: r for r in m.stg_customers.collect()}
        self.products = {r.product_id: r for r in m.stg_products.collect()}

    def category(self, line):
        known = self.products.get(line.product_id) if line.product_id is not None else None
        return known and known.product_category_name


@pytest.fixture(scope="module")
def staged(spark, odd):
    return Staged(spark, odd)


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def total(values):
    """Sum of the values that are not None; None if there is none."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def dollars(cents):
    return None if cents is None else cents / 100


def month(t):
    return t and t.date().replace(day=1)


def on_time(r):
    given = r.order_delivered_customer_date and r.order_estimated_delivery_date
    return bool(given and r.order_delivered_customer_date <= r.order_estimated_delivery_date)


def with_freight(r):
    return None if r.price_cents is None or r.freight_value_cents is None else r.price_cents + r.freight_value_cents


def same(df, expected):
    """Rows of df equal the tuples, numbers within rounding; the order is free."""
    rows = [tuple(r) for r in df.collect()]
    text = lambda row: tuple(f"{v:.6f}" if isinstance(v, float) else str(v) for v in row)
    assert rows
    assert Counter(map(text, rows)) == Counter(map(text, expected))


def lifetime(lines):
    prices = [r.price_cents for r in lines if r.price_cents is not None]
    times = [r.order_purchase_timestamp for r in lines if r.order_purchase_timestamp]
    first, last = (min(times), max(times)) if times else (None, None)
    idle = (AS_OF - last.date()).days if last else None
    status = Counter(r.order_status for r in lines)
    return (len({r.order_id for r in lines} - {None}), sum(r.order_item_id is not None for r in lines),
            sum(prices) / 100, (total(map(with_freight, lines)) or 0) / 100, sum(prices) / 100 / len(prices) if prices else 0.0,
            first, last, (last.date() - first.date()).days if last else 0, status["delivered"], status["cancelled"],
            last, idle, idle is not None and idle <= 90)


def test_mart_customers(spark, odd, staged):
    by_customer = grouped(staged.lines, lambda r: r.customer_id)
    same(E.mart_customers(spark, odd), [
        (c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         *lifetime(by_customer.get(c.customer_id, []) if c.customer_id is not None else []))
        for c in staged.customers.values()])


def test_mart_products(spark, odd, staged):
    names = E.mart_products(spark, odd).columns
    same(E.mart_products(spark, odd), [tuple(p[n] for n in names) for p in staged.products.values()])


def test_inactive_customers(spark, odd, staged):
    last = {c: max((r.order_purchase_timestamp for r in rows if r.order_purchase_timestamp), default=None)
            for c, rows in grouped(staged.lines, lambda r: r.customer_id).items()}
    same(E.inactive_customers(spark, odd), [(c, t, (AS_OF - t.date()).days) for c, t in last.items()
                                            if t and (AS_OF - t.date()).days > 90])


def test_category_performance(spark, odd, staged):
    same(E.category_performance(spark, odd), [
        (category, len(rows), dollars(total(map(with_freight, rows))),
         (lambda p: sum(p) / 100 / len(p) if p else None)([r.price_cents for r in rows if r.price_cents is not None]))
        for category, rows in grouped(staged.lines, staged.category).items()])


def test_seller_scorecard(spark, odd, staged):
    expected = []
    for seller, rows in grouped(staged.lines, lambda r: r.seller_id).items():
        delivered, timely = sum(r.order_delivered_customer_date is not None for r in rows), sum(map(on_time, rows))
        expected.append((seller, len(rows), len({r.order_id for r in rows} - {None}), dollars(total(r.price_cents for r in rows)),
                         sum(r.order_status == "cancelled" for r in rows), delivered, timely, timely / delivered if delivered else None))
    same(E.seller_scorecard(spark, odd), expected)


def test_revenue_by_state_month(spark, odd, staged):
    def state(r):
        known = staged.customers.get(r.customer_id) if r.customer_id is not None else None
        return known and known.customer_state

    sold = [r for r in staged.lines if r.order_status in ("completed", "shipped") and r.order_purchase_timestamp]
    same(E.revenue_by_state_month(spark, odd), [
        (*key, len(rows), len({r.order_id for r in rows} - {None}), dollars(total(r.price_cents for r in rows)))
        for key, rows in grouped(sold, lambda r: (state(r), month(r.order_purchase_timestamp))).items()])


def test_delivery_performance_monthly(spark, odd, staged):
    arrived = [r for r in staged.lines if r.order_delivered_customer_date and r.order_purchase_timestamp]
    days = lambda r: (r.order_delivered_customer_date.date() - r.order_purchase_timestamp.date()).days
    same(E.delivery_performance_monthly(spark, odd), [
        (m, len(rows), sum(map(on_time, rows)), sum(map(on_time, rows)) / len(rows), sum(map(days, rows)) / len(rows))
        for m, rows in grouped(arrived, lambda r: month(r.order_purchase_timestamp)).items()])


def test_cohort_retention(spark, odd, staged):
    active = defaultdict(set)
    for r in staged.lines:
        if r.customer_id is not None and r.order_purchase_timestamp:
            active[r.customer_id].add(month(r.order_purchase_timestamp))
    size = Counter(min(months) for months in active.values())
    members = Counter((min(months), (m.year - min(months).year) * 12 + m.month - min(months).month)
                      for months in active.values() for m in months)
    same(E.cohort_retention(spark, odd), [(c, k, size[c], n, n / size[c]) for (c, k), n in members.items()])


def test_category_monthly_revenue(spark, odd, staged):
    sold = [r for r in staged.lines if r.order_status in ("completed", "shipped") and r.order_purchase_timestamp]
    expected = []
    for category, rows in grouped(sold, staged.category).items():
        before = None
        for m, those in sorted(grouped(rows, lambda r: month(r.order_purchase_timestamp)).items()):
            cents = total(r.price_cents for r in those)
            change = (cents - before) / abs(before) if before and cents is not None else None
            expected.append((category, m, len(those), dollars(cents), dollars(before), change))
            before = cents
    same(E.category_monthly_revenue(spark, odd), expected)


def test_repeat_purchase_rate(spark, odd, staged):
    cohorts = defaultdict(list)
    dated = [r for r in staged.lines if r.customer_id is not None and r.order_purchase_timestamp]
    newest = max(r.order_purchase_timestamp for r in dated).date()
    for rows in grouped(dated, lambda r: r.customer_id).values():
        at, first = min((r.order_purchase_timestamp, r.order_id) for r in rows)
        cohorts[month(at)].append(any(r.order_purchase_timestamp > at and r.order_id != first
                                      and (r.order_purchase_timestamp.date() - at.date()).days <= 90 for r in rows))
    full = lambda m: (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) + dt.timedelta(days=89) <= newest
    same(E.repeat_purchase_rate(spark, odd), [(m, len(a), sum(a), sum(a) / len(a), full(m)) for m, a in cohorts.items()])


def test_late_arrival_monitor(spark, odd):
    expected = []
    for day, rows in grouped(Tables(spark, odd).raw_orders.collect(), lambda r: r._ingested_at.date()).items():
        lags = [(day - r.order_purchase_timestamp.date()).days for r in rows if r.order_purchase_timestamp]
        expected.append((day, len(rows), sum(n > 2 for n in lags), len(rows) - len(lags), max(lags, default=None)))
    same(E.late_arrival_monitor(spark, odd), expected)


def test_key_and_null_checks(spark, odd, staged):
    keys = Counter((r.order_id, r.order_item_id) for r in Tables(spark, odd).raw_orders.collect())
    same(E.check_unique(spark, odd), [(*k, n) for k, n in keys.items() if n > 1])
    required = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "product_id", "order_item_id", "price_cents")
    missing = {c: sum(r[c] is None for r in staged.lines) for c in required}
    same(E.check_not_null(spark, odd), [(c, n) for c, n in missing.items() if n])


def test_unnest_line_items(spark, odd, staged):
    expected = []
    for o in Tables(spark, odd).nested_orders.collect():
        for i, item in enumerate(o.line_items or []):
            p, q, price = (item.product_id, item.quantity, item.unit_price_cents) if item else (None, None, None)
            known = staged.products.get(p) if p is not None else None
            expected.append((o.order_id, o.customer_id, o.order_date, o.status, i, p, q, price,
                             None if q is None or price is None else q * price, known and known.product_category_name))
    same(E.unnest_line_items(spark, odd), expected)


def test_partition_inventory(spark, odd):
    landed = [r for r in Tables(spark, odd).landing_records.collect() if r.entity == "orders"]
    day = max(r.ingestion_date for r in landed)
    same(E.partition_inventory(spark, odd), Counter(r.file_path for r in landed if r.ingestion_date == day).items())


def test_first_and_latest_rows(spark, odd):
    days = sorted((r for r in E.mart_revenue_daily(spark, odd).collect() if r.order_date), key=lambda r: r.order_date)
    first = [(i, r.order_date, r.total_orders, r.gross_revenue_dollars) for i, r in enumerate(days[:5], 1)]
    same(E.revenue_first_days(spark, odd), [*first, (0, None, sum(r[2] for r in first), sum(r[3] for r in first))])
    latest = E.revenue_latest_days(spark, odd)
    same(latest, [(i, *(r[c] for c in latest.columns[1:])) for i, r in enumerate(days[:-11:-1], 1)])
    months = sorted(E.churn_monthly_history(spark, odd).collect(), key=lambda r: r.cohort_month)[:-4:-1]
    got = E.churn_recent(spark, odd).orderBy("position").collect()
    assert [(r.position, r.cohort_month) for r in got] == [(i, r.cohort_month) for i, r in enumerate(months, 1)]
    assert [float(r.churn_pct) for r in got] == pytest.approx([r.churn_rate * 100 for r in months], abs=0.00501)
