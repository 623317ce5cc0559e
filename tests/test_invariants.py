"""Whole-table invariants on the real and odd tables."""

import pytest

from orderlake.plans.model import RetailModel
from orderlake.sources.tables import Tables
from tests.compare import normalise


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_joins_keep_the_line_count(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    m = RetailModel(t.raw_orders, t.raw_customers, t.raw_products)
    n = m.stg_orders.count()
    assert m.order_lines_enriched.count() == n
    assert m.mart_orders.count() == n
    assert m.mart_order_lines.count() == n
    assert m.mart_customers.count() == m.stg_customers.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loading_a_batch_twice_changes_no_mart(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    once = RetailModel(t.raw_orders, t.raw_customers, t.raw_products)
    twice = RetailModel(t.raw_orders.unionAll(t.raw_orders), t.raw_customers.unionAll(t.raw_customers),
                        t.raw_products.unionAll(t.raw_products))
    for name in ("mart_revenue_daily", "mart_customers", "churn_monthly_history", "mart_orders"):
        a = normalise(map(tuple, getattr(once, name).collect()))
        b = normalise(map(tuple, getattr(twice, name).collect()))
        assert a == b, name
