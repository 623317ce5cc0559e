"""The transform graph over one set of raw tables.

`RetailModel` wires staging, intermediates and marts together lazily:
each property is a DataFrame built once per model object and shared by
everything that needs it, so one job over several marts plans the staging
work once (and `build_marts` persists it once).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from orderlake.plans import churn, intermediate, marts, staging
from orderlake.plans.marts import REVENUE_STATUSES
from orderlake.session import checkpointed, shuffles_for

DEFAULT_AS_OF = dt.date(2025, 1, 1)
CHURN_INACTIVE_DAYS = 90


class RetailModel:
    """Lazy staging / intermediate / mart DataFrames over raw orders, customers, products."""

    def __init__(self, raw_orders: DataFrame, raw_customers: DataFrame | None = None,
                 raw_products: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF,
                 inactive_days: int = CHURN_INACTIVE_DAYS,
                 revenue_statuses: Sequence[str] = REVENUE_STATUSES):
        self.raw_orders = raw_orders
        self.raw_customers = raw_customers
        self.raw_products = raw_products
        self.as_of = as_of
        self.inactive_days = inactive_days
        self.revenue_statuses = tuple(revenue_statuses)

    def with_staging(self, stg_orders: DataFrame, stg_customers: DataFrame,
                     stg_products: DataFrame) -> RetailModel:
        """A model with the same parameters whose staging tables are given (for
        instance read back from storage), so marts skip the de-duplication."""
        staged = RetailModel(self.raw_orders, self.raw_customers, self.raw_products, self.as_of,
                             self.inactive_days, self.revenue_statuses)
        staged.__dict__.update(stg_orders=stg_orders, stg_customers=stg_customers, stg_products=stg_products)
        return staged

    def materialized(self) -> RetailModel:
        """The same model with its staged order lines checkpointed once.

        Jobs made of many sections (reports, the quality suite) would
        otherwise repeat the de-duplication shuffle of the largest table in
        every section, since column pruning makes each section's staging
        plan different.  The customer and product dimensions are small and
        are left to be recomputed.
        """
        with shuffles_for(self.raw_orders):
            lines = checkpointed(self.stg_orders)
        return self.with_staging(lines, self.stg_customers, self.stg_products)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw_products)

    @cached_property
    def lines(self) -> DataFrame:
        """Staged lines with amounts and on-time flag, without the product join."""
        return intermediate.order_lines(self.stg_orders)

    @cached_property
    def order_lines_enriched(self) -> DataFrame:
        return intermediate.order_lines_enriched(self.stg_orders, self.stg_products)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return intermediate.customer_orders(self.lines)

    @cached_property
    def customer_activity(self) -> DataFrame:
        return intermediate.customer_activity(self.lines, self.as_of, self.inactive_days)

    @cached_property
    def mart_order_lines(self) -> DataFrame:
        return marts.mart_order_lines(self.order_lines_enriched)

    @cached_property
    def mart_orders(self) -> DataFrame:
        return marts.mart_orders(self.stg_orders, self.stg_customers, self.stg_products)

    @cached_property
    def mart_customers(self) -> DataFrame:
        return marts.mart_customers(self.stg_customers, self.lines, self.as_of, self.inactive_days)

    @cached_property
    def mart_products(self) -> DataFrame:
        return marts.mart_products(self.stg_products)

    @cached_property
    def mart_revenue_daily(self) -> DataFrame:
        return marts.revenue_by_day(self.lines, self.revenue_statuses)

    @cached_property
    def churn_monthly(self) -> DataFrame:
        return churn.churn_monthly(self.customer_activity)

    @cached_property
    def churn_monthly_history(self) -> DataFrame:
        return churn.churn_monthly_history(self.lines)

    def marts(self) -> dict[str, DataFrame]:
        """The five published marts under their table names."""
        return {
            "mart_order_lines": self.mart_order_lines,
            "mart_orders": self.mart_orders,
            "mart_customers": self.mart_customers,
            "mart_revenue_daily": self.mart_revenue_daily,
            "mart_customer_churn_monthly": self.churn_monthly,
        }
