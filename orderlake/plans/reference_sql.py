"""DuckDB statements of what the jobs compute, for testing against the Spark plans.

Each job's SQL template lives beside its code as a module constant; this
module nests them into complete statements over views named after the raw
tables (raw_orders, raw_customers, raw_products, ...).
"""

from __future__ import annotations

import datetime as dt

from orderlake.operators import lookup, orphans
from orderlake.plans import churn, history, intermediate, marts, metrics, nested, quality, reports, staging
from orderlake.plans.marts import REVENUE_STATUSES
from orderlake.plans.model import CHURN_INACTIVE_DAYS, DEFAULT_AS_OF
from orderlake.sources import landing


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def stg_orders() -> str:
    return staging.STG_ORDERS_SQL


def stg_customers() -> str:
    return staging.STG_CUSTOMERS_SQL


def stg_products() -> str:
    return staging.STG_PRODUCTS_SQL


def lines() -> str:
    return intermediate.ORDER_LINES_SQL_TEMPLATE.format(stg_orders=stg_orders())


def order_lines_enriched() -> str:
    return intermediate.ORDER_LINES_ENRICHED_SQL_TEMPLATE.format(lines=lines(), stg_products=stg_products())


def customer_orders() -> str:
    return intermediate.CUSTOMER_ORDERS_SQL_TEMPLATE.format(lines=lines())


def customer_activity(as_of=DEFAULT_AS_OF, days=CHURN_INACTIVE_DAYS) -> str:
    return intermediate.CUSTOMER_ACTIVITY_SQL_TEMPLATE.format(lines=lines(), as_of=as_of.isoformat(), days=days)


def mart_order_lines() -> str:
    return marts.MART_ORDER_LINES_SQL_TEMPLATE.format(enriched=order_lines_enriched())


def mart_orders() -> str:
    return marts.MART_ORDERS_SQL_TEMPLATE.format(
        stg_orders=stg_orders(), stg_customers=stg_customers(), stg_products=stg_products())


def mart_products() -> str:
    return ("select product_id, product_category_name, product_name_length, product_description_length, "
            "product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm "
            f"from ({stg_products()})")


def mart_revenue_daily(statuses=REVENUE_STATUSES) -> str:
    return marts.MART_REVENUE_DAILY_SQL_TEMPLATE.format(stg_orders=stg_orders(), statuses=_quoted(statuses))


def order_totals() -> str:
    return marts.ORDER_TOTALS_SQL_TEMPLATE.format(stg_orders=stg_orders())


def churn_monthly() -> str:
    pairs = (f"select distinct customer_id, last_active_month as month from ({customer_activity()}) "
             "where customer_id is not null and last_active_month is not null")
    return churn.CHURN_FROM_PAIRS_SQL_TEMPLATE.format(pairs=pairs)


def churn_monthly_history() -> str:
    return churn.CHURN_FROM_PAIRS_SQL_TEMPLATE.format(
        pairs=churn.ACTIVITY_PAIRS_SQL_TEMPLATE.format(lines=lines()))


def category_performance() -> str:
    return metrics.CATEGORY_PERFORMANCE_SQL_TEMPLATE.format(mart_order_lines=mart_order_lines())


def seller_scorecard() -> str:
    return metrics.SELLER_SCORECARD_SQL_TEMPLATE.format(mart_order_lines=mart_order_lines())


def late_arrival_monitor() -> str:
    return metrics.LATE_ARRIVAL_SQL_TEMPLATE.format(lag_days=2)


def delivery_performance_monthly() -> str:
    return metrics.DELIVERY_PERFORMANCE_SQL_TEMPLATE.format(mart_order_lines=mart_order_lines())


def inactive_customers() -> str:
    return metrics.INACTIVE_CUSTOMERS_SQL_TEMPLATE.format(customer_activity=customer_activity(), days=90)


def gross_revenue_range() -> str:
    return metrics.GROSS_REVENUE_RANGE_SQL_TEMPLATE.format(mart_revenue_daily=mart_revenue_daily())


def revenue_by_state_month() -> str:
    return metrics.REVENUE_BY_STATE_MONTH_SQL_TEMPLATE.format(mart_orders=mart_orders(),
                                                             statuses=_quoted(REVENUE_STATUSES))


def metric_revenue() -> str:
    return metrics.METRIC_REVENUE_DAY_CATEGORY_SQL_TEMPLATE.format(
        enriched=order_lines_enriched(), statuses=_quoted(metrics.METRIC_REVENUE_STATUSES))


def revenue_anomalies() -> str:
    return metrics.REVENUE_ANOMALIES_SQL_TEMPLATE.format(mart_revenue_daily=mart_revenue_daily(), window=28,
                                                        min_days=7, threshold=3.0)


def entity_counts() -> str:
    return reports.ENTITY_COUNTS_SQL


def batch_audit() -> str:
    return reports.BATCH_AUDIT_SQL


def revenue_first_days() -> str:
    return reports.REVENUE_FIRST_DAYS_SQL_TEMPLATE.format(mart_revenue_daily=mart_revenue_daily(), n=5)


def revenue_latest_days() -> str:
    return reports.REVENUE_LATEST_DAYS_SQL_TEMPLATE.format(mart_revenue_daily=mart_revenue_daily(), n=10)


def top_customers() -> str:
    return reports.TOP_CUSTOMERS_SQL_TEMPLATE.format(stg_customers=stg_customers(), customer_orders=customer_orders(), n=5)


def top_categories() -> str:
    return reports.TOP_CATEGORIES_SQL_TEMPLATE.format(category_performance=category_performance(), n=3)


def churn_recent() -> str:
    return reports.CHURN_RECENT_SQL_TEMPLATE.format(history=churn_monthly_history(), n=3)


def table_row_counts() -> str:
    return reports.TABLE_ROW_COUNTS_SQL_TEMPLATE.format(
        mart_order_lines=mart_order_lines(), mart_orders=mart_orders(), mart_customers=stg_customers(),
        mart_revenue_daily=mart_revenue_daily(), churn_monthly=churn_monthly())


def check_non_negative() -> str:
    return quality.CHECK_NON_NEGATIVE_SQL_TEMPLATE.format(mart_revenue_daily=mart_revenue_daily())


def check_bounds() -> str:
    return quality.CHECK_BOUNDS_SQL_TEMPLATE.format(history=churn_monthly_history())


def check_unique() -> str:
    return quality.CHECK_UNIQUE_SQL


def check_not_null() -> str:
    return quality.CHECK_NOT_NULL_SQL_TEMPLATE.format(stg_orders=stg_orders())


def check_relationships() -> str:
    return quality.CHECK_RELATIONSHIPS_SQL_TEMPLATE.format(
        stg_orders=stg_orders(), stg_customers=stg_customers(), stg_products=stg_products())


def check_accepted_values() -> str:
    return quality.CHECK_ACCEPTED_VALUES_SQL_TEMPLATE.format(stg_orders=stg_orders(),
                                                            accepted=_quoted(quality.ACCEPTED_STATUSES))


def reconcile_revenue() -> str:
    return quality.RECONCILE_REVENUE_SQL_TEMPLATE.format(stg_orders=stg_orders(),
                                                        mart_revenue_daily=mart_revenue_daily(),
                                                        statuses=_quoted(REVENUE_STATUSES))


def lookup_by_key() -> str:
    return lookup.LOOKUP_BY_KEY_SQL_TEMPLATE.format(
        stg_orders=stg_orders(), stg_customers=stg_customers(), stg_products=stg_products())


def page_slice(page: int = 1, limit: int = 100) -> str:
    return lookup.PAGE_SLICE_SQL_TEMPLATE.format(stg_customers=stg_customers(), page=page, limit=limit,
                                                 offset=(page - 1) * limit)


def resolve_orphans() -> str:
    return orphans.RESOLVE_ORPHANS_FLAG_SQL_TEMPLATE.format(stg_orders=stg_orders(), stg_customers=stg_customers())


def metric_churn() -> str:
    return churn.METRIC_CHURN_MONTH_SQL_TEMPLATE.format(history=churn_monthly_history())


def churn_for_month() -> str:
    return f"select * from ({churn_monthly_history()}) order by cohort_month desc nulls last limit 1"


def cohort_retention() -> str:
    return churn.COHORT_RETENTION_SQL_TEMPLATE.format(pairs=churn.ACTIVITY_PAIRS_SQL_TEMPLATE.format(lines=lines()))


def churn_snapshots(as_of: dt.date = DEFAULT_AS_OF, days: int = CHURN_INACTIVE_DAYS) -> str:
    first_of_month = as_of.replace(day=1)
    last_month = (first_of_month - dt.timedelta(days=1)).replace(day=1)
    return churn.CHURN_SNAPSHOTS_SQL_TEMPLATE.format(lines=lines(), last_month=last_month.isoformat(), days=days)


def customer_scd2_history() -> str:
    return history.CUSTOMER_SCD2_SQL


def unnest_line_items() -> str:
    return nested.UNNEST_LINE_ITEMS_SQL_TEMPLATE.format(stg_products=stg_products())


def source_freshness() -> str:
    return landing.SOURCE_FRESHNESS_SQL_TEMPLATE.format(as_of=DEFAULT_AS_OF.isoformat(), max_age=1)


def partition_inventory() -> str:
    return landing.PARTITION_INVENTORY_LATEST_SQL_TEMPLATE.format(entity="orders")


def category_monthly_revenue() -> str:
    return metrics.CATEGORY_MONTHLY_REVENUE_SQL_TEMPLATE.format(lines=order_lines_enriched(),
                                                               statuses=_quoted(REVENUE_STATUSES))


def repeat_purchase_rate() -> str:
    return metrics.REPEAT_PURCHASE_RATE_SQL_TEMPLATE.format(lines=lines(), window_days=90)


STATEMENTS = {
    "stg_orders": stg_orders,
    "stg_customers": stg_customers,
    "stg_products": stg_products,
    "order_lines_enriched": order_lines_enriched,
    "customer_orders": customer_orders,
    "customer_activity": customer_activity,
    "mart_order_lines": mart_order_lines,
    "mart_orders": mart_orders,
    "mart_products": mart_products,
    "mart_revenue_daily": mart_revenue_daily,
    "order_totals": order_totals,
    "churn_monthly": churn_monthly,
    "churn_monthly_history": churn_monthly_history,
    "category_performance": category_performance,
    "seller_scorecard": seller_scorecard,
    "late_arrival_monitor": late_arrival_monitor,
    "delivery_performance_monthly": delivery_performance_monthly,
    "inactive_customers": inactive_customers,
    "gross_revenue_range": gross_revenue_range,
    "revenue_by_state_month": revenue_by_state_month,
    "metric_revenue": metric_revenue,
    "revenue_anomalies": revenue_anomalies,
    "entity_counts": entity_counts,
    "batch_audit": batch_audit,
    "revenue_first_days": revenue_first_days,
    "revenue_latest_days": revenue_latest_days,
    "top_customers": top_customers,
    "top_categories": top_categories,
    "churn_recent": churn_recent,
    "table_row_counts": table_row_counts,
    "check_non_negative": check_non_negative,
    "check_bounds": check_bounds,
    "check_unique": check_unique,
    "check_not_null": check_not_null,
    "check_relationships": check_relationships,
    "check_accepted_values": check_accepted_values,
    "reconcile_revenue": reconcile_revenue,
    "lookup_by_key": lookup_by_key,
    "page_slice": page_slice,
    "resolve_orphans": resolve_orphans,
    "metric_churn": metric_churn,
    "churn_for_month": churn_for_month,
    "cohort_retention": cohort_retention,
    "churn_snapshots": churn_snapshots,
    "customer_scd2_history": customer_scd2_history,
    "unnest_line_items": unnest_line_items,
    "source_freshness": source_freshness,
    "partition_inventory": partition_inventory,
    "category_monthly_revenue": category_monthly_revenue,
    "repeat_purchase_rate": repeat_purchase_rate,
}


def statements() -> dict[str, str]:
    """Every available reference statement, by job name."""
    return {name: build() for name, build in STATEMENTS.items()}
