"""Intermediate tables: enriched order lines and per-customer statistics.

`order_lines` adds the dollar amounts and the on-time flag to staged lines
without touching products; every aggregate that needs no product column is
fed from it, so those jobs skip the product join entirely.  The join with
products is a left join on a table that has one row per product_id, so it
never changes the number of lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    calendar_days,
    cents_to_dollars,
    dollars_from_cent_sum,
    mean_dollars,
    month_start,
    on_time,
)

ENRICHED_COLUMNS = (
    "order_id", "order_item_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date", "seller_id",
    "price_cents", "freight_value_cents", "price_dollars", "freight_value_dollars",
    "total_line_dollars", "product_id", "product_category_name", "product_weight_g",
    "delivered_on_time",
)


def line_total_cents() -> F.Column:
    """Price plus freight in cents; NULL when either is NULL."""
    return F.col("price_cents") + F.col("freight_value_cents")


def order_lines(stg_orders: DataFrame) -> DataFrame:
    """Staged lines plus dollar amounts, line total and on-time flag (no join)."""
    return stg_orders.withColumns({
        "price_dollars": cents_to_dollars("price_cents"),
        "freight_value_dollars": cents_to_dollars("freight_value_cents"),
        "total_line_cents": line_total_cents(),
        "total_line_dollars": cents_to_dollars(line_total_cents()),
        "delivered_on_time": on_time("order_delivered_customer_date", "order_estimated_delivery_date"),
    })


def order_lines_enriched(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Every staged line with its product's category and weight.

    product_id comes from the product side, so it is NULL for an unknown
    product.  The planner picks a broadcast join when its size estimate of
    the product table is under the broadcast threshold and a sort-merge
    join (with AQE skew splitting for hot products) otherwise.
    """
    lines = order_lines(stg_orders).withColumnRenamed("product_id", "_line_product_id")
    products = stg_products.select("product_id", "product_category_name", "product_weight_g")
    joined = lines.join(products, lines["_line_product_id"] == products["product_id"], "left")
    return joined.select(*ENRICHED_COLUMNS)


def _lifetime_stats(lines: DataFrame) -> DataFrame:
    """One aggregation per customer: counts, exact cent sums and first/last purchase."""
    return lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count("order_item_id").alias("total_items"),
        dollars_from_cent_sum("price_cents").alias("lifetime_revenue_dollars"),
        dollars_from_cent_sum("freight_value_cents").alias("lifetime_freight_dollars"),
        dollars_from_cent_sum("total_line_cents").alias("lifetime_total_dollars"),
        mean_dollars("price_cents").alias("avg_order_value_dollars"),
        F.min("order_purchase_timestamp").alias("first_order_at"),
        F.max("order_purchase_timestamp").alias("last_order_at"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "cancelled").alias("cancelled_orders"),
        F.count_if(F.col("delivered_on_time")).alias("on_time_deliveries"),
    ).withColumn("customer_tenure_days", calendar_days("first_order_at", "last_order_at"))


def _activity_columns(as_of: dt.date, inactive_days: int) -> dict:
    days_since = calendar_days("last_order_at", F.lit(as_of))
    return {
        "days_since_last_order": days_since,
        "is_active": F.coalesce(days_since <= F.lit(inactive_days), F.lit(False)),
        "last_active_month": month_start("last_order_at"),
    }


def customer_orders(lines: DataFrame) -> DataFrame:
    """Lifetime statistics per ordering customer (NULL customer is one row).

    The delivered and cancelled counts and the average value count lines,
    and cancelled lines count in the amounts.
    """
    return _lifetime_stats(lines).select(
        "customer_id", "total_orders", "total_items", "lifetime_revenue_dollars",
        "lifetime_freight_dollars", "lifetime_total_dollars", "avg_order_value_dollars",
        "first_order_at", "last_order_at", "customer_tenure_days", "delivered_orders",
        "cancelled_orders", "on_time_deliveries",
    )


def customer_activity(lines: DataFrame, as_of: dt.date, inactive_days: int = 90) -> DataFrame:
    """Recency per ordering customer: days since the last order and an active flag."""
    last = lines.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("last_order_at"))
    return last.withColumns(_activity_columns(as_of, inactive_days)).select(
        "customer_id", "last_order_at", "days_since_last_order", "is_active", "last_active_month")


def customer_lifetime(lines: DataFrame, as_of: dt.date, inactive_days: int = 90) -> DataFrame:
    """customer_orders and customer_activity columns from a single aggregation."""
    return _lifetime_stats(lines).withColumns(_activity_columns(as_of, inactive_days))


ORDER_LINES_SQL_TEMPLATE = """
select *, price_cents / 100.0 as price_dollars, freight_value_cents / 100.0 as freight_value_dollars,
       price_cents + freight_value_cents as total_line_cents,
       (price_cents + freight_value_cents) / 100.0 as total_line_dollars,
       coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) as delivered_on_time
from ({stg_orders})
"""

ORDER_LINES_ENRICHED_SQL_TEMPLATE = """
select o.order_id, o.order_item_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_delivered_customer_date, o.order_estimated_delivery_date, o.seller_id,
       o.price_cents, o.freight_value_cents, o.price_dollars, o.freight_value_dollars,
       o.total_line_dollars, p.product_id, p.product_category_name, p.product_weight_g,
       o.delivered_on_time
from ({lines}) o left join ({stg_products}) p on o.product_id = p.product_id
"""

CUSTOMER_ORDERS_SQL_TEMPLATE = """
select customer_id, count(distinct order_id) as total_orders, count(order_item_id) as total_items,
       cast(sum(price_cents) as bigint) / 100.0 as lifetime_revenue_dollars,
       cast(sum(freight_value_cents) as bigint) / 100.0 as lifetime_freight_dollars,
       cast(sum(price_cents + freight_value_cents) as bigint) / 100.0 as lifetime_total_dollars,
       cast(sum(price_cents) as double) / (100.0 * nullif(count(price_cents), 0)) as avg_order_value_dollars,
       min(order_purchase_timestamp) as first_order_at, max(order_purchase_timestamp) as last_order_at,
       cast(datediff('day', cast(min(order_purchase_timestamp) as date),
                     cast(max(order_purchase_timestamp) as date)) as bigint) as customer_tenure_days,
       count(*) filter (where order_status = 'delivered') as delivered_orders,
       count(*) filter (where order_status = 'cancelled') as cancelled_orders,
       count(*) filter (where delivered_on_time) as on_time_deliveries
from ({lines}) group by customer_id
"""

CUSTOMER_ACTIVITY_SQL_TEMPLATE = """
select customer_id, last_order_at,
       cast(datediff('day', cast(last_order_at as date), date '{as_of}') as bigint) as days_since_last_order,
       coalesce(datediff('day', cast(last_order_at as date), date '{as_of}') <= {days}, false) as is_active,
       cast(date_trunc('month', last_order_at) as date) as last_active_month
from (select customer_id, max(order_purchase_timestamp) as last_order_at from ({lines}) group by customer_id)
"""
