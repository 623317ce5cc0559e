"""Nested order feeds: one row per line item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest_line_items(nested_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Flatten `line_items` (position kept) and add product category and line revenue.

    posexplode drops orders with a NULL or empty list; repeated orders give
    repeated rows.  Products join by exact id; unknown ones get NULL.
    """
    items = nested_orders.select(
        "order_id", "customer_id", "order_date", "status",
        F.posexplode("line_items").alias("item_index", "item"))
    flat = items.select(
        "order_id", "customer_id", "order_date", "status",
        F.col("item_index").cast("int").alias("item_index"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.unit_price_cents").alias("unit_price_cents"),
        (F.col("item.quantity").cast("long") * F.col("item.unit_price_cents")).alias("line_revenue_cents"))
    products = stg_products.select(F.col("product_id").alias("_pid"), "product_category_name")
    return (flat.join(products, flat["product_id"] == products["_pid"], "left")
            .drop("_pid"))


UNNEST_LINE_ITEMS_SQL_TEMPLATE = """
select n.order_id, n.customer_id, n.order_date, n.status, cast(n.pos - 1 as integer) as item_index,
       n.item.product_id as product_id, n.item.quantity as quantity, n.item.unit_price_cents as unit_price_cents,
       cast(n.item.quantity as bigint) * n.item.unit_price_cents as line_revenue_cents,
       p.product_category_name
from (select order_id, customer_id, order_date, status, unnest(line_items) as item,
             generate_subscripts(line_items, 1) as pos
      from nested_orders where line_items is not null and len(line_items) > 0) n
left join ({stg_products}) p on n.item.product_id = p.product_id
"""
