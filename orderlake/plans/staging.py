"""Staging: clean and type the raw tables and keep the latest version of each key.

Every raw table keeps all landed versions of a row.  Staging trims and
re-cases text, renames the lineage columns and keeps, per natural key, the
most recently ingested version.  A status or date filter must run after this
choice, or an old version could win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import trim_spaces
from orderlake.operators.dedupe import latest_per_key

ORDER_KEY = ("order_id", "order_item_id")

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

STG_ORDERS_COLUMNS = (
    "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS,
    "price_cents", "freight_value_cents", "product_id", "order_item_id", "seller_id",
    "ingested_at", "batch_id",
)

# Tie-break after the ingestion time: the documented columns first, then the
# rest so that only identical rows can still tie.  The customer comes last:
# erasing one must not change which version counts as revenue.
ORDER_TIEBREAK = (
    "product_id", "seller_id", "price_cents", "order_status",
    *ORDER_TIMESTAMPS, "freight_value_cents", "batch_id", "customer_id",
)

PRODUCT_MEASURES = (
    "product_name_length", "product_description_length", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
)


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Typed, cleaned order-line versions (all of them), staging column names."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        F.lower(trim_spaces("order_status")).alias("order_status"),
        *[F.col(c).cast("timestamp_ntz").alias(c) for c in ORDER_TIMESTAMPS],
        F.col("price_cents").cast("long").alias("price_cents"),
        F.col("freight_value_cents").cast("long").alias("freight_value_cents"),
        "product_id",
        F.col("order_item_id").cast("short").alias("order_item_id"),
        "seller_id",
        F.col("_ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("_batch_id").alias("batch_id"),
    )


def latest_order_lines(orders: DataFrame) -> DataFrame:
    """Latest version per (order_id, order_item_id) of cleaned order lines."""
    return latest_per_key(orders, ORDER_KEY, "ingested_at", ORDER_TIEBREAK).select(*STG_ORDERS_COLUMNS)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order line: its most recently ingested, cleaned version."""
    return latest_order_lines(clean_orders(raw_orders))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """All customer versions, city lower-cased and state upper-cased."""
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_code_prefix"),
        F.lower(trim_spaces("customer_city")).alias("customer_city"),
        F.upper(trim_spaces("customer_state")).alias("customer_state"),
        F.col("_ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("_batch_id").alias("batch_id"),
    )


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer_id: its latest version, cleaned."""
    tiebreak = ("customer_unique_id", "customer_zip_code_prefix", "customer_city",
                "customer_state", "batch_id")
    return latest_per_key(clean_customers(raw_customers), ("customer_id",), "ingested_at", tiebreak)


def clean_products(raw_products: DataFrame) -> DataFrame:
    """All product versions, category trimmed and lower-cased."""
    return raw_products.select(
        "product_id",
        F.lower(trim_spaces("product_category_name")).alias("product_category_name"),
        *[F.col(c).cast("int" if c == "product_weight_g" else "short").alias(c) for c in PRODUCT_MEASURES],
        F.col("_ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("_batch_id").alias("batch_id"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """One row per product_id: its latest version, cleaned."""
    tiebreak = ("product_category_name", *PRODUCT_MEASURES, "batch_id")
    return latest_per_key(clean_products(raw_products), ("product_id",), "ingested_at", tiebreak)


# Reference SQL (DuckDB) for the staging tables, used by the tests as an
# independent statement of the same results.
STG_ORDERS_SQL = """
select order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       price_cents, freight_value_cents, product_id, order_item_id, seller_id, ingested_at, batch_id
from (
  select *, row_number() over (
      partition by order_id, order_item_id
      order by ingested_at desc nulls last, product_id asc nulls last, seller_id asc nulls last,
               price_cents asc nulls last, order_status asc nulls last,
               order_purchase_timestamp asc nulls last, order_approved_at asc nulls last,
               order_delivered_carrier_date asc nulls last, order_delivered_customer_date asc nulls last,
               order_estimated_delivery_date asc nulls last, freight_value_cents asc nulls last,
               batch_id asc nulls last, customer_id asc nulls last) as rn
  from (
    select order_id, customer_id, lower(trim(order_status, ' ')) as order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date,
           price_cents, freight_value_cents, product_id, order_item_id, seller_id,
           _ingested_at as ingested_at, _batch_id as batch_id
    from raw_orders) c) r
where rn = 1
"""

STG_CUSTOMERS_SQL = """
select customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       ingested_at, batch_id
from (
  select *, row_number() over (
      partition by customer_id
      order by ingested_at desc nulls last, customer_unique_id asc nulls last,
               customer_zip_code_prefix asc nulls last, customer_city asc nulls last,
               customer_state asc nulls last, batch_id asc nulls last) as rn
  from (
    select customer_id, customer_unique_id, customer_zip_code_prefix,
           lower(trim(customer_city, ' ')) as customer_city,
           upper(trim(customer_state, ' ')) as customer_state,
           _ingested_at as ingested_at, _batch_id as batch_id
    from raw_customers) c) r
where rn = 1
"""

STG_PRODUCTS_SQL = """
select product_id, product_category_name, product_name_length, product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       ingested_at, batch_id
from (
  select *, row_number() over (
      partition by product_id
      order by ingested_at desc nulls last, product_category_name asc nulls last,
               product_name_length asc nulls last, product_description_length asc nulls last,
               product_photos_qty asc nulls last, product_weight_g asc nulls last,
               product_length_cm asc nulls last, product_height_cm asc nulls last,
               product_width_cm asc nulls last, batch_id asc nulls last) as rn
  from (
    select product_id, lower(trim(product_category_name, ' ')) as product_category_name,
           product_name_length, product_description_length, product_photos_qty,
           product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           _ingested_at as ingested_at, _batch_id as batch_id
    from raw_products) c) r
where rn = 1
"""
