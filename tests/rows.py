"""Builders for small raw tables used by the hand-written tests (all values made up)."""

from __future__ import annotations

import datetime as dt

RAW_ORDERS_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
    "price_cents bigint, freight_value_cents bigint, product_id string, order_item_id smallint, "
    "seller_id string, _source string, _batch_id string, _ingested_at timestamp_ntz")

RAW_CUSTOMERS_SCHEMA = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
    "customer_state string, _source string, _batch_id string, _ingested_at timestamp_ntz")

RAW_PRODUCTS_SCHEMA = (
    "product_id string, product_category_name string, product_name_length smallint, "
    "product_description_length smallint, product_photos_qty smallint, product_weight_g int, "
    "product_length_cm smallint, product_height_cm smallint, product_width_cm smallint, "
    "_source string, _batch_id string, _ingested_at timestamp_ntz")

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def order(order_id="o1", customer_id="c1", status="shipped", purchased=T0, price=1000, freight=100,
          product_id="p1", item=1, seller_id="s1", batch="b1", ingested=None, delivered=None, estimated=None):
    ingested = ingested or purchased + dt.timedelta(days=1)
    return (order_id, customer_id, status, purchased, None, None, delivered, estimated, price, freight,
            product_id, item, seller_id, "orders_api", batch, ingested)


def customer(customer_id="c1", city="sao paulo", state="SP", zip_code="01234", batch="b1", ingested=T0,
             unique_id=None):
    return (customer_id, unique_id or f"u-{customer_id}", zip_code, city, state, "customers_api", batch, ingested)


def product(product_id="p1", category="books", weight=500, batch="b1", ingested=T0):
    return (product_id, category, 10, 100, 1, weight, 10, 10, 10, "products_api", batch, ingested)


def frames(spark, orders=(), customers=(), products=()):
    return (spark.createDataFrame(list(orders), RAW_ORDERS_SCHEMA),
            spark.createDataFrame(list(customers), RAW_CUSTOMERS_SCHEMA),
            spark.createDataFrame(list(products), RAW_PRODUCTS_SCHEMA))
