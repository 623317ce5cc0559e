"""Demand in customers' carts against the stock of the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources import api


def _latest(records: DataFrame, entity: str, *fields: Column) -> DataFrame:
    """The fields of each id's record that was fetched last."""
    v = F.try_parse_json("record")
    found = (records.where((F.col("entity") == entity) & F.col("is_valid"))
             .select(api.integer_value(F.try_variant_get(v, "$.id", "variant")).alias("id"),
                     F.struct("page_id", "record_index").alias("fetched"), "record"))
    return found.groupBy("id").agg(F.max_by("record", "fetched").alias("record")).select("id", *fields)


def cart_demand(validated: DataFrame) -> DataFrame:
    """Pieces of each product that lie in carts, its stock, and how many pieces are missing.

    `validated` holds API records as `validate_records` returns them.  Cart
    elements without a whole product id and quantity are left out.  Products
    missing from the catalogue have neither title nor stock.
    """
    whole = lambda c, path: api.integer_value(F.try_variant_get(c, path, "variant"))
    record = F.try_parse_json("record")
    carts = _latest(validated, "carts", whole(record, "$.userId").alias("user"),
                    F.explode(F.try_variant_get(record, "$.products", "array<variant>")).alias("asked"))
    asked = carts.select(F.col("id").alias("cart"), "user", whole(F.col("asked"), "$.id").alias("product_id"),
                         whole(F.col("asked"), "$.quantity").alias("quantity")).where("product_id is not null and quantity is not null")
    demand = asked.groupBy("product_id").agg(
        F.countDistinct("cart").alias("carts"), F.countDistinct("user").alias("users"), F.sum("quantity").alias("pieces"))
    products = _latest(validated, "products", F.try_variant_get(record, "$.title", "string").alias("title"),
                       whole(record, "$.stock").alias("stock")).withColumnRenamed("id", "product_id")
    short = F.col("pieces") - F.col("stock")
    return demand.join(products, "product_id", "left").select(
        "product_id", "title", "carts", "users", "pieces", "stock", F.when(short > 0, short).when(short <= 0, 0).alias("short_by"))
