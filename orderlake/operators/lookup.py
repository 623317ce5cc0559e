"""Serving-layer reads re-aimed as bulk jobs: key lookups and paged listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_keys(stg_orders: DataFrame, stg_customers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """(entity, key, matches): how many current rows each key has, per entity."""
    orders = stg_orders.groupBy(F.col("order_id").alias("key")).agg(F.count(F.lit(1)).alias("matches"))
    customers = stg_customers.groupBy(F.col("customer_id").alias("key")).agg(F.count(F.lit(1)).alias("matches"))
    products = stg_products.groupBy(F.col("product_id").alias("key")).agg(F.count(F.lit(1)).alias("matches"))
    return (orders.select(F.lit("orders").alias("entity"), "key", "matches")
            .unionAll(customers.select(F.lit("customers").alias("entity"), "key", "matches"))
            .unionAll(products.select(F.lit("products").alias("entity"), "key", "matches"))
            .where(F.col("key").isNotNull()))


def requested_versions(raw: DataFrame, requests: DataFrame, entity: str, key: str) -> DataFrame:
    """The landed versions of the requested keys alone, so that only these are de-duplicated.

    Safe where `key` is part of the table's natural key and staging keeps it as it is.
    """
    wanted = requests.where(F.col("entity") == entity).select(F.col("requested_key").alias(key)).distinct()
    return raw.join(wanted, key, "left_semi")


def lookup_by_key(requests: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                  stg_products: DataFrame) -> DataFrame:
    """Answer every lookup request: found flag and number of current rows with the key.

    Matching is exact (no trimming or case folding).  The key side is
    aggregated to one row per (entity, key), so the join never multiplies
    requests; hot requested keys are split by AQE's skew-join handling.
    """
    keys = current_keys(stg_orders, stg_customers, stg_products)
    r = requests.alias("r")
    k = keys.alias("k")
    joined = r.join(k, (F.col("r.entity") == F.col("k.entity")) & (F.col("r.requested_key") == F.col("k.key")),
                    "left")
    matches = F.coalesce(F.col("k.matches"), F.lit(0).cast("long"))
    return joined.select("r.request_id", F.col("r.entity").alias("entity"), "r.requested_key",
                         (matches > 0).alias("found"), matches.alias("matches"))


def page_slice(stg_customers: DataFrame, page: int = 1, limit: int = 100) -> DataFrame:
    """One page of current customers in customer_id order, with paging metadata.

    The page is an ORDER BY + OFFSET + LIMIT (a bounded top-k); the total
    is a scalar subquery evaluated once, so no join is involved.
    """
    if page < 1:
        raise ValueError("page must be at least 1")
    if not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    total = stg_customers.agg(F.count(F.lit(1)).alias("total")).scalar()
    rows = (stg_customers.select("customer_id", "customer_city", "customer_state")
            .orderBy(F.col("customer_id").asc_nulls_first())
            .offset((page - 1) * limit).limit(limit))
    return rows.select(
        "customer_id", "customer_city", "customer_state",
        total.alias("total"),
        F.greatest(F.lit(1).cast("long"), F.ceil(total / F.lit(limit)).cast("long")).alias("total_pages"),
        (F.lit(page * limit).cast("long") < total).alias("has_next"),
    )


def page_after(stg_customers: DataFrame, after_key: str | None = None, limit: int = 100) -> DataFrame:
    """The next `limit` customers after `after_key` in customer_id order (keyset paging).

    Unlike an offset, the cost does not grow with the depth of the page:
    the filter prunes by key and each partition keeps only its top `limit`.
    """
    if not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    rows = stg_customers.select("customer_id", "customer_city", "customer_state")
    if after_key is not None:
        rows = rows.where(F.col("customer_id") > F.lit(after_key))
    return rows.orderBy(F.col("customer_id").asc_nulls_first()).limit(limit)


LOOKUP_BY_KEY_SQL_TEMPLATE = """
with k as (select 'orders' as entity, order_id as key, count(*) as matches from ({stg_orders}) group by 2
           union all select 'customers', customer_id, count(*) from ({stg_customers}) group by 2
           union all select 'products', product_id, count(*) from ({stg_products}) group by 2)
select r.request_id, r.entity, r.requested_key, coalesce(k.matches, 0) > 0 as found,
       coalesce(k.matches, 0) as matches
from lookup_requests r left join k on r.entity = k.entity and r.requested_key = k.key
"""

PAGE_SLICE_SQL_TEMPLATE = """
select customer_id, customer_city, customer_state, (select count(*) from ({stg_customers})) as total,
       greatest(1, cast(ceil((select count(*) from ({stg_customers})) / {limit}) as bigint)) as total_pages,
       {page} * {limit} < (select count(*) from ({stg_customers})) as has_next
from ({stg_customers}) order by customer_id asc nulls first limit {limit} offset {offset}
"""
