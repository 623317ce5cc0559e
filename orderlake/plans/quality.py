"""The data-quality suite and cross-layer reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import checks
from orderlake.plans.marts import REVENUE_STATUSES

ACCEPTED_STATUSES = ("delivered", "shipped", "processing", "cancelled", "invoiced", "approved", "completed")
NOT_NULL_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "product_id", "order_item_id", "price_cents")


def check_non_negative(daily: DataFrame) -> DataFrame:
    """Revenue days with negative gross revenue."""
    return checks.negative_values(daily, "gross_revenue_dollars", ["order_date", "gross_revenue_dollars"])


def check_bounds(history: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Churn rows whose rate is missing, NaN or outside [lo, hi]."""
    return checks.out_of_bounds(history, "churn_rate", ["cohort_month", "churn_rate"], lo, hi)


def check_relationships(stg_orders: DataFrame, stg_customers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Order lines whose customer or product key has no parent row."""
    cust = checks.missing_parents(stg_orders, "customer_id", stg_customers, "customer_id").select(
        F.lit("customer").alias("relationship"), "order_id", "order_item_id",
        F.col("customer_id").alias("missing_key"))
    prod = checks.missing_parents(stg_orders, "product_id", stg_products, "product_id").select(
        F.lit("product").alias("relationship"), "order_id", "order_item_id",
        F.col("product_id").alias("missing_key"))
    return cust.unionAll(prod)


def check_accepted_values(stg_orders: DataFrame, accepted: Sequence[str] = ACCEPTED_STATUSES) -> DataFrame:
    """Statuses outside the accepted list with their line counts."""
    return checks.unaccepted_values(stg_orders, "order_status", accepted)


def check_not_null(stg_orders: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Required order-line columns with NULLs and how many."""
    return checks.null_counts(stg_orders, columns)


def quality_tests(model) -> dict[str, DataFrame]:
    """The suite's tests over staging and marts, each as its failing rows."""
    return {
        "order_line_key_unique": checks.duplicate_keys(model.stg_orders, ["order_id", "order_item_id"]),
        "customer_id_unique": checks.duplicate_keys(model.stg_customers, ["customer_id"]),
        "order_id_not_null": model.stg_orders.where(F.col("order_id").isNull()),
        "customer_id_not_null": model.stg_orders.where(F.col("customer_id").isNull()),
        "customer_relationship": checks.missing_parents(model.stg_orders, "customer_id",
                                                        model.stg_customers, "customer_id"),
        "product_relationship": checks.missing_parents(model.stg_orders, "product_id",
                                                       model.stg_products, "product_id"),
        "accepted_status": model.stg_orders.where(
            F.col("order_status").isNotNull() & ~F.col("order_status").isin(list(ACCEPTED_STATUSES))),
        "revenue_non_negative": check_non_negative(model.mart_revenue_daily),
        "churn_rate_bounds": check_bounds(model.churn_monthly_history),
    }


def summarise_tests(tests: dict[str, DataFrame]) -> DataFrame:
    """One row per test with its number of failing rows and a pass flag."""
    counts = [df.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(name).alias("test_name"),
                                                                      "failing_rows")
              for name, df in tests.items()]
    return reduce(DataFrame.unionAll, counts).withColumn("passed", F.col("failing_rows") == 0)


def quality_suite(model) -> DataFrame:
    """The summary of all tests, without storing their failing rows."""
    return summarise_tests(quality_tests(model))


def run_quality_suite(model, store_root: str, blocking: Sequence[str] = ("revenue_non_negative",)) -> DataFrame:
    """Store each test's failing rows under store_root/<test>, then summarise what was stored.

    Each test runs once.  Raises an error, after all rows are stored, if a
    blocking test fails.
    """
    kept = {}
    for name, df in quality_tests(model).items():
        df.write.mode("overwrite").parquet(f"{store_root}/{name}")
        kept[name] = df.sparkSession.read.schema(df.schema).parquet(f"{store_root}/{name}")
    summary = summarise_tests(kept)
    failed = [r["test_name"] for r in summary.where(~F.col("passed") & F.col("test_name").isin(list(blocking)))
              .select("test_name").collect()]
    if failed:
        raise RuntimeError(f"blocking data tests failed: {', '.join(sorted(failed))}")
    return summary


def reconcile_revenue(stg_orders: DataFrame, daily: DataFrame,
                      statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Days where staged lines and the revenue mart disagree on lines or cents.

    Both sides are reduced to one row per day before a NULL-safe full
    outer join, so the join is calendar-sized.
    """
    source = (stg_orders.where(F.col("order_status").isin(list(statuses)))
              .groupBy(F.col("order_purchase_timestamp").cast("date").alias("order_date"))
              .agg(F.count("order_item_id").alias("source_lines"),
                   F.sum("price_cents").cast("long").alias("source_cents")))
    mart = daily.select(F.col("order_date").alias("m_date"),
                        F.col("total_items").alias("mart_items"),
                        F.round(F.col("gross_revenue_dollars") * 100).cast("long").alias("mart_cents"))
    joined = source.join(mart, source["order_date"].eqNullSafe(mart["m_date"]), "full")
    differs = (~F.col("source_lines").eqNullSafe(F.col("mart_items"))
               | ~F.col("source_cents").eqNullSafe(F.col("mart_cents")))
    return joined.where(differs).select(
        F.coalesce("order_date", "m_date").alias("order_date"),
        "source_lines", "source_cents", "mart_items", "mart_cents")


CHECK_NON_NEGATIVE_SQL_TEMPLATE = """
select order_date, gross_revenue_dollars from ({mart_revenue_daily}) where gross_revenue_dollars < 0
"""

CHECK_BOUNDS_SQL_TEMPLATE = """
select cohort_month, churn_rate from ({history})
where churn_rate is null or isnan(churn_rate) or churn_rate < 0 or churn_rate > 1
"""

CHECK_UNIQUE_SQL = """
select order_id, order_item_id, count(*) as rows from raw_orders group by 1, 2 having count(*) > 1
"""

CHECK_NOT_NULL_SQL_TEMPLATE = """
select column_name, null_rows from (
  select 'order_id' as column_name, count(*) filter (where order_id is null) as null_rows from ({stg_orders})
  union all select 'customer_id', count(*) filter (where customer_id is null) from ({stg_orders})
  union all select 'order_status', count(*) filter (where order_status is null) from ({stg_orders})
  union all select 'order_purchase_timestamp', count(*) filter (where order_purchase_timestamp is null)
            from ({stg_orders})
  union all select 'product_id', count(*) filter (where product_id is null) from ({stg_orders})
  union all select 'order_item_id', count(*) filter (where order_item_id is null) from ({stg_orders})
  union all select 'price_cents', count(*) filter (where price_cents is null) from ({stg_orders}))
where null_rows > 0
"""

CHECK_RELATIONSHIPS_SQL_TEMPLATE = """
select 'customer' as relationship, o.order_id, o.order_item_id, o.customer_id as missing_key
from ({stg_orders}) o where o.customer_id is not null
  and not exists (select 1 from ({stg_customers}) c where c.customer_id = o.customer_id)
union all
select 'product', o.order_id, o.order_item_id, o.product_id
from ({stg_orders}) o where o.product_id is not null
  and not exists (select 1 from ({stg_products}) p where p.product_id = o.product_id)
"""

CHECK_ACCEPTED_VALUES_SQL_TEMPLATE = """
select order_status, count(*) as rows from ({stg_orders})
where order_status is not null and order_status not in ({accepted}) group by 1
"""

RECONCILE_REVENUE_SQL_TEMPLATE = """
with s as (select cast(order_purchase_timestamp as date) as order_date, count(order_item_id) as source_lines,
                  cast(sum(price_cents) as bigint) as source_cents
           from ({stg_orders}) where order_status in ({statuses}) group by 1),
     m as (select order_date, total_items as mart_items,
                  cast(round(gross_revenue_dollars * 100) as bigint) as mart_cents from ({mart_revenue_daily}))
select coalesce(s.order_date, m.order_date) as order_date, s.source_lines, s.source_cents, m.mart_items, m.mart_cents
from s full outer join m on s.order_date is not distinct from m.order_date
where s.source_lines is distinct from m.mart_items or s.source_cents is distinct from m.mart_cents
"""
