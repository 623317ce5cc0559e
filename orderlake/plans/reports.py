"""Report sections: entity counts, table sizes, top-k lists, recent churn, batch audit,
and the combined business report as one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.topk import top_n
from orderlake.plans import metrics
from orderlake.session import checkpointed

REPORT_COLUMNS = ("section", "position", "label", "value")


def _labelled(df: DataFrame, label: str, column: str) -> DataFrame:
    return df.select(F.lit(label).alias(column))


def entity_counts(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Row counts of the raw entities (all versions and repeats) plus their total.

    One job: the three scans read no columns, and the total is summed from the counts.
    """
    tagged = (_labelled(raw_orders, "orders", "entity")
              .unionAll(_labelled(raw_customers, "customers", "entity"))
              .unionAll(_labelled(raw_products, "products", "entity")))
    counted = tagged.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
    counts = counted.rollup("entity").agg(F.sum("records").alias("records"))
    return counts.select(F.coalesce("entity", F.lit("total")).alias("entity"), "records")


ENTITY_ORDER = {"orders": 1, "customers": 2, "products": 3, "total": 4}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for every named table, in one union of counts."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionAll, counts)


def revenue_first_days(daily: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest revenue days (NULL day last) plus a total row at position 0."""
    order = [F.col("order_date").asc_nulls_last()]
    first = top_n(daily.select("order_date", "total_orders", "gross_revenue_dollars"), order, n)
    first = first.select(F.col("position").cast("int").alias("position"),
                         "order_date", "total_orders", "gross_revenue_dollars")
    total = first.agg(F.lit(0).alias("position"), F.lit(None).cast("date").alias("order_date"),
                      F.sum("total_orders").alias("total_orders"),
                      F.sum("gross_revenue_dollars").alias("gross_revenue_dollars"))
    return first.unionByName(total)


def revenue_latest_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The n latest dated revenue days, newest first."""
    latest = top_n(daily.where(F.col("order_date").isNotNull()), [F.col("order_date").desc()], n)
    return latest.select(F.col("position").cast("int").alias("position"), "order_date", "total_orders",
                         "total_items", "gross_revenue_dollars", "total_revenue_with_freight_dollars",
                         "unique_customers")


def top_customers(mart_customers: DataFrame, n: int = 5) -> DataFrame:
    """Customers with the highest lifetime spend including freight; ties by customer_id."""
    order = [F.col("lifetime_total_dollars").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    top = top_n(mart_customers, order, n)
    return top.select(F.col("position").cast("int").alias("position"), "customer_id", "total_orders",
                      "lifetime_total_dollars", "avg_order_value_dollars", "last_active_at")


def top_categories(category_performance: DataFrame, n: int = 3) -> DataFrame:
    """Highest revenue categories; a NULL category is labelled Unknown after grouping."""
    labelled = category_performance.select(
        F.coalesce("product_category_name", F.lit("Unknown")).alias("category"),
        "line_count", "revenue_with_freight_dollars")
    order = [F.col("revenue_with_freight_dollars").desc_nulls_last(), F.col("category").asc()]
    top = top_n(labelled, order, n)
    return top.select(F.col("position").cast("int").alias("position"), "category", "line_count",
                      "revenue_with_freight_dollars")


def churn_recent(history: DataFrame, n: int = 3) -> DataFrame:
    """The latest n churn months with the rate as a two-decimal percentage."""
    top = top_n(history.where(F.col("cohort_month").isNotNull()), [F.col("cohort_month").desc()], n)
    pct = (F.col("churn_rate").cast("decimal(12,6)") * F.lit(100)).cast("decimal(5,2)")
    return top.select(F.col("position").cast("int").alias("position"), "cohort_month",
                      "active_customers_prior", "churned_customers", pct.alias("churn_pct"))


def batch_audit(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Rows per (source, batch) over all raw tables, plus a TOTAL row; counted per batch first."""
    cols = ["_source", "_batch_id", "_ingested_at"]
    rows = raw_orders.select(*cols).unionAll(raw_customers.select(*cols)).unionAll(raw_products.select(*cols))
    batches = rows.groupBy("_source", "_batch_id").agg(
        F.min("_ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("records"))
    grouped = batches.groupingSets([["_source", "_batch_id"], []], "_source", "_batch_id").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.sum("records").alias("records"),
        F.grouping_id().alias("_gid"))
    is_total = F.col("_gid") != 0
    return grouped.select(
        F.when(is_total, F.lit("TOTAL")).otherwise(F.col("_source")).alias("_source"),
        F.when(is_total, F.lit(None)).otherwise(F.col("_batch_id")).alias("_batch_id"),
        F.when(is_total, F.lit(None)).otherwise(F.col("ingested_at")).alias("ingested_at"),
        "records")


def _section(df: DataFrame, name: str, label: F.Column, value: F.Column,
             position: F.Column | None = None) -> DataFrame:
    return df.select(F.lit(name).alias("section"),
                     (position if position is not None else F.col("position")).cast("int").alias("position"),
                     label.cast("string").alias("label"), value.cast("double").alias("value"))


def analytics_report(model) -> DataFrame:
    """The business summary as (section, position, label, value) rows.

    Sections: entity_counts, mart_rows, first_days, top_customers,
    top_categories and recent_churn (documented churn).
    """
    counts = entity_counts(model.raw_orders, model.raw_customers, model.raw_products)
    order_map = F.create_map(*[x for k, v in ENTITY_ORDER.items() for x in (F.lit(k), F.lit(v))])
    entity_section = _section(counts, "entity_counts", F.col("entity"), F.col("records"),
                              position=order_map[F.col("entity")])
    mart_counts = table_row_counts(dict(sorted(model.marts().items())))
    mart_section = _section(mart_counts, "mart_rows", F.col("table_name"), F.col("rows"),
                            position=F.row_number().over(Window.orderBy("table_name")))
    first = checkpointed(revenue_first_days(model.mart_revenue_daily, 5))
    is_total = F.col("position") == 0
    first_section = _section(first, "first_days",
                             F.when(is_total, "total").otherwise(F.date_format("order_date", "yyyy-MM-dd")),
                             F.col("gross_revenue_dollars"),
                             position=F.when(is_total, F.lit(first.count())).otherwise(F.col("position")))
    customers_section = _section(top_customers(model.mart_customers, 5), "top_customers",
                                 F.col("customer_id"), F.col("lifetime_total_dollars"))
    categories = top_categories(metrics.category_performance(model.mart_order_lines), 3)
    categories_section = _section(categories, "top_categories", F.col("category"),
                                  F.col("revenue_with_freight_dollars"))
    churn_section = _section(churn_recent(model.churn_monthly_history, 3), "recent_churn",
                             F.date_format("cohort_month", "yyyy-MM-dd"), F.col("churn_pct"))
    parts = [entity_section, mart_section, first_section, customers_section, categories_section,
             churn_section]
    return reduce(DataFrame.unionAll, parts)


ENTITY_COUNTS_SQL = """
select 'orders' as entity, count(*) as records from raw_orders
union all select 'customers', count(*) from raw_customers
union all select 'products', count(*) from raw_products
union all select 'total', (select count(*) from raw_orders) + (select count(*) from raw_customers)
                          + (select count(*) from raw_products)
"""

BATCH_AUDIT_SQL = """
with r as (select _source, _batch_id, _ingested_at from raw_orders
           union all select _source, _batch_id, _ingested_at from raw_customers
           union all select _source, _batch_id, _ingested_at from raw_products)
select _source, _batch_id, min(_ingested_at) as ingested_at, count(*) as records from r group by 1, 2
union all select 'TOTAL', null, null, count(*) from r
"""

REVENUE_FIRST_DAYS_SQL_TEMPLATE = """
with f as (select cast(row_number() over (order by order_date asc nulls last) as integer) as position,
                  order_date, total_orders, gross_revenue_dollars
           from ({mart_revenue_daily}) order by order_date asc nulls last limit {n})
select * from f
union all select 0, null, sum(total_orders), sum(gross_revenue_dollars) from f
"""

REVENUE_LATEST_DAYS_SQL_TEMPLATE = """
select cast(row_number() over (order by order_date desc) as integer) as position, order_date, total_orders,
       total_items, gross_revenue_dollars, total_revenue_with_freight_dollars, unique_customers
from ({mart_revenue_daily}) where order_date is not null order by order_date desc limit {n}
"""

TOP_CUSTOMERS_SQL_TEMPLATE = """
select cast(row_number() over (order by lifetime_total_dollars desc nulls last, customer_id asc nulls last)
            as integer) as position,
       customer_id, total_orders, lifetime_total_dollars, avg_order_value_dollars, last_order_at as last_active_at
from ({customer_orders}) where customer_id in (select customer_id from ({stg_customers})) order by lifetime_total_dollars desc nulls last, customer_id asc nulls last limit {n}
"""

TOP_CATEGORIES_SQL_TEMPLATE = """
select cast(row_number() over (order by revenue_with_freight_dollars desc nulls last, category asc) as integer)
         as position, category, line_count, revenue_with_freight_dollars
from (select coalesce(product_category_name, 'Unknown') as category, line_count, revenue_with_freight_dollars
      from ({category_performance}))
order by revenue_with_freight_dollars desc nulls last, category asc limit {n}
"""

CHURN_RECENT_SQL_TEMPLATE = """
select cast(row_number() over (order by cohort_month desc) as integer) as position, cohort_month,
       active_customers_prior, churned_customers,
       cast(cast(churn_rate as decimal(12, 6)) * 100 as decimal(5, 2)) as churn_pct
from ({history}) where cohort_month is not null order by cohort_month desc limit {n}
"""

TABLE_ROW_COUNTS_SQL_TEMPLATE = """
select 'raw_orders' as table_name, count(*) as rows from raw_orders
union all select 'raw_customers', count(*) from raw_customers
union all select 'raw_products', count(*) from raw_products
union all select 'mart_order_lines', count(*) from ({mart_order_lines})
union all select 'mart_orders', count(*) from ({mart_orders})
union all select 'mart_customers', count(*) from ({mart_customers})
union all select 'mart_revenue_daily', count(*) from ({mart_revenue_daily})
union all select 'mart_customer_churn_monthly', count(*) from ({churn_monthly})
"""
