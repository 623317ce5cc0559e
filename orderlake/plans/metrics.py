"""Business metrics over the marts: revenue ranges and grains, categories, sellers,
states, delivery performance, anomalies and late arrivals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import (
    calendar_days,
    cents_to_dollars,
    dollars_from_cent_sum,
    mean_dollars,
    month_start,
    period_start,
    sum_cents,
)
from orderlake.plans.marts import REVENUE_STATUSES

# Statuses the semantic revenue metric counts (it differs from the mart's list).
METRIC_REVENUE_STATUSES = ("delivered", "shipped", "invoiced", "approved")


def gross_revenue_range(daily: DataFrame, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Mart days within optional inclusive bounds, ascending by day."""
    out = daily
    if start is not None:
        out = out.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("order_date") <= F.lit(end))
    return (out.select("order_date", "total_orders", "gross_revenue_dollars", "avg_order_value_dollars")
            .orderBy(F.col("order_date").asc_nulls_last()))


def metric_revenue(enriched: DataFrame, statuses: Sequence[str] = METRIC_REVENUE_STATUSES,
                   grain: str = "day", by_category: bool = True) -> DataFrame:
    """Price without freight for the metric's statuses by day, week or month (and category)."""
    if grain not in ("day", "week", "month"):
        raise ValueError("grain must be day, week or month")
    qualifying = enriched.where(F.col("order_status").isin(list(statuses))
                                & F.col("order_purchase_timestamp").isNotNull())
    category = F.col("product_category_name") if by_category else F.lit(None).cast("string")
    return (qualifying
            .groupBy(period_start("order_purchase_timestamp", grain).alias("period_start"),
                     category.alias("product_category_name"))
            .agg(dollars_from_cent_sum("price_cents").alias("revenue_dollars"),
                 F.count(F.lit(1)).alias("lines")))


def category_performance(order_lines: DataFrame) -> DataFrame:
    """Per staged category (NULL its own row): lines, revenue with freight, mean price."""
    return (order_lines.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 dollars_from_cent_sum(F.col("price_cents") + F.col("freight_value_cents"))
                 .alias("revenue_with_freight_dollars"),
                 mean_dollars("price_cents").alias("avg_price_dollars")))


def inactive_customers(activity: DataFrame, days: int = 90) -> DataFrame:
    """Customers idle for strictly more than `days` days."""
    return (activity.where(F.col("days_since_last_order") > F.lit(days))
            .select("customer_id", "last_order_at", "days_since_last_order"))


def seller_scorecard(order_lines: DataFrame) -> DataFrame:
    """Per seller: lines, orders, gross price, cancellations and on-time rate."""
    return (order_lines.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders"),
                 dollars_from_cent_sum("price_cents").alias("gross_price_dollars"),
                 F.count_if(F.col("order_status") == "cancelled").alias("cancelled_lines"),
                 F.count("order_delivered_customer_date").alias("delivered_lines"),
                 F.count_if(F.col("delivered_on_time")).alias("on_time_lines"))
            .withColumn("on_time_rate",
                        F.try_divide(F.col("on_time_lines").cast("double"),
                                     F.col("delivered_lines").cast("double"))))


def seller_delivery_sla(order_lines: DataFrame) -> DataFrame:
    """Per seller and purchase month: share of delivered lines that came by the estimate, and its trend.

    A line without an estimate counts as late.  quarter_rate covers the three
    months ending with the month, previous_quarter_rate the three before.
    """
    delivered = order_lines.where(F.col("order_delivered_customer_date").isNotNull()
                                  & F.col("order_month").isNotNull())
    monthly = delivered.groupBy("seller_id", "order_month").agg(
        F.count(F.lit(1)).alias("delivered_lines"), F.count_if(F.col("delivered_on_time")).alias("on_time_lines"))
    month_number = F.year("order_month") * 12 + F.month("order_month")

    def rate(first: int, last: int) -> Column:
        months = Window.partitionBy("seller_id").orderBy(month_number).rangeBetween(first, last)
        return F.sum("on_time_lines").over(months) / F.sum("delivered_lines").over(months)

    now, before = F.col("quarter_rate"), F.col("previous_quarter_rate")
    return monthly.select(
        "*", (F.col("on_time_lines") / F.col("delivered_lines")).alias("on_time_rate"),
        rate(-2, 0).alias("quarter_rate"), rate(-5, -3).alias("previous_quarter_rate"),
    ).withColumn("trend", F.when(now > before, "up").when(now < before, "down").when(now == before, "flat"))


def revenue_by_state_month(lines: DataFrame, stg_customers: DataFrame,
                           statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Monthly revenue by customer state; lines of unknown customers count under a NULL state."""
    sold = (lines.where(F.col("order_status").isin(list(statuses)) & F.col("order_purchase_timestamp").isNotNull())
            .select("customer_id", "order_id", "price_cents", month_start("order_purchase_timestamp").alias("order_month")))
    return (sold.join(stg_customers.select("customer_id", "customer_state"), "customer_id", "left")
            .groupBy("customer_state", "order_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders"),
                 dollars_from_cent_sum("price_cents").alias("gross_revenue_dollars")))


def delivery_performance_monthly(order_lines: DataFrame) -> DataFrame:
    """Per purchase month: delivered lines, on-time share and mean days to delivery."""
    delivered = order_lines.where(F.col("order_delivered_customer_date").isNotNull()
                                  & F.col("order_month").isNotNull())
    return (delivered.groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("delivered_lines"),
                 F.count_if(F.col("delivered_on_time")).alias("on_time_lines"),
                 F.avg(calendar_days("order_purchase_timestamp", "order_delivered_customer_date"))
                 .alias("avg_delivery_days"))
            .select("order_month", "delivered_lines", "on_time_lines",
                    (F.col("on_time_lines") / F.col("delivered_lines")).alias("on_time_rate"),
                    "avg_delivery_days"))


def revenue_anomalies(daily: DataFrame, window: int = 28, min_days: int = 7,
                      threshold: float = 3.0) -> DataFrame:
    """z-score of each day's gross revenue against the trailing `window` days.

    The daily mart has one row per calendar day, so the range window over
    it is bounded by the calendar, not by the order volume.
    """
    day_number = F.unix_date(F.col("order_date"))
    w = Window.orderBy(day_number).rangeBetween(-window, -1)
    dated = F.col("order_date").isNotNull()
    stats = daily.select(
        "order_date", "gross_revenue_dollars",
        F.when(dated, F.count(F.lit(1)).over(w)).otherwise(F.lit(0)).cast("long").alias("baseline_days"),
        F.when(dated, F.avg("gross_revenue_dollars").over(w)).alias("baseline_mean"),
        F.when(dated, F.stddev_pop("gross_revenue_dollars").over(w)).alias("baseline_std"),
    )
    z = F.when((F.col("baseline_days") >= min_days) & (F.col("baseline_std") != 0),
               (F.col("gross_revenue_dollars") - F.col("baseline_mean")) / F.col("baseline_std"))
    return (stats.withColumn("z", z)
            .withColumn("is_anomaly", F.coalesce(F.abs(F.col("z")) > F.lit(threshold), F.lit(False))))


def late_arrival_monitor(raw_orders: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per ingestion day: rows, rows landing more than `lag_days` after purchase, unknown purchase."""
    lag = calendar_days("order_purchase_timestamp", "_ingested_at")
    return (raw_orders.withColumn("_lag", lag)
            .groupBy(F.col("_ingested_at").cast("date").alias("ingestion_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_lag") > F.lit(lag_days)).alias("late_rows"),
                 F.count_if(F.col("order_purchase_timestamp").isNull()).alias("unknown_purchase_rows"),
                 F.max("_lag").alias("max_lag_days")))


CATEGORY_PERFORMANCE_SQL_TEMPLATE = """
select product_category_name, count(*) as line_count,
       cast(sum(price_cents + freight_value_cents) as bigint) / 100.0 as revenue_with_freight_dollars,
       cast(sum(price_cents) as double) / (100.0 * nullif(count(price_cents), 0)) as avg_price_dollars
from ({mart_order_lines}) group by 1
"""

SELLER_SCORECARD_SQL_TEMPLATE = """
select seller_id, count(*) as lines, count(distinct order_id) as orders,
       cast(sum(price_cents) as bigint) / 100.0 as gross_price_dollars,
       count(*) filter (where order_status = 'cancelled') as cancelled_lines,
       count(order_delivered_customer_date) as delivered_lines,
       count(*) filter (where delivered_on_time) as on_time_lines,
       (count(*) filter (where delivered_on_time))::double / nullif(count(order_delivered_customer_date), 0) as on_time_rate
from ({mart_order_lines}) group by 1
"""

LATE_ARRIVAL_SQL_TEMPLATE = """
select cast(_ingested_at as date) as ingestion_date, count(*) as rows,
       count(*) filter (where datediff('day', cast(order_purchase_timestamp as date), cast(_ingested_at as date)) > {lag_days}) as late_rows,
       count(*) filter (where order_purchase_timestamp is null) as unknown_purchase_rows,
       cast(max(datediff('day', cast(order_purchase_timestamp as date), cast(_ingested_at as date))) as bigint) as max_lag_days
from raw_orders group by 1
"""

DELIVERY_PERFORMANCE_SQL_TEMPLATE = """
select order_month, count(*) as delivered_lines,
       count(*) filter (where delivered_on_time) as on_time_lines,
       (count(*) filter (where delivered_on_time))::double / count(*) as on_time_rate,
       avg(datediff('day', cast(order_purchase_timestamp as date), cast(order_delivered_customer_date as date))) as avg_delivery_days
from ({mart_order_lines})
where order_delivered_customer_date is not null and order_month is not null
group by 1
"""


# ---- approximate aggregates for very large line tables ----------------------

def approx_daily_unique_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per purchase day.

    Sketches merge across partitions with a fixed-size buffer, so a day's
    cost does not grow with its number of customers.  rsd 0.01 keeps the
    estimate well inside 5% (small counts are exact in the sparse phase).
    """
    return (lines.groupBy(F.col("order_purchase_timestamp").cast("date").alias("order_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"),
                 F.count(F.lit(1)).alias("lines")))


def approx_price_quantiles(order_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile line price (dollars) per category.

    percentile_approx keeps a bounded quantile summary per group (rank
    error about 1/accuracy) and returns values taken from the data.
    """
    priced = order_lines.where(F.col("price_cents").isNotNull())
    q = F.percentile_approx(F.col("price_cents"), [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("product_category_name", "lines",
                    (F.col("_q")[0] / 100.0).alias("p50"),
                    (F.col("_q")[1] / 100.0).alias("p90"),
                    (F.col("_q")[2] / 100.0).alias("p99")))


def approx_top_products(order_lines: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequently ordered products by line count.

    Counting per product is a hash aggregation with map-side partial
    counts, so even a very hot product costs one row per map task; the
    counts are exact, which is within any heavy-hitter error bound, and
    the top-k is a bounded TakeOrderedAndProject.
    """
    counts = (order_lines.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")))
    return counts.orderBy(F.col("est_lines").desc(), F.col("product_id")).limit(k)


INACTIVE_CUSTOMERS_SQL_TEMPLATE = """
select customer_id, last_order_at, days_since_last_order from ({customer_activity})
where days_since_last_order > {days}
"""

GROSS_REVENUE_RANGE_SQL_TEMPLATE = """
select order_date, total_orders, gross_revenue_dollars, avg_order_value_dollars from ({mart_revenue_daily})
"""

REVENUE_BY_STATE_MONTH_SQL_TEMPLATE = """
select customer_state, order_month, count(*) as lines, count(distinct order_id) as orders,
       cast(sum(cast(round(price_dollars * 100) as bigint)) as bigint) / 100.0 as gross_revenue_dollars
from ({mart_orders}) where order_status in ({statuses}) and order_month is not null
group by 1, 2
"""

METRIC_REVENUE_DAY_CATEGORY_SQL_TEMPLATE = """
select cast(order_purchase_timestamp as date) as period_start, product_category_name,
       cast(sum(price_cents) as bigint) / 100.0 as revenue_dollars, count(*) as lines
from ({enriched}) where order_status in ({statuses}) and order_purchase_timestamp is not null
group by 1, 2
"""

REVENUE_ANOMALIES_SQL_TEMPLATE = """
select order_date, gross_revenue_dollars, baseline_days, baseline_mean, baseline_std,
       case when baseline_days >= {min_days} and baseline_std <> 0
            then (gross_revenue_dollars - baseline_mean) / baseline_std end as z,
       coalesce(abs(case when baseline_days >= {min_days} and baseline_std <> 0
            then (gross_revenue_dollars - baseline_mean) / baseline_std end) > {threshold}, false) as is_anomaly
from (
  select order_date, gross_revenue_dollars,
         case when order_date is null then 0 else count(*) over w end as baseline_days,
         case when order_date is not null then avg(gross_revenue_dollars) over w end as baseline_mean,
         case when order_date is not null then stddev_pop(gross_revenue_dollars) over w end as baseline_std
  from ({mart_revenue_daily})
  window w as (order by order_date range between interval {window} days preceding and interval 1 days preceding))
"""


def category_monthly_revenue(order_lines: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Revenue per product category and purchase month, with the change from the
    category's previous month that had revenue.

    The month-over-month window partitions by category over a table that is
    already one row per (category, month), so it is calendar-sized.
    """
    qualifying = order_lines.where(F.col("order_status").isin(list(statuses))
                                   & F.col("order_purchase_timestamp").isNotNull())
    monthly = (qualifying
               .groupBy("product_category_name", F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
                        .alias("order_month"))
               .agg(F.count(F.lit(1)).alias("lines"), sum_cents("price_cents").alias("_cents")))
    w = Window.partitionBy("product_category_name").orderBy("order_month")
    previous = F.lag("_cents").over(w)
    return monthly.select(
        "product_category_name", "order_month", "lines",
        cents_to_dollars("_cents").alias("revenue_dollars"),
        cents_to_dollars(previous).alias("previous_revenue_dollars"),
        F.try_divide((F.col("_cents") - previous).cast("double"), F.abs(previous).cast("double"))
        .alias("change_ratio"))


def repeat_purchase_rate(lines: DataFrame, window_days: int = 90) -> DataFrame:
    """Per first-purchase month: customers, those who ordered again within
    `window_days` of their first purchase, and the share.

    A second order is a different order_id purchased after the first
    purchase time; of orders placed at that very time the smallest id is the
    first.  `window_passed` is false for cohorts whose window runs beyond the
    newest purchase: their rate can still rise.
    """
    valid = lines.where(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    first = valid.groupBy("customer_id").agg(F.min(F.struct("order_purchase_timestamp", "order_id")).alias("first")) \
        .select("customer_id", F.col("first.order_purchase_timestamp").alias("first_at"), F.col("first.order_id").alias("first_order"))
    later = (valid.join(first, "customer_id")
             .where((F.col("order_purchase_timestamp") > F.col("first_at"))
                    & (F.col("order_id") != F.col("first_order"))
                    & (F.datediff(F.col("order_purchase_timestamp").cast("date"), F.col("first_at").cast("date"))
                       <= F.lit(window_days)))
             .select("customer_id").distinct().withColumn("_again", F.lit(True)))
    per_customer = first.join(later, "customer_id", "left")
    newest = valid.agg(F.max(F.col("order_purchase_timestamp").cast("date")).alias("newest"))
    return (per_customer.groupBy(F.trunc(F.col("first_at").cast("date"), "month").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count("_again").alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
            .join(F.broadcast(newest))  # one row
            .withColumn("window_passed", F.date_add(F.last_day("cohort_month"), window_days) <= F.col("newest"))
            .drop("newest"))


CATEGORY_MONTHLY_REVENUE_SQL_TEMPLATE = """
with m as (
  select product_category_name, cast(date_trunc('month', order_purchase_timestamp) as date) as order_month,
         count(*) as lines, cast(sum(price_cents) as bigint) as cents
  from ({lines}) where order_status in ({statuses}) and order_purchase_timestamp is not null
  group by 1, 2)
select product_category_name, order_month, lines, cents / 100.0 as revenue_dollars,
       lag(cents) over w / 100.0 as previous_revenue_dollars,
       (cents - lag(cents) over w)::double / nullif(abs(lag(cents) over w), 0) as change_ratio
from m window w as (partition by product_category_name order by order_month)
"""

REPEAT_PURCHASE_RATE_SQL_TEMPLATE = """
with v as (select * from ({lines}) where customer_id is not null and order_purchase_timestamp is not null),
     f as (select customer_id, arg_min(order_id, (order_purchase_timestamp, order_id)) as first_order,
                  min(order_purchase_timestamp) as first_at from v group by 1),
     a as (select distinct v.customer_id from v join f using (customer_id)
           where v.order_purchase_timestamp > f.first_at and v.order_id <> f.first_order
             and datediff('day', cast(f.first_at as date), cast(v.order_purchase_timestamp as date)) <= {window_days})
select cast(date_trunc('month', f.first_at) as date) as cohort_month, count(*) as customers,
       count(a.customer_id) as repeat_customers, count(a.customer_id) / count(*) as repeat_rate,
       last_day(cast(date_trunc('month', f.first_at) as date)) + {window_days}
         <= (select cast(max(order_purchase_timestamp) as date) from v) as window_passed
from f left join a using (customer_id) group by 1
"""
