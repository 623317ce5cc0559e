"""Churn and retention.

Three churn definitions live side by side:

* `churn_monthly` reproduces the source models: activity is only each
  customer's *last* active month, so everyone counted in a month churns
  (rate 1.0) and a row follows the last data month.
* `churn_monthly_history` is the documented metric: customers who ordered
  in the prior month and not in the month, over all order months.
* `churn_snapshots` applies the 90-day inactivity rule on month-end
  snapshots.

All of them first reduce lines to distinct (customer, month) pairs with a
partial aggregation, so a customer holding a large share of the lines adds
at most one row per month to any later shuffle or window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import month_start, period_start, ratio_half_up

CHURN_COLUMNS = ("cohort_month", "active_customers_prior", "churned_customers", "churn_rate")


def churn_from_pairs(pairs: DataFrame) -> DataFrame:
    """Monthly churn from distinct (customer_id, month) activity pairs.

    For every month p with activity, the row for p + 1 month counts the
    customers active in p and those of them not active in p + 1.  The
    "active next month" test is a window over each customer's few months
    (a lead), not a self-join.
    """
    w = Window.partitionBy("customer_id").orderBy("month")
    flagged = pairs.withColumn(
        "returned",
        F.coalesce(F.lead("month").over(w) == F.add_months("month", 1), F.lit(False)),
    )
    counts = (flagged.groupBy("month")
              .agg(F.count(F.lit(1)).alias("active_customers_prior"),
                   F.count_if(~F.col("returned")).alias("churned_customers")))
    return counts.select(
        F.add_months("month", 1).alias("cohort_month"),
        "active_customers_prior",
        "churned_customers",
        F.coalesce(ratio_half_up("churned_customers", "active_customers_prior", 4),
                   F.lit(0.0)).alias("churn_rate"),
    )


def churn_monthly(activity: DataFrame) -> DataFrame:
    """Churn as the source models code it, from each customer's last active month."""
    pairs = (activity.select("customer_id", F.col("last_active_month").alias("month"))
             .where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
             .distinct())
    return churn_from_pairs(pairs)


def activity_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) pairs with a purchase, both non-NULL."""
    return (lines.select("customer_id", month_start("order_purchase_timestamp").alias("month"))
            .where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
            .distinct())


def churn_monthly_history(lines: DataFrame, include_trailing: bool = True) -> DataFrame:
    """Documented churn: ordered in the prior month and not in the month.

    With include_trailing false the row after the last month with activity
    is dropped.  The result has one row per month, so finding its last
    month is a window over a calendar-bounded table.
    """
    churn = churn_from_pairs(activity_months(lines))
    if include_trailing:
        return churn
    last = F.max("cohort_month").over(Window.partitionBy())
    return churn.withColumn("_last", last).where(F.col("cohort_month") < F.col("_last")).drop("_last")


def churn_for_month(history: DataFrame, month: dt.date | None = None) -> DataFrame:
    """The churn row of `month` (floored to the 1st), or the latest row if None."""
    if month is None:
        return history.orderBy(F.col("cohort_month").desc_nulls_last()).limit(1)
    return history.where(F.col("cohort_month") == F.trunc(F.lit(month), "month"))


def metric_churn(history: DataFrame, grain: str = "month") -> DataFrame:
    """Unweighted mean of monthly churn rates per month, quarter or year."""
    if grain not in ("month", "quarter", "year"):
        raise ValueError("grain must be month, quarter or year")
    return (history.where(F.col("cohort_month").isNotNull())
            .groupBy(period_start("cohort_month", grain).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("months"), F.avg("churn_rate").alias("avg_churn_rate")))


def churn_snapshots(lines: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Churn by an inactivity rule on month-end snapshots.

    Each customer is snapshotted at every month end from their first
    purchase month to the last month ending before `as_of`; at a snapshot
    they are active when their latest purchase on or before it is at most
    `days` old.  Churned = inactive now and active at the previous snapshot.
    Work is linear in customers times months (a running max per customer).
    """
    last_month = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    valid = lines.where(F.col("customer_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    monthly = (valid.groupBy("customer_id", month_start("order_purchase_timestamp").alias("month"))
               .agg(F.max(F.col("order_purchase_timestamp").cast("date")).alias("last_purchase")))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    spine = (first.where(F.col("first_month") <= last_month)
             .select("customer_id",
                     F.explode(F.sequence("first_month", last_month, F.expr("interval 1 month"))).alias("month")))
    w = Window.partitionBy("customer_id").orderBy("month")
    running = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    snap = (spine.join(monthly, ["customer_id", "month"], "left")
            .withColumn("latest", F.max("last_purchase").over(running))
            .withColumn("active", F.datediff(F.last_day("month"), "latest") <= F.lit(days))
            .withColumn("was_active", F.coalesce(F.lag("active").over(w), F.lit(False))))
    return (snap.groupBy("month")
            .agg(F.count_if(~F.col("active") & F.col("was_active")).alias("churned_customers"),
                 F.count(F.lit(1)).alias("cohort_size"))
            .select("month", "churned_customers", "cohort_size",
                    F.try_divide(F.col("churned_customers").cast("double"),
                                 F.col("cohort_size").cast("double")).alias("churn_rate")))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort that orders in each later month."""
    pairs = activity_months(lines.where(F.col("order_purchase_timestamp").isNotNull()))
    cohorts = pairs.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (pairs.join(cohorts, "customer_id")
              .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


ACTIVITY_PAIRS_SQL_TEMPLATE = """
select distinct customer_id, cast(date_trunc('month', order_purchase_timestamp) as date) as month
from ({lines}) where customer_id is not null and order_purchase_timestamp is not null
"""

CHURN_FROM_PAIRS_SQL_TEMPLATE = """
select cast(p.month + interval 1 month as date) as cohort_month,
       count(*) as active_customers_prior,
       count(*) filter (where n.customer_id is null) as churned_customers,
       coalesce(floor((20000.0 * count(*) filter (where n.customer_id is null) + count(*))
                      / (2.0 * count(*))) / 10000.0, 0.0) as churn_rate
from ({pairs}) p
left join ({pairs}) n on n.customer_id = p.customer_id and n.month = cast(p.month + interval 1 month as date)
group by 1
"""


METRIC_CHURN_MONTH_SQL_TEMPLATE = """
select cohort_month as period_start, count(*) as months, avg(churn_rate) as avg_churn_rate
from ({history}) where cohort_month is not null group by 1
"""

COHORT_RETENTION_SQL_TEMPLATE = """
with p as ({pairs}),
     c as (select customer_id, min(month) as cohort_month from p group by 1),
     s as (select cohort_month, count(*) as cohort_size from c group by 1)
select c.cohort_month,
       cast(datediff('month', c.cohort_month, p.month) as integer) as month_offset,
       s.cohort_size, count(*) as active_customers, count(*) / s.cohort_size as retention
from p join c using (customer_id) join s using (cohort_month)
group by 1, 2, 3
"""

CHURN_SNAPSHOTS_SQL_TEMPLATE = """
with l as (select customer_id, order_purchase_timestamp as ts from ({lines})
           where customer_id is not null and order_purchase_timestamp is not null),
     f as (select customer_id, cast(date_trunc('month', min(ts)) as date) as first_month from l group by 1),
     spine as (select f.customer_id, cast(m as date) as month
               from f, generate_series(f.first_month, date '{last_month}', interval 1 month) g(m)
               where f.first_month <= date '{last_month}'),
     snap as (select s.customer_id, s.month,
                     (select max(cast(l.ts as date)) from l where l.customer_id = s.customer_id
                        and cast(l.ts as date) <= last_day(s.month)) as latest
              from spine s),
     flags as (select customer_id, month,
                      coalesce(datediff('day', latest, last_day(month)) <= {days}, false) as active
               from snap),
     w as (select month, active, coalesce(lag(active) over (partition by customer_id order by month), false)
                  as was_active from flags)
select month, count(*) filter (where not active and was_active) as churned_customers, count(*) as cohort_size,
       (count(*) filter (where not active and was_active))::double / count(*) as churn_rate
from w group by 1
"""
