"""Type-2 (slowly changing) history of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import trim_spaces

ATTRIBUTES = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def customer_scd2_history(raw_customers: DataFrame) -> DataFrame:
    """One row per period in which a customer's cleaned attributes stayed the same.

    Versions are cleaned as in staging and exact repeats collapse.  Per
    customer they are ordered by ingestion time, and rows of the same time
    are ordered so that the row staging would keep comes last.  A new
    period starts whenever an attribute differs (NULL-safe) from the
    previous version.  The windows partition by customer over its few
    distinct versions.
    """
    cleaned = raw_customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_code_prefix"),
        F.lower(trim_spaces("customer_city")).alias("customer_city"),
        F.upper(trim_spaces("customer_state")).alias("customer_state"),
        F.col("_ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("_batch_id").alias("batch_id"),
    ).distinct()
    order = [F.col("ingested_at").asc_nulls_first()] + [F.col(c).desc_nulls_first() for c in ATTRIBUTES] + \
        [F.col("batch_id").desc_nulls_first()]
    w = Window.partitionBy("customer_id").orderBy(*order)
    same_as_previous = None
    for c in ATTRIBUTES:
        cond = F.col(c).eqNullSafe(F.lag(c).over(w))
        same_as_previous = cond if same_as_previous is None else same_as_previous & cond
    first_version = F.row_number().over(w) == 1
    starts = (cleaned.withColumn("_new_period", first_version | ~same_as_previous)
              .where(F.col("_new_period")))
    wp = Window.partitionBy("customer_id").orderBy(*order)
    return starts.select(
        "customer_id",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(wp).alias("valid_to"),
        *ATTRIBUTES,
        F.lead("ingested_at").over(wp).isNull().alias("is_current"),
    )


CUSTOMER_SCD2_SQL = """
with c as (select distinct customer_id, customer_unique_id, customer_zip_code_prefix,
                  lower(trim(customer_city, ' ')) as customer_city, upper(trim(customer_state, ' ')) as customer_state,
                  _ingested_at as ingested_at, _batch_id as batch_id
           from raw_customers),
     o as (select *, row_number() over w as rn,
                  lag(customer_unique_id) over w as p_uid, lag(customer_zip_code_prefix) over w as p_zip,
                  lag(customer_city) over w as p_city, lag(customer_state) over w as p_state
           from c
           window w as (partition by customer_id order by ingested_at asc nulls first,
                        customer_unique_id desc nulls first, customer_zip_code_prefix desc nulls first,
                        customer_city desc nulls first, customer_state desc nulls first, batch_id desc nulls first)),
     s as (select * from o where rn = 1 or customer_unique_id is distinct from p_uid
                     or customer_zip_code_prefix is distinct from p_zip or customer_city is distinct from p_city
                     or customer_state is distinct from p_state)
select customer_id, ingested_at as valid_from, lead(ingested_at) over w2 as valid_to, customer_unique_id,
       customer_zip_code_prefix, customer_city, customer_state, lead(ingested_at) over w2 is null as is_current
from s
window w2 as (partition by customer_id order by ingested_at asc nulls first,
              customer_unique_id desc nulls first, customer_zip_code_prefix desc nulls first,
              customer_city desc nulls first, customer_state desc nulls first, batch_id desc nulls first)
"""
