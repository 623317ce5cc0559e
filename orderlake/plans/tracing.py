"""Where reported revenue comes from: restatements, the fate of every raw row, repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import cents_to_dollars, month_start
from orderlake.operators.dedupe import latest_per_key
from orderlake.plans import staging
from orderlake.plans.marts import REVENUE_STATUSES
from orderlake.session import checkpointed


def revenue_restatements(raw_orders: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Revenue of each purchase month as it was known at the end of every later month.

    The newest version of a line in a month is the one reported from that
    month on, until a later month brings another.  So each version adds its
    amount once and its successor takes it back, and running sums of these
    changes give all snapshots in one pass over the raw rows.
    """
    versions = staging.clean_orders(raw_orders).withColumn("month", month_start("ingested_at"))
    reported = latest_per_key(versions, (*staging.ORDER_KEY, "month"), "ingested_at", staging.ORDER_TIEBREAK)
    later = F.lead("month").over(Window.partitionBy(*staging.ORDER_KEY).orderBy("month"))
    is_revenue = F.col("order_status").isin(list(statuses)) & F.col("order_purchase_timestamp").isNotNull()
    cents = F.coalesce("price_cents", F.lit(0)).cast("long")
    change = lambda month, sign: F.struct(month.alias("snapshot_month"), F.lit(sign).cast("long").alias("lines"), (sign * cents).alias("cents"))
    changes = (reported.withColumn("later", later).where(is_revenue)
               .select(month_start("order_purchase_timestamp").alias("order_month"),
                       F.explode(F.array(change(F.col("month"), 1), change(F.col("later"), -1))).alias("c"))
               .select("order_month", "c.*").where("snapshot_month is not null")
               .groupBy("snapshot_month", "order_month").agg(F.sum("lines").alias("lines"), F.sum("cents").alias("cents")))
    changes = checkpointed(changes)  # at most one row for each pair of months
    last = raw_orders.agg(month_start(F.max("_ingested_at"))).scalar()
    months = (changes.groupBy("order_month").agg(F.min("snapshot_month").alias("first")).withColumn("last", last)
              .select("order_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("snapshot_month")))
    so_far = Window.partitionBy("order_month").orderBy("snapshot_month")
    known = (months.join(changes, ["snapshot_month", "order_month"], "left").fillna(0)
             .withColumns({"revenue_lines": F.sum("lines").over(so_far), "total": F.sum("cents").over(so_far)})
             .where("revenue_lines > 0 or revenue_lines - lines > 0"))
    return known.select("snapshot_month", "order_month", "revenue_lines", cents_to_dollars("total").alias("gross_revenue_dollars"),
                        cents_to_dollars("cents").alias("change_dollars"))


def revenue_trace(raw_orders: DataFrame, stg_orders: DataFrame, statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """What became of every raw row: counted as revenue, another status, or superseded.

    Superseded rows are what remains of all rows once the staged ones are taken
    off, so that identical rows stay countable without telling them apart.
    """
    measures = [F.count("*").alias("raw_rows"), F.count("price_cents").alias("priced"),
                F.coalesce(F.sum("price_cents"), F.lit(0)).alias("cents")]
    key = [month_start("order_purchase_timestamp").alias("order_month"), "order_status"]
    landed = staging.clean_orders(raw_orders).groupBy(*key).agg(*measures).select("*", F.lit(False).alias("staged"))
    kept = stg_orders.groupBy(*key).agg(*measures).select("*", F.lit(True).alias("staged"))
    own = F.when(F.col("order_status").isin(list(statuses)), "counted").otherwise("other_status")
    part = lambda outcome, sign: F.struct(outcome.alias("outcome"), F.lit(sign).alias("sign"))
    superseded = F.lit("superseded")
    parts = F.when(F.col("staged"), F.array(part(own, 1), part(superseded, -1))).otherwise(F.array(part(superseded, 1)))
    total = lambda c: F.sum(F.col(c) * F.col("part.sign"))
    return (landed.union(kept).withColumn("part", F.explode(parts))
            .groupBy("order_month", "part.outcome", "order_status")
            .agg(total("raw_rows").alias("raw_rows"), total("priced").alias("priced"), total("cents").alias("cents"))
            .where("raw_rows > 0")
            .select("order_month", "outcome", "order_status", "raw_rows", F.when(F.col("priced") > 0, F.col("cents")).alias("price_cents")))


def _deliveries(cleaned: DataFrame, table: str) -> DataFrame:
    """Rows, different records, and records known from earlier batches, for each batch of one table."""
    record: list[Column] = [F.col(c) for c in cleaned.columns if c not in ("ingested_at", "batch_id")]
    in_batch = cleaned.groupBy(*record, "batch_id").agg(F.count("*").alias("rows"), F.min("ingested_at").alias("at"))
    # An earlier first delivery than the batch's own can only come from another batch.
    first = in_batch.withColumn("first", F.min("at").over(Window.partitionBy(*record)))
    return first.groupBy(F.lit(table).alias("table_name"), F.col("batch_id").alias("_batch_id")).agg(
        F.sum("rows").alias("rows_delivered"), F.count("*").alias("distinct_records"),
        F.count_if(F.col("first") < F.col("at")).alias("redelivered_records"))


def redelivered_records(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """For each batch, how many of its records an earlier batch had delivered already.

    Two rows are the same record if all cleaned columns agree, lineage aside.
    """
    return reduce(DataFrame.union, [
        _deliveries(staging.clean_orders(raw_orders), "raw_orders"),
        _deliveries(staging.clean_customers(raw_customers), "raw_customers"),
        _deliveries(staging.clean_products(raw_products), "raw_products")])
