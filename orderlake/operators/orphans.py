"""Late-arriving dimension rows: order lines whose customer is not known yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_CUSTOMER = "__unknown__"
POLICIES = ("flag", "unknown", "quarantine")


def flag_orphans(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Order lines with is_orphan: non-NULL customer_id matching no known customer."""
    known = (stg_customers.select(F.col("customer_id").alias("_known_id"))
             .where(F.col("_known_id").isNotNull())
             .withColumn("_known", F.lit(True)))
    joined = stg_orders.join(known, stg_orders["customer_id"] == known["_known_id"], "left")
    orphan = F.col("customer_id").isNotNull() & F.col("_known").isNull()
    return joined.withColumn("is_orphan", orphan).drop("_known_id", "_known")


def resolve_orphans(stg_orders: DataFrame, stg_customers: DataFrame, policy: str = "flag",
                    quarantine_path: str | None = None) -> DataFrame:
    """Apply an orphan policy: 'flag' keeps all lines, 'unknown' maps orphans to
    an unknown member, 'quarantine' keeps only known lines and writes the
    orphans to `quarantine_path`, which it needs, for a later replay."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    if policy == "quarantine" and not quarantine_path:
        raise ValueError("the quarantine policy needs a path that keeps the orphans")
    flagged = flag_orphans(stg_orders, stg_customers)
    out = flagged.select("order_id", "order_item_id", "customer_id", "is_orphan")
    if policy == "unknown":
        return out.withColumn("customer_id", F.when(F.col("is_orphan"), F.lit(UNKNOWN_CUSTOMER))
                              .otherwise(F.col("customer_id")))
    if policy == "quarantine":
        flagged.where(F.col("is_orphan")).drop("is_orphan").write.mode("append").parquet(quarantine_path)
        return out.where(~F.col("is_orphan"))
    return out


RESOLVE_ORPHANS_FLAG_SQL_TEMPLATE = """
select o.order_id, o.order_item_id, o.customer_id,
       o.customer_id is not null and not exists (select 1 from ({stg_customers}) c
                                                 where c.customer_id = o.customer_id) as is_orphan
from ({stg_orders}) o
"""
