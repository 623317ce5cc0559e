"""Runnable jobs: each function takes (spark, folder of raw Parquet tables).

These bind the table files of one folder to the library's DataFrame
operators with the default business parameters (as-of date 2025-01-01,
90 inactive days, revenue statuses completed and shipped).  They return
DataFrames and never collect; the caller decides whether to show, write
or count.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import month_start, ntz_literal
from orderlake.operators import checks, difference, lookup, orphans
from orderlake.plans import (
    baskets,
    carts,
    churn,
    customers,
    demand,
    extract,
    history,
    incremental,
    jobs,
    marts,
    metrics,
    models,
    nested,
    quality,
    reports,
    tracing,
)
from orderlake.plans.model import DEFAULT_AS_OF, RetailModel
from orderlake.session import checkpointed, scratch_dir
from orderlake.sources import api, gaps, landing
from orderlake.sources.tables import Tables

log = logging.getLogger(__name__)

# Fixed lineage values for jobs run from the command line, so reruns are comparable.
BATCH_SOURCE = "api"
BATCH_ID = "batch-0001"
BATCH_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)
RUN_TIME = dt.datetime(2025, 1, 2, 0, 0, 0)


def model(spark: SparkSession, folder: str, **params) -> RetailModel:
    """A RetailModel over the raw tables in `folder`."""
    t = Tables(spark, folder)
    return RetailModel(t.raw_orders, t.raw_customers, t.raw_products, **params)


def _lines_by_month(m: RetailModel) -> DataFrame:
    """Order lines with their purchase month, without the product join that the mart needs."""
    return m.lines.withColumn("order_month", month_start("order_purchase_timestamp"))


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).stg_orders


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).stg_customers


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).stg_products


def order_lines_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).order_lines_enriched


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).customer_orders


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).customer_activity


def mart_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).mart_order_lines


def mart_orders(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).mart_orders


def mart_customers(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).mart_customers


def mart_products(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).mart_products


def mart_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the daily revenue table, test it and return it."""
    path = scratch_dir(spark, "mart_revenue_daily")
    daily = model(spark, folder).mart_revenue_daily
    daily.write.mode("overwrite").parquet(path)
    mart = spark.read.schema(daily.schema).parquet(path)
    if not quality.check_non_negative(mart).isEmpty():
        log.warning("mart_revenue_daily has days with negative gross revenue")
    return mart


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.order_totals(model(spark, folder).stg_orders)


def churn_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).churn_monthly


def churn_monthly_history(spark: SparkSession, folder: str) -> DataFrame:
    return model(spark, folder).churn_monthly_history


def churn_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return churn.churn_snapshots(m.lines, m.as_of, m.inactive_days)


def churn_for_month(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_for_month(model(spark, folder).churn_monthly_history, None)


def metric_churn(spark: SparkSession, folder: str) -> DataFrame:
    return churn.metric_churn(model(spark, folder).churn_monthly_history, "month")


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return churn.cohort_retention(model(spark, folder).lines)



def gross_revenue_range(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.gross_revenue_range(model(spark, folder).mart_revenue_daily)


def metric_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.metric_revenue(model(spark, folder).order_lines_enriched, grain="day", by_category=True)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_performance(model(spark, folder).mart_order_lines)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.inactive_customers(model(spark, folder).customer_activity, 90)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.seller_scorecard(model(spark, folder).lines)


def seller_delivery_sla(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.seller_delivery_sla(_lines_by_month(model(spark, folder)))


def revenue_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return metrics.revenue_by_state_month(m.stg_orders, m.stg_customers)


def delivery_performance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delivery_performance_monthly(_lines_by_month(model(spark, folder)))


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_anomalies(model(spark, folder).mart_revenue_daily)


def late_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.late_arrival_monitor(Tables(spark, folder).raw_orders, 2)


def entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.entity_counts(t.raw_orders, t.raw_customers, t.raw_products)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder).materialized()
    tables = {"raw_orders": m.raw_orders, "raw_customers": m.raw_customers, "raw_products": m.raw_products}
    tables.update(m.marts())
    return reports.table_row_counts(tables)


def revenue_first_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_first_days(model(spark, folder).mart_revenue_daily, 5)


def revenue_latest_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_latest_days(model(spark, folder).mart_revenue_daily, 10)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(model(spark, folder).mart_customers, 5)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_categories(metrics.category_performance(model(spark, folder).mart_order_lines), 3)


def churn_recent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_recent(model(spark, folder).churn_monthly_history, 3)


def analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.analytics_report(model(spark, folder).materialized())


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.batch_audit(t.raw_orders, t.raw_customers, t.raw_products)


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative(model(spark, folder).mart_revenue_daily)


def check_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_bounds(model(spark, folder).churn_monthly_history)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_keys(Tables(spark, folder).raw_orders, ["order_id", "order_item_id"])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(model(spark, folder).stg_orders)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder).materialized()
    return quality.check_relationships(m.stg_orders, m.stg_customers, m.stg_products)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(model(spark, folder).stg_orders)


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all data tests and store their failing rows; negative daily revenue stops the run."""
    return quality.run_quality_suite(model(spark, folder).materialized(), scratch_dir(spark, "failing_rows"))


def reconcile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder).materialized()
    return quality.reconcile_revenue(m.stg_orders, m.mart_revenue_daily)


def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    m = RetailModel(lookup.requested_versions(t.raw_orders, t.lookup_requests, "orders", "order_id"),
                    lookup.requested_versions(t.raw_customers, t.lookup_requests, "customers", "customer_id"),
                    lookup.requested_versions(t.raw_products, t.lookup_requests, "products", "product_id"))
    return lookup.lookup_by_key(t.lookup_requests, m.stg_orders, m.stg_customers, m.stg_products)


def page_slice(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.page_slice(model(spark, folder).stg_customers, page=1, limit=100)


def resolve_orphans(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return orphans.resolve_orphans(m.stg_orders, m.stg_customers, "flag")


def unnest_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return nested.unnest_line_items(Tables(spark, folder).nested_orders, model(spark, folder).stg_products)


def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_scd2_history(Tables(spark, folder).raw_customers)


# ---- ingestion -------------------------------------------------------------

def page_unnest(spark: SparkSession, folder: str) -> DataFrame:
    return api.page_unnest(Tables(spark, folder).api_pages)


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every record; rejected ones go to a quarantine folder, and their number per entity to the log."""
    validated = checkpointed(api.validate_records(api.page_unnest(Tables(spark, folder).api_pages)))
    rejected = validated.where(~F.col("is_valid"))
    rejected.write.parquet(scratch_dir(spark, "quarantine"))
    for row in rejected.groupBy("entity").count().collect():
        log.warning("%s rejected records of %s", row["count"], row["entity"])
    return validated.select("page_id", "record_index", "entity", "is_valid")


def _stamped(spark: SparkSession, folder: str) -> DataFrame:
    validated = api.validate_records(api.page_unnest(Tables(spark, folder).api_pages))
    return api.stamp_lineage(validated.where("is_valid"), BATCH_SOURCE, BATCH_ID, BATCH_TIME)


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return _stamped(spark, folder).select("page_id", "record_index", "_source", "_batch_id", "_ingested_at")


def land_json(spark: SparkSession, folder: str, entity: str = "products") -> DataFrame:
    stamped = checkpointed(_stamped(spark, folder).where(F.col("entity") == entity))
    root = scratch_dir(spark, "landing")
    day = BATCH_TIME.date()
    landed_folder, written = landing.land_json(stamped, root, entity, day, BATCH_ID)
    back = landing.read_back_landed(spark, stamped, landed_folder, written)
    return back.select("page_id", "record_index", F.lit(day).alias("ingestion_date"), "line")


def land_parquet(spark: SparkSession, folder: str) -> DataFrame:
    back = landing.land_parquet(Tables(spark, folder).raw_orders, scratch_dir(spark, "parquet"))
    return back.select("order_id", "order_item_id", "order_status", "price_cents", "_batch_id", "_ingested_at")


def extract_entities(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_dir(spark, "extract")
    result = extract.extract_entities(Tables(spark, folder).api_pages, f"{root}/landing", f"{root}/quarantine",
                                      run_date=BATCH_TIME.date(), ingested_at=BATCH_TIME)
    summary = checkpointed(result.summary)
    extract.summary_with_total(summary).write.parquet(f"{root}/run_summary")
    return summary


def extract_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of records that no recorded page delivered; stores the page requests that would fill them."""
    missing = checkpointed(gaps.extract_gaps(Tables(spark, folder).api_pages))
    gaps.page_requests(missing).write.parquet(scratch_dir(spark, "page_requests"))
    return missing


def scan_json(spark: SparkSession, folder: str, entity: str = "orders") -> DataFrame:
    return landing.scan_json(Tables(spark, folder).landing_records, entity)


def load_raw_typed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.load_raw_typed(Tables(spark, folder).landing_records, scratch_dir(spark, "typed"))


def load_errors(spark: SparkSession, folder: str) -> DataFrame:
    typed = checkpointed(landing.typed_load(Tables(spark, folder).landing_records))
    return landing.load_errors(typed)


def partition_inventory(spark: SparkSession, folder: str, entity: str = "orders") -> DataFrame:
    lines = Tables(spark, folder).landing_records
    latest = lines.where(F.col("entity") == entity).agg(F.max("ingestion_date")).scalar()
    return landing.partition_inventory(lines, entity, latest)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    lines = Tables(spark, folder).landing_records
    landing.missing_partition_dates(lines).write.parquet(scratch_dir(spark, "missing-partitions"))
    return landing.source_freshness(lines, DEFAULT_AS_OF, 1)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return landing.schema_drift(Tables(spark, folder).landing_records)


def publish_mart(spark: SparkSession, folder: str) -> DataFrame:
    published = incremental.publish_order_lines(model(spark, folder).mart_order_lines, scratch_dir(spark, "publish"))
    return published.select("order_id", "order_item_id", "customer_id", "order_status", "price_cents", "order_date",
                            "order_month")


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.build_marts(spark, model(spark, folder), scratch_dir(spark, "marts"))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return jobs.daily_refresh(spark, t.api_pages, t.landing_records, model(spark, folder),
                              scratch_dir(spark, "daily-run"), BATCH_TIME.date(), BATCH_TIME)


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_daily_unique_customers(model(spark, folder).lines)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_price_quantiles(model(spark, folder).mart_order_lines)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_top_products(model(spark, folder).mart_order_lines, 20)


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return models.customer_segments_kmeans(m.lines, m.as_of).scores


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder).materialized()
    return models.churn_propensity_model(m.lines, m.stg_customers, m.as_of).scores


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted spend of every customer in the next 12 months; logs the error on held-out customers."""
    m = model(spark, folder).materialized()
    forecast = models.customer_lifetime_value(m.lines, m.stg_customers, m.as_of)
    log.info("mean absolute error on held-out customers: %s dollars", forecast.holdout_error)
    return forecast.scores


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder).materialized()
    return models.late_delivery_model(m.order_lines_enriched, m.stg_customers).scores


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_monthly_revenue(model(spark, folder).order_lines_enriched)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.repeat_purchase_rate(model(spark, folder).lines, 90)


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_affinity(model(spark, folder).stg_orders)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every customer; reports how often those of 90 days earlier were bought since."""
    m = model(spark, folder).materialized()
    tables = (m.stg_orders, m.stg_customers, m.stg_products)
    found = baskets.held_out_hits(*tables, m.as_of).first()
    log.warning("%s of %s held-out recommendations were bought (share %s, at random %s)", found["hits"],
                found["recommended"], found["hit_share"], found["random_share"])
    return baskets.product_recommendations(*tables, m.as_of)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.revenue_restatements(Tables(spark, folder).raw_orders)


def revenue_trace(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return tracing.revenue_trace(m.raw_orders, m.stg_orders)


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tracing.redelivered_records(t.raw_orders, t.raw_customers, t.raw_products)


def cart_demand(spark: SparkSession, folder: str) -> DataFrame:
    return carts.cart_demand(checkpointed(api.validate_records(api.page_unnest(Tables(spark, folder).api_pages))))


def extract_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return jobs.extract_to_marts(spark, t.api_pages, t.landing_records, scratch_dir(spark, "extract-to-marts"), RUN_TIME)


def customer_persons(spark: SparkSession, folder: str) -> DataFrame:
    m = model(spark, folder)
    return customers.customer_persons(m.raw_customers, m.stg_orders)


def city_names(spark: SparkSession, folder: str) -> DataFrame:
    return customers.city_names(model(spark, folder).stg_customers)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected lines of every product in each of the next eight weeks; logs the error on held-out weeks."""
    m = model(spark, folder)
    result = demand.demand_forecast(m.stg_orders, m.stg_products, m.as_of)
    log.warning("mean squared error on held-out weeks: %s; of repeating the last week: %s",
                result.holdout_error, result.repeated_error)
    return result.forecast


def mart_diff(spark: SparkSession, folder: str, loaded_before: dt.datetime = dt.datetime(2024, 12, 1)) -> DataFrame:
    """How the customer mart changed since it was built from the rows loaded before a given time."""
    t = Tables(spark, folder)
    raw = (t.raw_orders, t.raw_customers, t.raw_products)
    earlier = [df.where(F.col("_ingested_at") < ntz_literal(loaded_before)) for df in raw]
    return difference.table_difference(RetailModel(*earlier).mart_customers, RetailModel(*raw).mart_customers, ["customer_id"])
