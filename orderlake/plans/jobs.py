"""Whole jobs: rebuild every mart, and the scheduled daily run (extract, load, transform)."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import extract, quality
from orderlake.plans.model import RetailModel
from orderlake.sources import landing

log = logging.getLogger(__name__)

STAGING_TABLES = ("stg_orders", "stg_customers", "stg_products")



class DataTestFailed(RuntimeError):
    """A blocking data test returned rows."""


def build_marts(spark: SparkSession, model: RetailModel, target_root: str) -> DataFrame:
    """Rebuild staging, then the five marts, then run the revenue test.

    Staging tables are written once and every mart is built from the
    written copies, so the de-duplication runs once per build rather than
    once per mart.  Marts are overwritten (rebuilding twice gives the same
    tables).  Returns (mart, rows); raises DataTestFailed when a day has
    negative revenue.
    """
    for name in STAGING_TABLES:
        getattr(model, name).write.mode("overwrite").option("compression", "zstd").parquet(f"{target_root}/{name}")
    staged = model.with_staging(*[spark.read.parquet(f"{target_root}/{name}") for name in STAGING_TABLES])
    counts = []
    for table, df in staged.marts().items():
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{target_root}/{table}")
        counts.append(spark.read.parquet(f"{target_root}/{table}").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("mart"), "rows"))
    failing = quality.check_non_negative(spark.read.parquet(f"{target_root}/mart_revenue_daily"))
    if not failing.isEmpty():
        raise DataTestFailed("mart_revenue_daily has days with negative gross revenue")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionAll(c)
    return out


def _stage_log(spark: SparkSession, run_root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{run_root}/_stages")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _done(spark: SparkSession, run_root: str) -> dict[str, tuple[str, int]]:
    stages = _stage_log(spark, run_root)
    if stages is None:
        return {}
    latest = stages.groupBy("stage").agg(F.max_by(F.struct("status", "rows"), "finished_at").alias("last"))
    return {r["stage"]: (r["last"]["status"], r["last"]["rows"]) for r in latest.collect()}


def _record(spark: SparkSession, run_root: str, stage: str, status: str, rows: int) -> None:
    spark.createDataFrame([(stage, status, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                          "stage string, status string, rows long, finished_at timestamp_ntz") \
        .write.mode("append").parquet(f"{run_root}/_stages")


def _with_loaded(spark: SparkSession, model: RetailModel, root: str) -> RetailModel:
    """The model over its raw tables and the rows that this run has loaded; repeats collapse in staging."""
    def both(known: DataFrame, entity: str) -> DataFrame:
        loaded = spark.read.parquet(f"{root}/raw_{entity}")
        return known.unionByName(loaded.select(*(F.col(f.name).cast(f.dataType) for f in known.schema)))

    return RetailModel(both(model.raw_orders, "orders"), both(model.raw_customers, "customers"),
                       both(model.raw_products, "products"),
                       model.as_of, model.inactive_days, model.revenue_statuses)


def daily_refresh(spark: SparkSession, api_pages: DataFrame, landing_lines: DataFrame, model: RetailModel,
                  run_root: str, run_date: dt.date, ingested_at: dt.datetime | None = None) -> DataFrame:
    """One scheduled run: extract, load, transform, with a rolled-up status.

    Each stage records its outcome in <run_root>/_stages when it finishes;
    rerunning with the same run_root skips stages already recorded as
    successful, so a stopped run resumes where it stopped.  The transform
    reads the known raw tables together with what the load stage wrote.  A failing
    stage does not stop the later ones; the run is 'success' only if every
    stage succeeded, else 'partial_failure'.
    """
    done = _done(spark, run_root)

    def run(stage: str, fn) -> None:
        if done.get(stage, ("", 0))[0] == "success":
            return
        try:
            rows = fn()
            _record(spark, run_root, stage, "success", int(rows))
        except Exception as exc:  # a failed stage is reported, later stages still run
            log.error("stage %s failed: %s", stage, exc)
            _record(spark, run_root, stage, "failed", 0)

    def do_extract() -> int:
        result = extract.extract_entities(api_pages, f"{run_root}/landing", f"{run_root}/quarantine",
                                          run_date=run_date, ingested_at=ingested_at)
        if "failed" in result.status.values():
            raise RuntimeError(f"extract failed for {result.status}")
        return result.summary.agg(F.sum("records_valid")).first()[0] or 0

    def do_load() -> int:
        counts = landing.load_raw_typed(landing_lines, f"{run_root}/raw", replace=True)
        return counts.agg(F.sum("loaded")).first()[0] or 0

    def do_transform() -> int:
        return build_marts(spark, _with_loaded(spark, model, f"{run_root}/raw"), f"{run_root}/marts").agg(F.sum("rows")).first()[0] or 0

    run("extract", do_extract)
    run("load", do_load)
    run("transform", do_transform)
    stages = _done(spark, run_root)
    status = "success" if all(stages.get(s, ("",))[0] == "success" for s in ("extract", "load", "transform")) \
        else "partial_failure"
    rows = [(s, stages.get(s, ("missing", 0))[0], stages.get(s, ("missing", 0))[1])
            for s in ("extract", "load", "transform")] + [("run", status, None)]
    return spark.createDataFrame(rows, "stage string, status string, rows long")


def extract_to_marts(spark: SparkSession, api_pages: DataFrame, landed: DataFrame, run_root: str, run_at: dt.datetime,
                     **parameters) -> DataFrame:
    """Land new API records, load all landed lines, build the marts from them; returns the stored daily revenue.

    Each stage reads only what the one before has stored under `run_root`, and
    records its outcome there, as does the run.  `landed` holds the lines of
    files that landed earlier.  Of the new records only orders have the fields
    of a raw table.  A failing stage ends the run with its error; running again
    with the same `run_root` goes on with that stage and replaces what it left.
    `parameters` are those of RetailModel.
    """
    done = _done(spark, run_root)

    def land() -> int:
        entities = [r.entity for r in api_pages.select("entity").distinct().collect()]
        result = extract.extract_entities(api_pages, f"{run_root}/landing", f"{run_root}/quarantine/{uuid.uuid4().hex}",
                                          batch_ids={e: f"{e}-{run_at:%Y%m%dT%H%M%S}" for e in entities}, ingested_at=run_at)
        if "failed" in result.status.values():
            raise RuntimeError(f"landing failed: {result.status}")
        return result.summary.agg(F.sum("records_valid")).first()[0] or 0

    def load() -> int:
        lines = landed.select("entity", "ingestion_date", "file_path", "line_no", "line")
        if not api_pages.where("entity = 'orders'").isEmpty():
            lines = lines.unionByName(landing.read_landing_lines(spark, f"{run_root}/landing", "orders"))
        return landing.load_raw_typed(lines, f"{run_root}/raw", replace=True).agg(F.sum("loaded")).first()[0] or 0

    def transform() -> int:
        raw = [spark.read.parquet(f"{run_root}/raw/raw_{e}") for e in ("orders", "customers", "products")]
        return build_marts(spark, RetailModel(*raw, **parameters), f"{run_root}/marts").agg(F.sum("rows")).first()[0] or 0

    for stage, work in (("extract", land), ("load", load), ("transform", transform)):
        if done.get(stage, ("",))[0] == "success":
            continue
        try:
            _record(spark, run_root, stage, "success", int(work()))
        except Exception:
            _record(spark, run_root, stage, "failed", 0)
            _record(spark, run_root, "run", "failed", 0)
            raise
    daily = spark.read.parquet(f"{run_root}/marts/mart_revenue_daily")
    if done.get("run", ("",))[0] != "success":
        _record(spark, run_root, "run", "success", daily.count())
    return daily
