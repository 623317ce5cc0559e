"""The extract job: recorded API pages -> validated, stamped NDJSON in the landing zone."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import checkpointed
from orderlake.sources import api, landing

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = ("entity", "pages_read", "pages_unreadable", "records_fetched", "records_valid",
                   "records_rejected")


@dataclass
class ExtractResult:
    """Per-entity counts, the batch id used and the landing status of each entity."""

    summary: DataFrame
    batch_ids: dict[str, str] = field(default_factory=dict)
    status: dict[str, str] = field(default_factory=dict)


def extract_summary(api_pages: DataFrame, validated: DataFrame) -> DataFrame:
    """Pages read / unreadable and records fetched / valid / rejected, per entity in api_pages."""
    pages = api_pages.groupBy("entity").agg(
        F.count_if(api.page_is_readable()).alias("pages_read"),
        F.count_if(~api.page_is_readable()).alias("pages_unreadable"))
    records = validated.groupBy("entity").agg(
        F.count(F.lit(1)).alias("records_fetched"),
        F.count_if(F.col("is_valid")).alias("records_valid"),
        F.count_if(~F.col("is_valid")).alias("records_rejected"))
    zero = F.lit(0).cast("long")
    return pages.join(records, "entity", "left").select(
        "entity", "pages_read", "pages_unreadable",
        F.coalesce("records_fetched", zero).alias("records_fetched"),
        F.coalesce("records_valid", zero).alias("records_valid"),
        F.coalesce("records_rejected", zero).alias("records_rejected"))


def extract_entities(api_pages: DataFrame, landing_root: str, quarantine_root: str,
                     run_date: dt.date | None = None, batch_ids: Mapping[str, str] | None = None,
                     ingested_at: dt.datetime | None = None) -> ExtractResult:
    """Unnest, validate, stamp and land every entity's records; report counts.

    Validation runs once and is checkpointed (to the session's checkpoint
    folder), so landing, quarantine and counting reuse it.  Valid records
    of each entity are landed as NDJSON under
    <landing_root>/<entity>/ingestion_date=<run_date>/<batch_id>.json with
    lineage fixed once per batch, so a retry with the same batch id replaces them; rejected records go to the quarantine with page id and
    reason.  A failure landing one entity is logged and does not stop the
    others.
    """
    if ingested_at is None:
        ingested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_date = run_date or ingested_at.date()
    validated = checkpointed(api.validate_records(api.page_unnest(api_pages)))
    (validated.where(~F.col("is_valid"))
     .select("entity", "page_id", "record_index", "record", "reject_reason",
             F.lit(run_date).alias("ingestion_date"))
     .write.mode("append").partitionBy("entity", "ingestion_date").parquet(quarantine_root))
    entities = [r["entity"] for r in validated.select("entity").distinct().collect()]
    result = ExtractResult(summary=extract_summary(api_pages, validated))
    for entity in sorted(entities):
        batch_id = (batch_ids or {}).get(entity) or str(uuid.uuid4())
        result.batch_ids[entity] = batch_id
        try:
            stamped = api.stamp_lineage(validated.where((F.col("entity") == entity) & F.col("is_valid")),
                                        f"{entity}_api", batch_id, ingested_at)
            landing.land_json(stamped, landing_root, entity, run_date, batch_id)
            result.status[entity] = "success"
        except Exception as exc:  # one entity's failure must not stop the others
            log.error("landing %s failed: %s", entity, exc)
            result.status[entity] = "failed"
    return result


def summary_with_total(summary: DataFrame) -> DataFrame:
    """The extract summary plus a TOTAL row, as a run stores it."""
    total = summary.agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS[1:]]).select(
        F.lit("TOTAL").alias("entity"), *SUMMARY_COLUMNS[1:])
    return summary.unionByName(total)
