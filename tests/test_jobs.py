"""Whole jobs against brute-force or component results."""

import json
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake import session
from orderlake.operators import checks
from orderlake.plans import jobs, model, quality
from orderlake.plans.model import RetailModel
from orderlake.sources.tables import Tables
from tests.rows import frames, order


def brute_records(pages):
    """Page and record rules written out in plain Python."""
    out = {}
    for p in pages:
        stats = out.setdefault(p.entity, [0, 0, []])
        try:
            body = json.loads(p.body) if p.body is not None else None
            readable = p.http_status == 200 and p.body is not None
        except ValueError:
            readable = False
        if not readable:
            stats[1] += 1
            continue
        stats[0] += 1
        if not isinstance(body, dict):
            continue
        value = body[p.entity] if p.entity in body else body.get("data")
        if isinstance(value, list):
            stats[2] += [(p.entity, r) for r in value]
    return out


def is_integer(v):
    if isinstance(v, bool) or v is None:
        return False
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return v == int(v)
    return isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v) is not None


def test_build_marts_counts_and_rebuild(spark, sf001):
    t = Tables(spark, sf001)
    m = RetailModel(t.raw_orders, t.raw_customers, t.raw_products)
    root = tempfile.mkdtemp(prefix="marts-")
    first = {r.mart: r.rows for r in jobs.build_marts(spark, m, root).collect()}
    assert first["mart_order_lines"] == m.stg_orders.count()
    assert first["mart_revenue_daily"] == m.mart_revenue_daily.count()
    assert first["mart_customer_churn_monthly"] == m.churn_monthly.count()
    again = {r.mart: r.rows for r in jobs.build_marts(spark, m, root).collect()}
    assert again == first


def test_build_marts_fails_on_negative_revenue(spark):
    m = RetailModel(*frames(spark, [order(price=-500)]))
    with pytest.raises(jobs.DataTestFailed):
        jobs.build_marts(spark, m, tempfile.mkdtemp(prefix="neg-"))


def test_daily_refresh_resumes_without_redoing_stages(spark, sf001):
    import datetime as dt
    t = Tables(spark, sf001)
    m = RetailModel(t.raw_orders, t.raw_customers, t.raw_products)
    run_root = tempfile.mkdtemp(prefix="run-")
    day = dt.date(2025, 1, 1)
    first = {r.stage: (r.status, r.rows) for r in
             jobs.daily_refresh(spark, t.api_pages, t.landing_records, m, run_root, day).collect()}
    assert first["run"][0] == "success"
    again = {r.stage: (r.status, r.rows) for r in
             jobs.daily_refresh(spark, t.api_pages, t.landing_records, m, run_root, day).collect()}
    assert again == first
    assert spark.read.parquet(f"{run_root}/_stages").count() == 3


def test_quality_suite_matches_the_individual_checks(spark, odd):
    t = Tables(spark, odd)
    m = RetailModel(t.raw_orders, t.raw_customers, t.raw_products)
    got = {r.test_name: r.failing_rows for r in quality.quality_suite(m).collect()}
    assert got["accepted_status"] == (quality.check_accepted_values(m.stg_orders)
                                      .agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])
    rel = quality.check_relationships(m.stg_orders, m.stg_customers, m.stg_products)
    assert got["customer_relationship"] == rel.where("relationship = 'customer'").count()
    assert got["product_relationship"] == rel.where("relationship = 'product'").count()
    assert got["order_line_key_unique"] == checks.duplicate_keys(m.stg_orders, ["order_id", "order_item_id"]).count()
    assert got["customer_id_not_null"] == m.stg_orders.where("customer_id is null").count()


def test_staged_lines_are_ranked_in_tasks_of_bounded_size(spark, sf001, monkeypatch):
    used = []
    setting = "spark.sql.shuffle.partitions"
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    monkeypatch.setattr(model, "checkpointed", lambda df: used.append(int(spark.conf.get(setting))) or df)
    raw, before = Tables(spark, sf001).raw_orders, spark.conf.get(setting)
    tables = Tables(spark, sf001)
    RetailModel(raw, tables.raw_customers, tables.raw_products).materialized()
    assert used and used[0] >= raw.count() / 1000 > int(before)
    assert spark.conf.get(setting) == before
