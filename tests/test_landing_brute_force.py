"""Landing-line jobs against the same rules written in plain Python."""

import datetime as dt
import json
import re

import pytest

from orderlake.session import checkpointed
from orderlake.sources import landing
from orderlake.sources.tables import Tables

ISO = re.compile(landing.ISO_TIME_TEXT)
INT = re.compile(landing.INTEGER_TEXT)
LIMITS = {"smallint": 2**15, "int": 2**31, "bigint": 2**63}


def convert(value, target, width):
    """(ok, typed) for one JSON value under the typed-load rules."""
    if value is None:
        return True, None
    if isinstance(value, (dict, list, bool)):
        return False, None
    if target == "string":
        text = value if isinstance(value, str) else json.dumps(value)
        return True, text[:width]
    if target in LIMITS:
        if isinstance(value, str):
            if not INT.match(value.strip()):
                return False, None
            n = int(value.strip())
        elif isinstance(value, float):
            if value != int(value):
                return False, None
            n = int(value)
        else:
            n = value
        return (-LIMITS[target] <= n < LIMITS[target]), n
    if target == "timestamp":
        if not isinstance(value, str) or not ISO.match(value.strip()):
            return False, None
        text = re.sub(r"(Z|\+00:00)$", "", value.strip()).replace(" ", "T")
        return True, dt.datetime.fromisoformat(text)
    raise AssertionError(target)


def brute_type(line, entity):
    try:
        obj = json.loads(line)
    except ValueError:
        return None, "bad"
    if not isinstance(obj, dict):
        return None, "bad"
    for name, target, width in landing.TYPED_SCHEMAS[entity]:
        ok, _ = convert(obj.get(name), target, width)
        if not ok:
            return name, "field"
    return None, None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_typed_load_matches_plain_python(spark, request, which):
    lines = Tables(spark, request.getfixturevalue(which)).landing_records
    for entity in ("orders", "customers", "products"):
        typed = checkpointed(landing.type_landed_lines(lines, entity))
        got = {(r.file_path, r.line_no): (r.colname, r.err_reason is not None) for r in typed.collect()}
        want = {}
        for r in lines.where(f"entity = '{entity}'").collect():
            col, kind = brute_type(r.line, entity)
            want[(r.file_path, r.line_no)] = (col, kind is not None)
        assert got == want, entity


def json_type(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scan_and_drift_match_plain_python(spark, request, which):
    lines = Tables(spark, request.getfixturevalue(which)).landing_records
    rows = lines.collect()
    scan = {(r.file_path, r.line_no): (r.entity_id, r._corrupt_record)
            for r in landing.scan_json(lines, "orders").collect()}
    want = {}
    for r in rows:
        if r.entity != "orders" or r.line.strip() == "":
            continue
        try:
            obj = json.loads(r.line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            want[(r.file_path, r.line_no)] = (None, r.line)
            continue
        v = obj.get("order_id")
        want[(r.file_path, r.line_no)] = (None if v is None else (v if isinstance(v, str) else json.dumps(v)), None)
    assert scan == want

    fields = {}
    for r in rows:
        try:
            obj = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        day = fields.setdefault(r.entity, {}).setdefault(r.ingestion_date, {})
        for k, v in obj.items():
            day.setdefault(k, set())
            if v is not None:
                day[k].add(json_type(v))
    want_drift = set()
    for entity, days in fields.items():
        ordered = sorted(days)
        for prev, cur in zip(ordered, ordered[1:]):
            before, now = days[prev], days[cur]
            for f in set(before) | set(now):
                old = ",".join(sorted(before[f])) if f in before else None
                new = ",".join(sorted(now[f])) if f in now else None
                change = "added" if old is None else "removed" if new is None else "retyped" if old != new else None
                if change:
                    want_drift.add((entity, cur, prev, f, change, old, new))
    got_drift = {tuple(r) for r in landing.schema_drift(lines).collect()}
    assert got_drift == want_drift
