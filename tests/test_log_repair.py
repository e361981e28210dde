"""Quarantine of corrupt lines and the audit of the published table."""

import json
import os

import pytest
from edgepulse.operators.audit import published_table_audit
from edgepulse.operators.normalize import normalize_logs
from edgepulse.schemas import ENRICHED_SCHEMA, LOG_FIELDS, TYPED_LOG_SCHEMA, conform

# Made-up damaged lines for the test, with what is wrong with each.
LINES = [
    ('{"edge_region": "eu-1", "status": 200}', None, None),
    ('{"edge_region": "eu-1", "status": "200", "bytes": 1.5, "uri": null}', "field_type", ["status", "bytes"]),
    ('{"uri": {"a": "}"}, "method": 7, "time_taken_ms": 3000000000, "other": []}', "field_type", ["method", "uri", "time_taken_ms"]),
    ('{"edge_region": "eu-1"', "not_an_object", None),
    ('[{"edge_region": "eu-1"}]', "not_an_object", None),
    ("null", "not_an_object", None),
    (" \t", "blank", None),
]


def _at_fault(line):
    """Declared keys of a JSON object that hold values of the wrong type, or None."""
    try:
        value = json.loads(line)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    limits = {"integer": 2**31, "long": 2**63}
    fits = lambda v, kind: isinstance(v, str) if kind == "string" else type(v) is int and -limits[kind] <= v < limits[kind]
    names = {"IntegerType": "integer", "LongType": "long", "StringType": "string"}
    return [n for n, t in LOG_FIELDS if value.get(n) is not None and not fits(value[n], names[type(t).__name__])]


def test_audit_findings(spark):
    request = lambda region, day, size=10: ("2025-11-09T00:00:00Z" if day else None, None, None, None, 200, size, None, "HIT", region, None, day)
    logs = [request("same", "d1"), request("late", "d1"), request("late", "d1"), request("new", "d1"), request("", "d1"), request("same", None), request("part", "d1"), request("part", "d1")]
    published = [
        ("same", "d1", 1, 10, 1, 0), ("late", "d1", 1, 10, 1, 0), ("gone", "d1", 4, 40, 0, 0), (None, "d1", 1, 10, 1, 0),
        ("same", None, 1, 10, 1, 1), ("part", "d1", 1, 10, 1, 0), ("part", "d1", 1, 10, 1, 0),
    ]
    table = spark.createDataFrame(published, "edge_region string, dt string, request_count long, bytes_served long, cache_hit_count long, error_count long")
    norm = normalize_logs(spark.createDataFrame(logs, TYPED_LOG_SCHEMA))
    got = {(r.edge_region, r.dt): tuple(r)[2:] for r in published_table_audit(norm, conform(table, ENRICHED_SCHEMA)).collect()}
    assert got == {
        ("late", "d1"): ("outdated", 2, 1, 20, 10),
        ("new", "d1"): ("missing", 1, None, 10, None),
        ("gone", "d1"): ("no_logs", None, 4, None, 40),
        ("same", None): ("outdated", 1, 1, 10, 10),
    }
    nothing = published_table_audit(norm.limit(0), conform(table, ENRICHED_SCHEMA).limit(0))
    assert nothing.count() == 0
