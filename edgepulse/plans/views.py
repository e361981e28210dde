"""Expose the named queries to Spark SQL as temporary views.

``register_views(spark, tables_dir)`` creates one lazy view per query, so SQL
users can write ``SELECT ... FROM region_daily_metrics WHERE dt = '...'`` and
Catalyst still pushes the filter into the underlying scans. Nothing is
computed until a query reads a view.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from edgepulse.plans import queries

# Queries that only read tables (no writes), so they are safe to expose as views.
VIEW_QUERIES = (
    "scan_typed_logs",
    "normalize_logs",
    "scan_json_logs",
    "drop_corrupt_logs",
    "keep_partial_logs",
    "corrupt_tally",
    "scan_partitioned_logs",
    "late_row_report",
    "classify_requests",
    "cache_status_profile",
    "cache_efficiency_by_uri_class",
    "health_check_traffic",
    "region_method_mix",
    "region_status_breakdown",
    "dedup_requests",
    "duplicate_request_ids",
    "region_daily_traffic",
    "region_daily_cache",
    "region_daily_errors",
    "region_daily_latency_exact",
    "region_daily_latency_approx",
    "region_daily_metrics",
    "region_daily_metrics_dedup",
    "region_day_latency_histogram",
    "region_weekly_metrics",
    "region_hourly_peaks",
    "region_latency_slo",
    "worst_region_per_day",
    "dimension_dedup",
    "catalog_dedup",
    "enrich_region_metadata",
    "enrich_large_dimension",
    "error_rate_ranking",
    "region_error_trend",
    "qoe_dashboard_rollup",
    "client_sessions",
    "uncached_content_ranking",
    "region_bandwidth_p95",
    "published_table_audit",
    "global_health_exact",
    "global_health_approx",
    "output_reconciliation",
    "run_history_scan",
    "latest_run_per_output",
    "run_health_checks",
)


def register_views(spark: SparkSession, tables_dir: str, names: Iterable[str] = VIEW_QUERIES) -> list[str]:
    """Create or replace one temporary view per query; returns the view names."""
    created = []
    for name in names:
        if name not in VIEW_QUERIES:
            raise ValueError(f"{name} is not a read-only query")
        getattr(queries, name)(spark, tables_dir).createOrReplaceTempView(name)
        created.append(name)
    return created
