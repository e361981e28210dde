"""Named queries over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds one Parquet table per name: ``access_logs`` (typed
request logs), ``log_lines`` (raw JSON lines with their file, line number and
directory day), ``edge_regions`` (region dimension), ``region_catalog`` (large
region dimension), ``published_aggregates`` (the region-day table written by
earlier runs) and ``run_history`` (their run records). Every query reads whole
tables; the only row limits are those that are the query's point (one day's
report, a day range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepulse.operators import (
    audit,
    capacity,
    content,
    dashboard,
    enrich,
    health,
    normalize,
    parsing,
    reach,
    reports,
    rollup,
    runs,
    sessions,
)
from edgepulse.plans.daily import DailyJobConfig, run_daily_job
from edgepulse.plans.publish import publish_table
from edgepulse.schemas import ENRICHED_SCHEMA, TYPED_LOG_SCHEMA, column_names, conform
from edgepulse.session import scratch_path
from edgepulse.sources.rawlogs import read_typed_logs
from edgepulse.sources.tables import read_dimension, read_published, read_run_history

# Parameters of the fixed reports below.
REPORT_DAY = "2025-12-01"
SCAN_START_DAY = "2025-11-20"
SCAN_END_DAY = "2025-11-26"
CUSTOM_HIT_VALUES = ("HIT",)
CUSTOM_ERROR_THRESHOLD = 500


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _typed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_typed_logs(spark, table_path(tables_dir, "access_logs"), "parquet")


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.normalize_logs(_typed_logs(spark, tables_dir))


def _log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "log_lines")).select("file_name", "line_number", "line", "dt")


def _dimension(spark: SparkSession, tables_dir: str, name: str = "edge_regions") -> DataFrame:
    return read_dimension(spark, table_path(tables_dir, name), "parquet")


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.region_daily_metrics(_normalized(spark, tables_dir))


# --- scans and normalization -------------------------------------------------


def scan_typed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access logs read with the fixed schema, unchanged."""
    return _typed_logs(spark, tables_dir).select(*column_names(TYPED_LOG_SCHEMA))


def normalize_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed logs normalized: event time, day key, zero bytes, required region."""
    return _normalized(spark, tables_dir)


def scan_json_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank raw line parsed against the fixed schema, corrupt flagged."""
    return parsing.scan_json_lines(_log_lines(spark, tables_dir))


def drop_corrupt_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the valid raw lines, parsed."""
    return parsing.valid_log_lines(_log_lines(spark, tables_dir))


def keep_partial_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that are one JSON object, mistyped fields set to NULL."""
    return parsing.partial_log_lines(_log_lines(spark, tables_dir))


def corrupt_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, blank, corrupt and valid lines per directory day."""
    return parsing.corrupt_tally(_log_lines(spark, tables_dir))


def _normalized_lines(lines: DataFrame) -> DataFrame:
    valid = parsing.valid_log_lines(lines)
    return normalize.normalize_logs(valid, keep=("file_name", "line_number"))


def scan_partitioned_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw lines normalized; the directory day wins over the event day."""
    return _normalized_lines(_log_lines(spark, tables_dir))


def scan_day_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized raw lines of one range of directory days only.

    The range filter is on the stored directory day, so it reaches the scan;
    flat files (no directory day) are excluded whatever their event time.
    """
    lines = _log_lines(spark, tables_dir).where(F.col("dt").between(F.lit(SCAN_START_DAY), F.lit(SCAN_END_DAY)))
    return _normalized_lines(lines)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directory day: on-time, late, early and unreadable-time rows."""
    return reports.late_row_report(_typed_logs(spark, tables_dir))


# --- classification, duplicates, profiles ------------------------------------


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each normalized request marked hit / error under the default rules."""
    return normalize.classify_requests(_normalized(spark, tables_dir))


def classify_requests_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit list HIT only, errors at status 500 and above."""
    return normalize.classify_requests(_normalized(spark, tables_dir), CUSTOM_HIT_VALUES, CUSTOM_ERROR_THRESHOLD)


def cache_status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw cache-status value and whether it counts as a hit."""
    return reports.cache_status_profile(_normalized(spark, tables_dir))


def dedup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized rows with exact repeats removed."""
    return reports.dedup_requests(_normalized(spark, tables_dir))


def duplicate_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids that occur on more than one log row."""
    return reports.duplicate_request_ids(_typed_logs(spark, tables_dir))


# --- region-day metrics ------------------------------------------------------


def region_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.region_daily_traffic(_normalized(spark, tables_dir))


def region_daily_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.region_daily_cache(_normalized(spark, tables_dir))


def region_daily_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.region_daily_errors(_normalized(spark, tables_dir))


def region_daily_latency_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.region_daily_latency(_normalized(spark, tables_dir), "exact")


def region_daily_latency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.region_daily_latency(_normalized(spark, tables_dir), "approx")


def region_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All region-day metrics, exact percentiles, in output column order."""
    return _metrics(spark, tables_dir)


def region_daily_metrics_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.region_daily_metrics(_normalized(spark, tables_dir), CUSTOM_HIT_VALUES, CUSTOM_ERROR_THRESHOLD)


def region_daily_metrics_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-day metrics after removing exact repeated records."""
    return rollup.region_daily_metrics(reports.dedup_requests(_normalized(spark, tables_dir)))


def worst_region_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the region with the highest error rate."""
    return reports.worst_region_per_day(_metrics(spark, tables_dir))


# --- dimension and enrichment ------------------------------------------------


def dimension_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.dedup_dimension(_dimension(spark, tables_dir, "edge_regions"))


def catalog_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.dedup_dimension(_dimension(spark, tables_dir, "region_catalog"))


def dimension_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct region codes per dimension, and whether it is small."""
    frames = []
    for name in ("edge_regions", "region_catalog"):
        dim = _dimension(spark, tables_dir, name)
        rows = dim.agg(F.count(F.lit(1)).alias("rows"))
        distinct = enrich.dedup_dimension(dim).agg(F.count(F.lit(1)).alias("distinct_regions"))
        row = health.combine_rows(rows, distinct)
        frames.append(row.select(F.lit(name).alias("dimension"), "rows", "distinct_regions"))
    out = frames[0].unionByName(frames[1])
    return out.withColumn("small", F.col("distinct_regions") < F.lit(enrich.BROADCAST_ROW_LIMIT))


def enrich_region_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-day metrics with tier and display name from the small dimension."""
    out = enrich.enrich_with_regions(_metrics(spark, tables_dir), _dimension(spark, tables_dir, "edge_regions"))
    return conform(out, ENRICHED_SCHEMA)


def enrich_large_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment from the large region catalog (shuffle join when it is big)."""
    out = enrich.enrich_with_regions(_metrics(spark, tables_dir), _dimension(spark, tables_dir, "region_catalog"))
    return conform(out, ENRICHED_SCHEMA)


def enrich_without_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment columns present but NULL: no dimension configured."""
    return conform(enrich.enrich_with_regions(_metrics(spark, tables_dir), None), ENRICHED_SCHEMA)


# --- publishing and the published table --------------------------------------


def publish_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows written partitioned by dt, edge_region, then read back."""
    path = scratch_path(spark, "published")
    publish_table(enrich_region_metadata(spark, tables_dir), path)
    return read_published(spark, path)


def publish_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows written unpartitioned in at most 8 files, then read back."""
    path = scratch_path(spark, "published-flat")
    publish_table(enrich_region_metadata(spark, tables_dir), path, partition_columns=())
    return read_published(spark, path)


def published_partition_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table for one range of days."""
    return read_published(spark, table_path(tables_dir, "published_aggregates"), SCAN_START_DAY, SCAN_END_DAY)


def published_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day's published regions, worst error rate first."""
    published = read_published(spark, table_path(tables_dir, "published_aggregates"), REPORT_DAY, REPORT_DAY)
    return reports.day_report(published, REPORT_DAY)


def error_rate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's published regions ranked by error rate."""
    return reports.error_rate_ranking(read_published(spark, table_path(tables_dir, "published_aggregates")))


# --- run health --------------------------------------------------------------


def global_health_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.global_health(_normalized(spark, tables_dir), exact=True)


def global_health_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.global_health(_normalized(spark, tables_dir), exact=False)


def output_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    norm = _normalized(spark, tables_dir)
    return health.output_reconciliation(rollup.region_daily_metrics(norm), norm)


def _run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_run_history(spark, table_path(tables_dir, "run_history"))


def run_history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_history_table(_run_history(spark, tables_dir))


def latest_run_per_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.latest_run_per_output(_run_history(spark, tables_dir))


def run_health_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_health_checks(_run_history(spark, tables_dir))


# --- the daily job over typed input --------------------------------------------


def daily_region_job_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job over typed logs; returns the published table read back."""
    out = scratch_path(spark, "daily-typed")
    config = DailyJobConfig(
        input_path=table_path(tables_dir, "access_logs"),
        input_format="parquet",
        output_path=out,
        metrics_path=scratch_path(spark, "runs"),
        dimension_path=table_path(tables_dir, "edge_regions"),
        dimension_format="parquet",
    )
    run_daily_job(spark, config)
    return read_published(spark, out)


def region_day_latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (edge_region, dt, time_taken_ms), with bytes, hits and errors.

    The mergeable intermediate of the region-day rollups: summing it over any set
    of days and taking the cumulative share gives exact percentiles for that set.
    """
    return rollup.latency_histogram(_normalized(spark, tables_dir))


def region_weekly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region metrics per ISO week, exact percentiles rolled up from the daily histogram."""
    return rollup.region_weekly_metrics(_normalized(spark, tables_dir))


def region_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each region's error rate and p95 in the published table."""
    return reports.region_error_trend(read_published(spark, table_path(tables_dir, "published_aggregates")))


def region_latency_slo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests per region-day served within the latency objective."""
    return rollup.region_latency_slo(_normalized(spark, tables_dir))


def region_hourly_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and p95 latency per region and UTC hour of the event time."""
    return rollup.region_hourly_peaks(_normalized(spark, tables_dir))


def cache_efficiency_by_uri_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit ratio and bytes per region, day and content class (playlist, segment, image, health, other)."""
    return reports.cache_efficiency_by_uri_class(_normalized(spark, tables_dir))


def health_check_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health-check requests, their clients and share of traffic per region and day."""
    return reports.health_check_traffic(_normalized(spark, tables_dir))


def region_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes and error rate per region, day and HTTP method."""
    return reports.region_method_mix(_normalized(spark, tables_dir))


def region_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per region, day and HTTP status class."""
    return reports.region_status_breakdown(_normalized(spark, tables_dir))


# --- dashboards, clients, content and capacity ---------------------------------


def qoe_dashboard_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All metrics for the whole network and per day, tier, tier and day, and region."""
    return dashboard.dashboard_rollup(_normalized(spark, tables_dir), _dimension(spark, tables_dir, "edge_regions"))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's requests grouped into sessions that a 30-minute pause ends."""
    return sessions.client_sessions(_normalized(spark, tables_dir))


def client_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per region and network by day, week and month, from a stored table of daily summaries."""
    path = scratch_path(spark, "client-summaries")
    reach.client_summaries(_normalized(spark, tables_dir)).write.parquet(path)
    return reach.client_reach(spark.read.parquet(path))


def uncached_content_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the 20 resources that served the most bytes without a cache hit."""
    return content.uncached_content_ranking(_normalized(spark, tables_dir))


def region_bandwidth_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly 95th-percentile and peak five-minute bandwidth per region."""
    return capacity.region_bandwidth_p95(_normalized(spark, tables_dir))


# --- raw logs against the published table, and their repair ----------------------


def published_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region-days of the published table that are missing, outdated or without logs."""
    logged = normalize.normalize_logs(parsing.valid_log_lines(_log_lines(spark, tables_dir)))
    return audit.published_table_audit(logged, read_published(spark, table_path(tables_dir, "published_aggregates")))
