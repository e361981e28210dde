"""Reference SQL (DuckDB dialect) stating what each exactly-defined query returns.

Each constant is a complete query over the tables registered as views under
their own names (``access_logs``, ``log_lines``, ``edge_regions``,
``region_catalog``, ``published_aggregates``, ``run_history``). The tests run
them with DuckDB and compare the Spark result row for row. They are written
independently of the Spark plans: plain SQL over the same rules.
"""

from __future__ import annotations

# Normalized logs: ISO-8601 event time (no zone = UTC), directory day else UTC
# event day, NULL bytes as 0, rows without a region dropped.
_NORMALIZED = r"""
src AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                         ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
    END AS ets
  FROM {source} WHERE edge_region IS NOT NULL
),
norm AS (
  SELECT "timestamp", client_ip, method, uri, status, coalesce(bytes, 0)::BIGINT AS bytes, time_taken_ms,
         cache_status, edge_region, request_id, timezone('UTC', ets) AS event_ts,
         coalesce(dt, strftime(timezone('UTC', ets), '%Y-%m-%d')) AS dt
  FROM src
)"""

_HIT = "coalesce(upper(trim(cache_status, ' ')) IN ({hits}), false)"
_DEFAULT_HITS = "'HIT', 'TCP_HIT', 'TCP_MEM_HIT'"


def _normalized(source: str = "access_logs") -> str:
    return "WITH " + _NORMALIZED.replace("{source}", source)


def _metrics_select(hits: str = _DEFAULT_HITS, threshold: int = 400) -> str:
    hit = _HIT.format(hits=hits)
    return f"""
SELECT edge_region, dt,
  count(*)::BIGINT AS request_count,
  coalesce(sum(bytes), 0)::BIGINT AS bytes_served,
  count(*) FILTER (WHERE {hit})::BIGINT AS cache_hit_count,
  (count(*) FILTER (WHERE {hit}))::DOUBLE / count(*) AS cache_hit_ratio,
  count(*) FILTER (WHERE status >= {threshold})::BIGINT AS error_count,
  (count(*) FILTER (WHERE status >= {threshold}))::DOUBLE / count(*) AS error_rate,
  quantile_disc(time_taken_ms, 0.5)::DOUBLE AS latency_p50_ms,
  quantile_disc(time_taken_ms, 0.95)::DOUBLE AS latency_p95_ms,
  quantile_disc(time_taken_ms, 0.99)::DOUBLE AS latency_p99_ms,
  avg(time_taken_ms)::DOUBLE AS latency_avg_ms
FROM norm GROUP BY edge_region, dt"""


NORMALIZE_LOGS_SQL = _normalized() + "\nSELECT * FROM norm"

SCAN_TYPED_LOGS_SQL = """
SELECT "timestamp", client_ip, method, uri, status, bytes, time_taken_ms, cache_status, edge_region,
       request_id, dt FROM access_logs"""


def _classify(hits: str, threshold: int) -> str:
    return (
        _normalized()
        + f"""
SELECT request_id, edge_region, dt, status, cache_status,
       {_HIT.format(hits=hits)} AS is_hit, coalesce(status >= {threshold}, false) AS is_error
FROM norm"""
    )


CLASSIFY_REQUESTS_SQL = _classify(_DEFAULT_HITS, 400)
CLASSIFY_REQUESTS_CUSTOM_SQL = _classify("'HIT'", 500)

CACHE_STATUS_PROFILE_SQL = (
    _normalized()
    + f"""
SELECT cache_status, count(*)::BIGINT AS rows, {_HIT.format(hits=_DEFAULT_HITS)} AS is_hit
FROM norm GROUP BY cache_status"""
)

DEDUP_REQUESTS_SQL = _normalized() + "\nSELECT DISTINCT * FROM norm"

DUPLICATE_REQUEST_IDS_SQL = """
SELECT request_id, count(*)::BIGINT AS rows,
       count(DISTINCT ("timestamp", client_ip, method, uri, status, bytes, time_taken_ms, cache_status,
                       edge_region, request_id, dt))::BIGINT AS distinct_rows,
       count(DISTINCT edge_region)::BIGINT AS regions
FROM access_logs WHERE request_id IS NOT NULL
GROUP BY request_id HAVING count(*) >= 2"""

REGION_DAILY_METRICS_SQL = _normalized() + _metrics_select()
REGION_DAILY_METRICS_CUSTOM_SQL = _normalized() + _metrics_select("'HIT'", 500)
REGION_DAILY_METRICS_DEDUP_SQL = (
    _normalized() + ", dedup AS (SELECT DISTINCT * FROM norm)" + _metrics_select().replace("FROM norm", "FROM dedup")
)

REGION_DAILY_TRAFFIC_SQL = f"""
SELECT edge_region, dt, request_count, bytes_served FROM ({REGION_DAILY_METRICS_SQL})"""

REGION_DAILY_CACHE_SQL = f"""
SELECT edge_region, dt, request_count, cache_hit_count, cache_hit_ratio FROM ({REGION_DAILY_METRICS_SQL})"""

REGION_DAILY_ERRORS_SQL = f"""
SELECT edge_region, dt, request_count, error_count, error_rate FROM ({REGION_DAILY_METRICS_SQL})"""

REGION_DAILY_LATENCY_EXACT_SQL = f"""
SELECT edge_region, dt, latency_p50_ms, latency_p95_ms, latency_p99_ms, latency_avg_ms
FROM ({REGION_DAILY_METRICS_SQL})"""

WORST_REGION_PER_DAY_SQL = f"""
SELECT dt, edge_region, error_rate, cache_hit_ratio, latency_p95_ms, request_count FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY error_rate DESC, edge_region ASC) AS rn
  FROM ({REGION_DAILY_METRICS_SQL}) WHERE dt IS NOT NULL
) WHERE rn = 1"""


def _dedup_dimension(table: str) -> str:
    return f"""
SELECT edge_region, region_tier, region_display_name FROM (
  SELECT *, row_number() OVER (
    PARTITION BY edge_region
    ORDER BY region_tier DESC NULLS LAST, region_display_name DESC NULLS LAST) AS rn
  FROM {table}
) WHERE rn = 1"""


DIMENSION_DEDUP_SQL = _dedup_dimension("edge_regions")
CATALOG_DEDUP_SQL = _dedup_dimension("region_catalog")

DIMENSION_SIZE_SQL = """
SELECT 'edge_regions' AS dimension, count(*)::BIGINT AS rows, count(DISTINCT edge_region)::BIGINT AS distinct_regions,
       count(DISTINCT edge_region) < 10000 AS small FROM edge_regions
UNION ALL
SELECT 'region_catalog', count(*)::BIGINT, count(DISTINCT edge_region)::BIGINT,
       count(DISTINCT edge_region) < 10000 FROM region_catalog"""


def _enriched(dimension: str | None) -> str:
    if dimension is None:
        return f"""
SELECT m.*, NULL::VARCHAR AS region_tier, NULL::VARCHAR AS region_display_name
FROM ({REGION_DAILY_METRICS_SQL}) m"""
    return f"""
SELECT m.*, d.region_tier, d.region_display_name
FROM ({REGION_DAILY_METRICS_SQL}) m LEFT JOIN ({_dedup_dimension(dimension)}) d ON m.edge_region = d.edge_region"""


ENRICH_REGION_METADATA_SQL = _enriched("edge_regions")
ENRICH_LARGE_DIMENSION_SQL = _enriched("region_catalog")
ENRICH_WITHOUT_DIMENSION_SQL = _enriched(None)

PUBLISH_FLAT_SQL = ENRICH_REGION_METADATA_SQL

# Partition values read back as text; an empty region reads back as NULL.
PUBLISH_PARTITIONED_SQL = f"""
SELECT nullif(edge_region, '') AS edge_region, dt, request_count, bytes_served, cache_hit_count, cache_hit_ratio,
       error_count, error_rate, latency_p50_ms, latency_p95_ms, latency_p99_ms, latency_avg_ms,
       region_tier, region_display_name
FROM ({ENRICH_REGION_METADATA_SQL})"""

DAILY_REGION_JOB_TYPED_SQL = PUBLISH_PARTITIONED_SQL

PUBLISHED_PARTITION_SCAN_SQL = """
SELECT * FROM published_aggregates WHERE dt BETWEEN '2025-11-20' AND '2025-11-26'"""

PUBLISHED_DAY_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY error_rate DESC, edge_region ASC NULLS LAST)::INTEGER AS row_order,
       edge_region, dt, cache_hit_ratio, error_rate, latency_p95_ms
FROM published_aggregates WHERE dt = '2025-12-01'"""

ERROR_RATE_RANKING_SQL = """
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY error_rate DESC, edge_region ASC NULLS LAST)::INTEGER
         AS error_rank,
       edge_region, error_rate, cache_hit_ratio, latency_p95_ms
FROM published_aggregates"""

GLOBAL_HEALTH_EXACT_SQL = (
    _normalized()
    + f"""
SELECT count(*)::BIGINT AS rows_read,
  count(*) FILTER (WHERE {_HIT.format(hits=_DEFAULT_HITS)})::BIGINT AS cache_hits,
  count(*) FILTER (WHERE status >= 400)::BIGINT AS errors,
  coalesce(round((count(*) FILTER (WHERE {_HIT.format(hits=_DEFAULT_HITS)}))::DOUBLE / nullif(count(*), 0), 4), 0.0)
    AS global_cache_hit_ratio,
  coalesce(round((count(*) FILTER (WHERE status >= 400))::DOUBLE / nullif(count(*), 0), 4), 0.0) AS global_error_rate,
  coalesce(round(quantile_disc(time_taken_ms, 0.95)::DOUBLE, 2), 0.0) AS global_latency_p95_ms
FROM norm"""
)

OUTPUT_RECONCILIATION_SQL = (
    _normalized()
    + f""", m AS ({_metrics_select()})
SELECT (SELECT coalesce(sum(request_count), 0)::BIGINT FROM m) AS requests_represented,
       (SELECT count(*)::BIGINT FROM m) AS output_rows,
       (SELECT count(DISTINCT edge_region)::BIGINT FROM m) AS distinct_regions,
       (SELECT count(*)::BIGINT FROM norm) AS rows_read"""
)

LATE_ROW_REPORT_SQL = r"""
WITH src AS (
  SELECT dt,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                         ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ)
    END AS ets
  FROM access_logs WHERE dt IS NOT NULL
), lag AS (
  SELECT dt, date_diff('day', CAST(timezone('UTC', ets) AS DATE), CAST(dt AS DATE)) AS lag FROM src
)
SELECT dt, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE lag = 0)::BIGINT AS on_time_rows,
  count(*) FILTER (WHERE lag > 0)::BIGINT AS late_rows,
  count(*) FILTER (WHERE lag < 0)::BIGINT AS early_rows,
  count(*) FILTER (WHERE lag IS NULL)::BIGINT AS unparsed_rows,
  max(lag)::INTEGER AS max_lag_days
FROM lag GROUP BY dt"""

_RUNS = """
runs AS (
  SELECT DISTINCT run_id, started_at, finished_at, duration_seconds, input_path, output_path, rows_read,
         rows_written, corrupt_rows, distinct_regions, global_cache_hit_ratio, global_error_rate,
         global_latency_p95_ms, status, spark_app_id
  FROM run_history
)"""

RUN_HISTORY_SCAN_SQL = (
    "WITH "
    + _RUNS
    + """
SELECT *, timezone('UTC', started_at::TIMESTAMPTZ) AS started_ts, timezone('UTC', finished_at::TIMESTAMPTZ)
       AS finished_ts FROM runs"""
)

LATEST_RUN_PER_OUTPUT_SQL = (
    "WITH "
    + _RUNS
    + """
SELECT output_path, run_id, started_at, rows_read, rows_written, corrupt_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY output_path ORDER BY started_at::TIMESTAMPTZ DESC, run_id DESC) AS rn
  FROM runs
) WHERE rn = 1"""
)

RUN_HEALTH_CHECKS_SQL = (
    "WITH "
    + _RUNS
    + """
SELECT run_id, output_path, rows_read, rows_written, corrupt_rows,
       coalesce(rows_written <> rows_read, false) AS count_mismatch, coalesce(corrupt_rows > 0, false) AS has_corrupt
FROM runs WHERE coalesce(rows_written <> rows_read, false) OR coalesce(corrupt_rows > 0, false)"""
)

# Raw JSON lines: blank, one JSON object with well-typed declared keys (valid),
# or corrupt. Integer keys must hold JSON integers within range.
_LINE_CHECKS = r"""
lines AS (
  SELECT file_name, line_number, dt, line, regexp_full_match(line, '[ \t]*') AS blank,
         coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)
           AS is_object
  FROM log_lines
),
objects AS (
  SELECT file_name, line_number, dt, blank, is_object, CASE WHEN is_object THEN line END AS line FROM lines
),
typed AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(line, '$.timestamp') END AS t_timestamp,
    CASE WHEN is_object THEN json_type(line, '$.client_ip') END AS t_client_ip,
    CASE WHEN is_object THEN json_type(line, '$.method') END AS t_method,
    CASE WHEN is_object THEN json_type(line, '$.uri') END AS t_uri,
    CASE WHEN is_object THEN json_type(line, '$.cache_status') END AS t_cache_status,
    CASE WHEN is_object THEN json_type(line, '$.edge_region') END AS t_edge_region,
    CASE WHEN is_object THEN json_type(line, '$.request_id') END AS t_request_id,
    CASE WHEN is_object THEN json_type(line, '$.status') END AS t_status,
    CASE WHEN is_object THEN json_type(line, '$.bytes') END AS t_bytes,
    CASE WHEN is_object THEN json_type(line, '$.time_taken_ms') END AS t_time_taken_ms
  FROM objects
),
checked AS (
  SELECT *,
    coalesce(t_timestamp, 'NULL') IN ('VARCHAR', 'NULL') AS ok_timestamp,
    coalesce(t_client_ip, 'NULL') IN ('VARCHAR', 'NULL') AS ok_client_ip,
    coalesce(t_method, 'NULL') IN ('VARCHAR', 'NULL') AS ok_method,
    coalesce(t_uri, 'NULL') IN ('VARCHAR', 'NULL') AS ok_uri,
    coalesce(t_cache_status, 'NULL') IN ('VARCHAR', 'NULL') AS ok_cache_status,
    coalesce(t_edge_region, 'NULL') IN ('VARCHAR', 'NULL') AS ok_edge_region,
    coalesce(t_request_id, 'NULL') IN ('VARCHAR', 'NULL') AS ok_request_id,
    coalesce(t_status, 'NULL') = 'NULL' OR (t_status IN ('BIGINT', 'UBIGINT')
      AND try_cast(line->>'$.status' AS INTEGER) IS NOT NULL) AS ok_status,
    coalesce(t_bytes, 'NULL') = 'NULL' OR (t_bytes IN ('BIGINT', 'UBIGINT')
      AND try_cast(line->>'$.bytes' AS BIGINT) IS NOT NULL) AS ok_bytes,
    coalesce(t_time_taken_ms, 'NULL') = 'NULL' OR (t_time_taken_ms IN ('BIGINT', 'UBIGINT')
      AND try_cast(line->>'$.time_taken_ms' AS INTEGER) IS NOT NULL) AS ok_time_taken_ms
  FROM typed
),
parsed AS (
  SELECT file_name, line_number, dt, blank, is_object,
    NOT blank AND NOT (is_object AND ok_timestamp AND ok_client_ip AND ok_method AND ok_uri AND ok_cache_status
      AND ok_edge_region AND ok_request_id AND ok_status AND ok_bytes AND ok_time_taken_ms) AS corrupt,
    NOT (ok_timestamp AND ok_client_ip AND ok_method AND ok_uri AND ok_cache_status AND ok_edge_region
      AND ok_request_id AND ok_status AND ok_bytes AND ok_time_taken_ms) AS partial,
    CASE WHEN ok_timestamp THEN line->>'$.timestamp' END AS "timestamp",
    CASE WHEN ok_client_ip THEN line->>'$.client_ip' END AS client_ip,
    CASE WHEN ok_method THEN line->>'$.method' END AS method,
    CASE WHEN ok_uri THEN line->>'$.uri' END AS uri,
    CASE WHEN ok_status THEN try_cast(line->>'$.status' AS INTEGER) END AS status,
    CASE WHEN ok_bytes THEN try_cast(line->>'$.bytes' AS BIGINT) END AS bytes,
    CASE WHEN ok_time_taken_ms THEN try_cast(line->>'$.time_taken_ms' AS INTEGER) END AS time_taken_ms,
    CASE WHEN ok_cache_status THEN line->>'$.cache_status' END AS cache_status,
    CASE WHEN ok_edge_region THEN line->>'$.edge_region' END AS edge_region,
    CASE WHEN ok_request_id THEN line->>'$.request_id' END AS request_id
  FROM checked
)"""

_FIELDS = '"timestamp", client_ip, method, uri, status, bytes, time_taken_ms, cache_status, edge_region, request_id'

SCAN_JSON_LOGS_SQL = (
    "WITH "
    + _LINE_CHECKS
    + """
SELECT file_name, line_number, dt, corrupt,
  CASE WHEN NOT corrupt THEN "timestamp" END AS "timestamp", CASE WHEN NOT corrupt THEN client_ip END AS client_ip,
  CASE WHEN NOT corrupt THEN method END AS method, CASE WHEN NOT corrupt THEN uri END AS uri,
  CASE WHEN NOT corrupt THEN status END AS status, CASE WHEN NOT corrupt THEN bytes END AS bytes,
  CASE WHEN NOT corrupt THEN time_taken_ms END AS time_taken_ms,
  CASE WHEN NOT corrupt THEN cache_status END AS cache_status,
  CASE WHEN NOT corrupt THEN edge_region END AS edge_region, CASE WHEN NOT corrupt THEN request_id END AS request_id
FROM parsed WHERE NOT blank"""
)

DROP_CORRUPT_LOGS_SQL = (
    "WITH " + _LINE_CHECKS + f"\nSELECT file_name, line_number, dt, {_FIELDS} FROM parsed WHERE NOT blank AND NOT corrupt"
)

KEEP_PARTIAL_LOGS_SQL = (
    "WITH " + _LINE_CHECKS + f"\nSELECT file_name, line_number, dt, partial, {_FIELDS} FROM parsed WHERE is_object"
)

CORRUPT_TALLY_SQL = (
    "WITH "
    + _LINE_CHECKS
    + """
SELECT dt, count(*)::BIGINT AS lines, count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
  count(*) FILTER (WHERE corrupt)::BIGINT AS corrupt_lines,
  count(*) FILTER (WHERE NOT blank AND NOT corrupt)::BIGINT AS valid_lines,
  count(*) FILTER (WHERE NOT blank AND NOT corrupt AND edge_region IS NULL)::BIGINT AS valid_without_region
FROM parsed GROUP BY dt"""
)


def normalized_lines_cte(where: str = "TRUE") -> str:
    """``WITH ...`` ending in a ``norm`` CTE of the valid raw lines, normalized."""
    return _normalized_lines(where)[: -len("\nSELECT * FROM norm")]


def metrics_select(hits: str = _DEFAULT_HITS, threshold: int = 400, source: str = "norm") -> str:
    """Region-day metrics over the CTE ``source`` (exact percentiles)."""
    return _metrics_select(hits, threshold).replace("FROM norm", f"FROM {source}")


def _normalized_lines(where: str = "TRUE") -> str:
    return (
        "WITH "
        + _LINE_CHECKS
        + f""",
valid AS (SELECT file_name, line_number, dt, {_FIELDS} FROM parsed WHERE NOT blank AND NOT corrupt AND {where}),
"""
        + _NORMALIZED.replace("{source}", "valid").replace(
            'SELECT "timestamp", client_ip', 'SELECT file_name, line_number, "timestamp", client_ip'
        )
        + "\nSELECT * FROM norm"
    )


SCAN_PARTITIONED_LOGS_SQL = _normalized_lines()
SCAN_DAY_RANGE_SQL = _normalized_lines("dt BETWEEN '2025-11-20' AND '2025-11-26'")


REGION_DAY_LATENCY_HISTOGRAM_SQL = (
    _normalized()
    + f"""
SELECT edge_region, dt, time_taken_ms, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes_sum,
  count(*) FILTER (WHERE {_HIT.format(hits=_DEFAULT_HITS)})::BIGINT AS hits,
  count(*) FILTER (WHERE status >= 400)::BIGINT AS errors
FROM norm GROUP BY edge_region, dt, time_taken_ms"""
)


REGION_WEEKLY_METRICS_SQL = (
    _normalized()
    + ", wk AS (SELECT *, CAST(date_trunc('week', CAST(dt AS DATE)) AS DATE)::VARCHAR AS week_start FROM norm)"
    + _metrics_select()
    .replace("FROM norm GROUP BY edge_region, dt", "FROM wk GROUP BY edge_region, week_start")
    .replace("SELECT edge_region, dt,", "SELECT edge_region, week_start,")
)

REGION_ERROR_TREND_SQL = """
SELECT edge_region, dt,
  lag(dt) OVER w AS previous_dt,
  error_rate, error_rate - lag(error_rate) OVER w AS error_rate_change,
  latency_p95_ms, latency_p95_ms - lag(latency_p95_ms) OVER w AS latency_p95_change_ms
FROM published_aggregates
WINDOW w AS (PARTITION BY edge_region ORDER BY dt)"""


REGION_LATENCY_SLO_SQL = (
    _normalized()
    + """
SELECT edge_region, dt, count(time_taken_ms)::BIGINT AS latency_requests,
  count(*) FILTER (WHERE time_taken_ms <= 200)::BIGINT AS within_objective,
  (count(*) FILTER (WHERE time_taken_ms <= 200))::DOUBLE / nullif(count(time_taken_ms), 0) AS attainment
FROM norm GROUP BY edge_region, dt"""
)


REGION_HOURLY_PEAKS_SQL = (
    _normalized()
    + """
SELECT edge_region, strftime(event_ts, '%Y-%m-%d') AS event_day, hour(event_ts)::INTEGER AS hour,
  count(*)::BIGINT AS request_count, quantile_disc(time_taken_ms, 0.95)::DOUBLE AS latency_p95_ms
FROM norm WHERE event_ts IS NOT NULL GROUP BY ALL"""
)


CACHE_EFFICIENCY_BY_URI_CLASS_SQL = (
    _normalized()
    + f""", classed AS (
  SELECT *, CASE
    WHEN p = '/healthz' THEN 'health'
    WHEN p LIKE '%.m3u8' OR p LIKE '%.mpd' THEN 'playlist'
    WHEN p LIKE '%.ts' OR p LIKE '%.m4s' OR p LIKE '%.mp4' OR p LIKE '%.aac' THEN 'segment'
    WHEN p LIKE '%.jpg' OR p LIKE '%.jpeg' OR p LIKE '%.png' OR p LIKE '%.webp' OR p LIKE '%.gif' THEN 'image'
    ELSE 'other' END AS uri_class
  FROM (SELECT *, lower(split_part(uri, '?', 1)) AS p FROM norm)
)
SELECT edge_region, dt, uri_class, count(*)::BIGINT AS request_count,
  count(*) FILTER (WHERE {_HIT.format(hits=_DEFAULT_HITS)})::BIGINT AS cache_hit_count,
  (count(*) FILTER (WHERE {_HIT.format(hits=_DEFAULT_HITS)}))::DOUBLE / count(*) AS cache_hit_ratio,
  coalesce(sum(bytes), 0)::BIGINT AS bytes_served
FROM classed GROUP BY edge_region, dt, uri_class"""
)


HEALTH_CHECK_TRAFFIC_SQL = (
    _normalized()
    + """, h AS (SELECT *, lower(split_part(uri, '?', 1)) = '/healthz' AS is_health FROM norm)
SELECT edge_region, dt, count(*)::BIGINT AS request_count,
  count(*) FILTER (WHERE is_health)::BIGINT AS health_check_requests,
  count(DISTINCT client_ip) FILTER (WHERE is_health)::BIGINT AS health_check_clients,
  (count(*) FILTER (WHERE is_health))::DOUBLE / count(*) AS health_check_share
FROM h GROUP BY edge_region, dt"""
)


REGION_METHOD_MIX_SQL = (
    _normalized()
    + """
SELECT edge_region, dt, method, count(*)::BIGINT AS request_count, coalesce(sum(bytes), 0)::BIGINT AS bytes_served,
  count(*) FILTER (WHERE status >= 400)::BIGINT AS error_count,
  (count(*) FILTER (WHERE status >= 400))::DOUBLE / count(*) AS error_rate
FROM norm GROUP BY edge_region, dt, method"""
)

REGION_STATUS_BREAKDOWN_SQL = (
    _normalized()
    + """
SELECT edge_region, dt, CASE WHEN status IS NULL THEN NULL WHEN status BETWEEN 200 AND 299 THEN '2xx'
  WHEN status BETWEEN 300 AND 398 THEN '3xx' WHEN status BETWEEN 400 AND 499 THEN '4xx'
  WHEN status BETWEEN 500 AND 599 THEN '5xx' ELSE 'other' END AS status_class, count(*)::BIGINT AS request_count
FROM norm GROUP BY ALL"""
)


def _metrics_columns(hits: str = _DEFAULT_HITS, threshold: int = 400) -> str:
    """The metric expressions alone, without group columns and FROM."""
    select = _metrics_select(hits, threshold)
    return select[select.index("count(*)") : select.index("\nFROM norm")]


QOE_DASHBOARD_ROLLUP_SQL = (
    _normalized()
    + f""", dim AS ({_dedup_dimension("edge_regions")}),
tiered AS (SELECT n.*, d.region_tier FROM norm n LEFT JOIN dim d ON n.edge_region = d.edge_region)
"""
    + "\nUNION ALL\n".join(
        f"SELECT '{level}' AS level, {tier} AS region_tier, {region} AS edge_region, {day} AS dt, {_metrics_columns()}\n"
        f"FROM tiered GROUP BY {groups}"
        for level, tier, region, day, groups in (
            ("total", "NULL", "NULL", "NULL", "()"),
            ("day", "NULL", "NULL", "dt", "dt"),
            ("tier", "region_tier", "NULL", "NULL", "region_tier"),
            ("tier_day", "region_tier", "NULL", "dt", "region_tier, dt"),
            ("region", "region_tier", "edge_region", "NULL", "region_tier, edge_region"),
        )
    )
)

CLIENT_SESSIONS_SQL = (
    _normalized()
    + f""", timed AS (SELECT * FROM norm WHERE client_ip IS NOT NULL AND event_ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN event_ts <= lag(event_ts) OVER (PARTITION BY client_ip ORDER BY event_ts) + INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens FROM timed
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY client_ip ORDER BY event_ts) AS session FROM marked
)
SELECT client_ip, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*)::BIGINT AS request_count,
  sum(bytes)::BIGINT AS bytes_served, count(*) FILTER (WHERE {_HIT.format(hits=_DEFAULT_HITS)})::BIGINT AS cache_hit_count,
  count(*) FILTER (WHERE status >= 400)::BIGINT AS error_count, count(DISTINCT edge_region)::BIGINT AS regions,
  quantile_disc(time_taken_ms, 0.95)::DOUBLE AS latency_p95_ms
FROM numbered GROUP BY client_ip, session"""
)

UNCACHED_CONTENT_RANKING_SQL = (
    _normalized()
    + f""", requests AS (
  SELECT edge_region, split_part(uri, '?', 1) AS resource, bytes, NOT {_HIT.format(hits=_DEFAULT_HITS)} AS uncached
  FROM norm WHERE uri IS NOT NULL
), resources AS (
  SELECT edge_region, resource, count(*)::BIGINT AS request_count, count(*) FILTER (WHERE uncached)::BIGINT AS uncached_count,
         sum(bytes) FILTER (WHERE uncached)::BIGINT AS uncached_bytes
  FROM requests GROUP BY edge_region, resource
)
SELECT edge_region, row_number() OVER (PARTITION BY edge_region ORDER BY uncached_bytes DESC, resource)::INTEGER
         AS resource_rank, resource, request_count, uncached_count, uncached_bytes
FROM resources WHERE uncached_count > 0 QUALIFY resource_rank <= 20"""
)

# Every interval of the month is spelt out, those without requests with zero bytes.
REGION_BANDWIDTH_P95_SQL = (
    _normalized()
    + """, busy AS (
  SELECT edge_region, time_bucket(INTERVAL 5 MINUTE, event_ts) AS started, sum(bytes) AS bytes
  FROM norm WHERE event_ts IS NOT NULL GROUP BY ALL
), months AS (SELECT DISTINCT edge_region, date_trunc('month', started)::TIMESTAMP AS month FROM busy),
intervals AS (
  SELECT edge_region, month, unnest(generate_series(month, month + INTERVAL 1 MONTH - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS started
  FROM months
), filled AS (
  SELECT i.edge_region, i.month, coalesce(b.bytes, 0)::BIGINT AS bytes
  FROM intervals i LEFT JOIN busy b ON b.edge_region = i.edge_region AND b.started = i.started
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY edge_region, month ORDER BY bytes) AS position,
         count(*) OVER (PARTITION BY edge_region, month) AS intervals FROM filled
)
SELECT edge_region, strftime(month, '%Y-%m') AS month, sum(bytes)::BIGINT AS bytes_served,
       min(bytes) FILTER (WHERE position * 100 >= intervals * 95)::DOUBLE * 8 / 300 AS p95_bps, max(bytes)::DOUBLE * 8 / 300 AS peak_bps
FROM ranked GROUP BY edge_region, month"""
)

PUBLISHED_TABLE_AUDIT_SQL = (
    normalized_lines_cte()
    + f""", logged AS (
  SELECT nullif(edge_region, '') AS region, dt AS day, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes,
         count(*) FILTER (WHERE {_HIT.format(hits=_DEFAULT_HITS)})::BIGINT AS hits,
         count(*) FILTER (WHERE status >= 400)::BIGINT AS errors
  FROM norm GROUP BY ALL
), stored AS (
  SELECT nullif(edge_region, '') AS region, dt AS day, sum(request_count)::BIGINT AS requests, sum(bytes_served)::BIGINT AS bytes,
         sum(cache_hit_count)::BIGINT AS hits, sum(error_count)::BIGINT AS errors
  FROM published_aggregates GROUP BY ALL
), compared AS (
  SELECT coalesce(l.region, s.region) AS edge_region, coalesce(l.day, s.day) AS dt,
    CASE WHEN s.requests IS NULL THEN 'missing' WHEN l.requests IS NULL THEN 'no_logs'
         WHEN (l.requests, l.bytes, l.hits, l.errors) IS DISTINCT FROM (s.requests, s.bytes, s.hits, s.errors)
         THEN 'outdated' END AS finding,
    l.requests AS logged_requests, s.requests AS published_requests, l.bytes AS logged_bytes, s.bytes AS published_bytes
  FROM logged l FULL JOIN stored s ON l.region IS NOT DISTINCT FROM s.region AND l.day IS NOT DISTINCT FROM s.day
)
SELECT * FROM compared WHERE finding IS NOT NULL"""
)

_AT_FAULT = ", ".join(f"CASE WHEN NOT ok_{name} THEN '{name}' END" for name in _FIELDS.replace('"', "").split(", "))

QUARANTINE_CORRUPT_LINES_SQL = (
    "WITH "
    + _LINE_CHECKS
    + f""", at_fault AS (
  SELECT file_name, line_number, list_filter([{_AT_FAULT}], lambda name: name IS NOT NULL) AS fields FROM checked
)
SELECT file_name, line_number, p.dt, l.line, CASE WHEN is_object THEN 'field_type' ELSE 'not_an_object' END AS reason,
       CASE WHEN is_object THEN fields END AS bad_fields
FROM parsed p JOIN log_lines l USING (file_name, line_number) JOIN at_fault USING (file_name, line_number) WHERE corrupt"""
)


# Query name -> reference SQL, for every query whose result is exactly defined.
REFERENCE_SQL = {
    "normalize_logs": NORMALIZE_LOGS_SQL,
    "scan_typed_logs": SCAN_TYPED_LOGS_SQL,
    "classify_requests": CLASSIFY_REQUESTS_SQL,
    "classify_requests_custom": CLASSIFY_REQUESTS_CUSTOM_SQL,
    "cache_status_profile": CACHE_STATUS_PROFILE_SQL,
    "dedup_requests": DEDUP_REQUESTS_SQL,
    "duplicate_request_ids": DUPLICATE_REQUEST_IDS_SQL,
    "region_daily_metrics": REGION_DAILY_METRICS_SQL,
    "region_daily_metrics_custom": REGION_DAILY_METRICS_CUSTOM_SQL,
    "region_daily_metrics_dedup": REGION_DAILY_METRICS_DEDUP_SQL,
    "region_daily_traffic": REGION_DAILY_TRAFFIC_SQL,
    "region_daily_cache": REGION_DAILY_CACHE_SQL,
    "region_daily_errors": REGION_DAILY_ERRORS_SQL,
    "region_daily_latency_exact": REGION_DAILY_LATENCY_EXACT_SQL,
    "worst_region_per_day": WORST_REGION_PER_DAY_SQL,
    "dimension_dedup": DIMENSION_DEDUP_SQL,
    "catalog_dedup": CATALOG_DEDUP_SQL,
    "dimension_size": DIMENSION_SIZE_SQL,
    "enrich_region_metadata": ENRICH_REGION_METADATA_SQL,
    "enrich_large_dimension": ENRICH_LARGE_DIMENSION_SQL,
    "enrich_without_dimension": ENRICH_WITHOUT_DIMENSION_SQL,
    "publish_flat": PUBLISH_FLAT_SQL,
    "publish_partitioned": PUBLISH_PARTITIONED_SQL,
    "daily_region_job_typed": DAILY_REGION_JOB_TYPED_SQL,
    "published_partition_scan": PUBLISHED_PARTITION_SCAN_SQL,
    "published_day_report": PUBLISHED_DAY_REPORT_SQL,
    "error_rate_ranking": ERROR_RATE_RANKING_SQL,
    "global_health_exact": GLOBAL_HEALTH_EXACT_SQL,
    "output_reconciliation": OUTPUT_RECONCILIATION_SQL,
    "late_row_report": LATE_ROW_REPORT_SQL,
    "run_history_scan": RUN_HISTORY_SCAN_SQL,
    "latest_run_per_output": LATEST_RUN_PER_OUTPUT_SQL,
    "run_health_checks": RUN_HEALTH_CHECKS_SQL,
    "scan_json_logs": SCAN_JSON_LOGS_SQL,
    "drop_corrupt_logs": DROP_CORRUPT_LOGS_SQL,
    "keep_partial_logs": KEEP_PARTIAL_LOGS_SQL,
    "corrupt_tally": CORRUPT_TALLY_SQL,
    "scan_partitioned_logs": SCAN_PARTITIONED_LOGS_SQL,
    "scan_day_range": SCAN_DAY_RANGE_SQL,
    "region_day_latency_histogram": REGION_DAY_LATENCY_HISTOGRAM_SQL,
    "region_weekly_metrics": REGION_WEEKLY_METRICS_SQL,
    "region_error_trend": REGION_ERROR_TREND_SQL,
    "region_latency_slo": REGION_LATENCY_SLO_SQL,
    "region_hourly_peaks": REGION_HOURLY_PEAKS_SQL,
    "cache_efficiency_by_uri_class": CACHE_EFFICIENCY_BY_URI_CLASS_SQL,
    "health_check_traffic": HEALTH_CHECK_TRAFFIC_SQL,
    "region_method_mix": REGION_METHOD_MIX_SQL,
    "region_status_breakdown": REGION_STATUS_BREAKDOWN_SQL,
    "qoe_dashboard_rollup": QOE_DASHBOARD_ROLLUP_SQL,
    "client_sessions": CLIENT_SESSIONS_SQL,
    "uncached_content_ranking": UNCACHED_CONTENT_RANKING_SQL,
    "region_bandwidth_p95": REGION_BANDWIDTH_P95_SQL,
    "published_table_audit": PUBLISHED_TABLE_AUDIT_SQL,
}
