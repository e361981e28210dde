"""Reports over logs and the region-day table: rankings, lateness, profiles,
duplicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.functions.measures import DEFAULT_ERROR_THRESHOLD, DEFAULT_HIT_VALUES, error_flag, hit_flag
from edgepulse.functions.timeparse import event_time, utc_date
from edgepulse.schemas import NORMALIZED_COLUMNS, TYPED_LOG_SCHEMA


def worst_region_per_day(metrics: DataFrame) -> DataFrame:
    """For each day, the region with the highest error rate.

    Ties go to the smallest region code. One aggregation with ``min_by``: the
    ordering key is (-error_rate, edge_region), so no per-day sort is needed.
    """
    picked = F.struct("edge_region", "error_rate", "cache_hit_ratio", "latency_p95_ms", "request_count")
    order = F.struct((-F.col("error_rate")).alias("neg_rate"), F.col("edge_region"))
    out = metrics.where(F.col("dt").isNotNull()).groupBy("dt").agg(F.min_by(picked, order).alias("w"))
    return out.select(
        "dt",
        "w.edge_region",
        "w.error_rate",
        "w.cache_hit_ratio",
        "w.latency_p95_ms",
        "w.request_count",
    )


def _error_order():
    return [F.col("error_rate").desc(), F.col("edge_region").asc_nulls_last()]


def day_report(published: DataFrame, day: str) -> DataFrame:
    """One day's published rows ordered by error rate, worst first.

    ``row_order`` is the 1-based position; ties by region code, NULL last.
    A day holds one row per region, so the ordering window is small.
    """
    one_day = published.where(F.col("dt") == F.lit(day))
    w = Window.partitionBy("dt").orderBy(*_error_order())
    return one_day.select(
        F.row_number().over(w).cast("int").alias("row_order"),
        "edge_region",
        "dt",
        "cache_hit_ratio",
        "error_rate",
        "latency_p95_ms",
    ).orderBy("row_order")


def error_rate_ranking(published: DataFrame) -> DataFrame:
    """Rank the regions of every day by error rate, worst first (no shared ranks)."""
    w = Window.partitionBy("dt").orderBy(*_error_order())
    return published.select(
        "dt",
        F.row_number().over(w).cast("int").alias("error_rank"),
        "edge_region",
        "error_rate",
        "cache_hit_ratio",
        "latency_p95_ms",
    )


def late_row_report(logs: DataFrame) -> DataFrame:
    """Per directory day: rows on time, late, early or with unreadable time.

    ``late``: the event's UTC day is before the directory day; ``early``:
    after it; ``max_lag_days``: the largest (directory day - event day).
    """
    ts = event_time(F.col("timestamp"))
    staged = logs.where(F.col("dt").isNotNull()).select(
        F.col("dt"),
        F.datediff(F.col("dt").try_cast("date"), utc_date(ts)).alias("lag"),
    )
    lag = F.col("lag")
    return staged.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag == 0).alias("on_time_rows"),
        F.count_if(lag > 0).alias("late_rows"),
        F.count_if(lag < 0).alias("early_rows"),
        F.count_if(lag.isNull()).alias("unparsed_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def cache_status_profile(norm: DataFrame, hit_values: Iterable[str] = DEFAULT_HIT_VALUES) -> DataFrame:
    """Rows per exact cache-status value and whether it counts as a hit."""
    return norm.groupBy("cache_status").agg(F.count(F.lit(1)).alias("rows")).select(
        "cache_status", "rows", hit_flag(F.col("cache_status"), hit_values).alias("is_hit")
    )


def dedup_requests(norm: DataFrame) -> DataFrame:
    """Drop exact repeated normalized rows (NULL equals NULL).

    ``distinct`` plans a partial aggregation, so each map task forwards at most
    one copy of a repeated record, however many copies exist.
    """
    return norm.select(*NORMALIZED_COLUMNS).distinct()


def duplicate_request_ids(logs: DataFrame) -> DataFrame:
    """Request ids on two or more rows, with distinct full rows and regions.

    Two aggregations, both with map-side partial aggregation: rows per distinct
    record, then per id the copies, the distinct records and the distinct
    regions among them. An id on a third of all rows is first spread over many
    reducers by its full records, and identical copies collapse map-side.
    """
    cols = [f.name for f in TYPED_LOG_SCHEMA.fields if f.name in logs.columns]
    keyed = logs.where(F.col("request_id").isNotNull())
    per_record = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    counts = per_record.groupBy("request_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("edge_region").alias("regions"),
    )
    return counts.where(F.col("rows") >= 2).select("request_id", "rows", "distinct_rows", "regions")


def region_error_trend(published: DataFrame) -> DataFrame:
    """Per region and published day: error rate and p95 latency, with the
    change since the region's previous published day (NULL on its first day).

    The window is partitioned by region and holds one row per day, so it stays
    small however many requests the days summarize.
    """
    w = Window.partitionBy("edge_region").orderBy("dt")
    prev_rate = F.lag("error_rate").over(w)
    prev_p95 = F.lag("latency_p95_ms").over(w)
    prev_dt = F.lag("dt").over(w)
    return published.select(
        "edge_region",
        "dt",
        prev_dt.alias("previous_dt"),
        "error_rate",
        (F.col("error_rate") - prev_rate).alias("error_rate_change"),
        "latency_p95_ms",
        (F.col("latency_p95_ms") - prev_p95).alias("latency_p95_change_ms"),
    )


# Content classes of a request, from the lower-cased uri path (query string
# removed), checked in this order; anything else is "other".
URI_CLASS_SUFFIXES = (
    ("playlist", (".m3u8", ".mpd")),
    ("segment", (".ts", ".m4s", ".mp4", ".aac")),
    ("image", (".jpg", ".jpeg", ".png", ".webp", ".gif")),
)
HEALTH_CHECK_PATH = "/healthz"


def uri_class(uri):
    """Content class of a uri: playlist, segment, image, health or other."""
    path = F.lower(F.split(uri, r"\?", 2).getItem(0))
    expr = F.when(path == F.lit(HEALTH_CHECK_PATH), F.lit("health"))
    for name, suffixes in URI_CLASS_SUFFIXES:
        cond = F.lit(False)
        for suffix in suffixes:
            cond = cond | F.endswith(path, F.lit(suffix))
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def cache_efficiency_by_uri_class(norm: DataFrame, hit_values: Iterable[str] = DEFAULT_HIT_VALUES) -> DataFrame:
    """Per region, day and content class: requests, hits, hit ratio and bytes.

    One partial aggregation; a hot uri (a popular playlist) is pre-aggregated
    map-side like any other key.
    """
    out = norm.groupBy("edge_region", "dt", uri_class(F.col("uri")).alias("uri_class")).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(hit_flag(F.col("cache_status"), hit_values)).alias("cache_hit_count"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes_served"),
    )
    return out.select(
        "edge_region",
        "dt",
        "uri_class",
        "request_count",
        "cache_hit_count",
        (F.col("cache_hit_count") / F.col("request_count")).alias("cache_hit_ratio"),
        "bytes_served",
    )


def health_check_traffic(norm: DataFrame) -> DataFrame:
    """Per region and day: all requests, health-check requests, the distinct
    clients issuing them, and their share of the traffic.

    Separates monitoring traffic from viewers before reading hit ratios or
    latency. Distinct clients are counted with a partial aggregation on
    (region, day, client) first, so a region-day with many clients never lands
    whole on one task.
    """
    health = uri_class(F.col("uri")) == F.lit("health")
    # Other clients share the NULL key, so viewers never enter the shuffle one by one.
    client = F.when(health, F.col("client_ip")).alias("client_ip")
    per_client = norm.groupBy("edge_region", "dt", client).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(health).alias("health_requests"),
    )
    out = per_client.groupBy("edge_region", "dt").agg(
        F.sum("requests").alias("request_count"),
        F.sum("health_requests").alias("health_check_requests"),
        F.count_if((F.col("health_requests") > 0) & F.col("client_ip").isNotNull()).alias("health_check_clients"),
    )
    return out.withColumn(
        "health_check_share", F.col("health_check_requests").cast("double") / F.col("request_count").cast("double")
    )


def region_method_mix(norm: DataFrame, error_threshold: int = DEFAULT_ERROR_THRESHOLD) -> DataFrame:
    """Requests, bytes, errors and error rate per region, day and HTTP method
    (exact text, NULL its own group), to spot unusual methods at the edge."""
    out = norm.groupBy("edge_region", "dt", "method").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes_served"),
        F.count_if(error_flag(F.col("status"), error_threshold)).alias("error_count"),
    )
    return out.withColumn("error_rate", F.col("error_count").cast("double") / F.col("request_count").cast("double"))


def region_status_breakdown(norm: DataFrame) -> DataFrame:
    """Requests per region, day and status class, to see which errors drive the error rate.

    399 counts as an error elsewhere but belongs to no class of its own, so it is
    ``other``, like every code outside 200 to 599. A NULL status stays NULL.
    """
    status = F.col("status")
    status_class = (
        F.when(status.isNull(), F.lit(None).cast("string"))
        .when((status == 399) | ~status.between(200, 599), "other")
        .otherwise(F.concat(F.floor(status / 100).cast("string"), F.lit("xx")))
    )
    return norm.groupBy("edge_region", "dt", status_class.alias("status_class")).agg(
        F.count(F.lit(1)).alias("request_count"))
