"""Region-day traffic, cache, error and latency metrics.

Exact percentiles are computed from a latency histogram rather than by
collecting each group's values:

1. ``latency_histogram``: one aggregation keyed by (group keys, latency) with
   map-side partial counts. Its shuffle spreads even a single hot region-day
   over many reducers, because the latency value is part of the key.
2. ``summarize_histogram``: a cumulative count over the histogram rows of each
   group (at most one row per distinct latency value, whatever the number of
   requests), then one aggregation that reuses the window's partitioning.

The p-percentile is the smallest observed latency v with at least a fraction p
of the group's non-null latencies <= v; the comparison is done in integers
(``cum * den >= total * num`` for p = num/den), so there is no rounding.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.functions.measures import (
    DEFAULT_ERROR_THRESHOLD,
    DEFAULT_HIT_VALUES,
    guarded_ratio,
    is_cache_hit,
    is_error,
)
from edgepulse.functions.selection import keep_rows
from edgepulse.functions.timeparse import SECONDS_PER_DAY, utc_day
from edgepulse.schemas import REGION_DAY_SCHEMA, conform

GROUP_KEYS = ("edge_region", "dt")
PERCENTILES = (0.5, 0.95, 0.99)
PERCENTILE_COLUMNS = ("latency_p50_ms", "latency_p95_ms", "latency_p99_ms")
# Spark's default accuracy of percentile_approx: rank error at most n / 10000.
APPROX_ACCURACY = 10000

LATENCY = "time_taken_ms"


def _fraction(p: float) -> Fraction:
    f = Fraction(str(p))
    if not 0 <= f <= 1:
        raise ValueError(f"percentile {p} outside [0, 1]")
    return f


def latency_histogram(
    norm: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
) -> DataFrame:
    """Counts per (keys, latency): requests, bytes, hits, errors.

    NULL latency is a bucket of its own, so every request is counted once.
    """
    hit = is_cache_hit(F.col("cache_status"), hit_values)
    err = is_error(F.col("status"), error_threshold)
    return norm.groupBy(*keys, LATENCY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes_sum"),
        F.count_if(hit).alias("hits"),
        F.count_if(err).alias("errors"),
    )


def summarize_histogram(
    hist: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    percentiles: Sequence[float] = PERCENTILES,
    names: Sequence[str] = PERCENTILE_COLUMNS,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Totals, exact percentiles and mean latency per group of a histogram.

    The histogram may have finer keys than ``keys``. ``extra`` names further aggregates over
    its rows, such as the distinct values of such a key.
    """
    lat = F.col(LATENCY)
    with_latency = F.when(lat.isNotNull(), F.col("requests")).otherwise(F.lit(0).cast("long"))
    part = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = part.orderBy(lat.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = hist.select(
        "*",
        F.sum(with_latency).over(running).alias("cum"),
        F.sum(with_latency).over(part).alias("total"),
    )
    pct_cols: list[Column] = []
    for p, name in zip(percentiles, names):
        f = _fraction(p)
        reached = lat.isNotNull() & (F.col("cum") * F.lit(f.denominator) >= F.col("total") * F.lit(f.numerator))
        pct_cols.append(F.min(F.when(reached, lat)).cast("double").alias(name))
    lat_sum = F.sum(F.when(lat.isNotNull(), lat.cast("long") * F.col("requests")))
    lat_cnt = F.sum(with_latency)
    grouped = staged.groupBy(*keys) if keys else staged.groupBy()
    return grouped.agg(
        F.sum("requests").alias("request_count"),
        F.coalesce(F.sum("bytes_sum"), F.lit(0).cast("long")).alias("bytes_served"),
        F.sum("hits").alias("cache_hit_count"),
        F.sum("errors").alias("error_count"),
        *pct_cols,
        F.try_divide(lat_sum.cast("double"), lat_cnt.cast("double")).alias("latency_avg_ms"),
        lat_cnt.alias("latency_count"),
        *[column.alias(name) for name, column in (extra or {}).items()],
    )


def with_ratios(df: DataFrame) -> DataFrame:
    """Add ``cache_hit_ratio`` and ``error_rate`` from the counts (0.0 with no requests)."""
    return df.withColumns(
        {
            "cache_hit_ratio": guarded_ratio(F.col("cache_hit_count"), F.col("request_count")),
            "error_rate": guarded_ratio(F.col("error_count"), F.col("request_count")),
        }
    )


def region_daily_metrics(
    norm: DataFrame,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
    percentiles: str = "exact",
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """All region-day metrics of normalized rows, in output order and types.

    ``percentiles="exact"`` uses the histogram plan above. ``"approx"`` runs one
    aggregation with a single ``percentile_approx`` sketch for all three
    fractions (rank error at most n / ``accuracy``).
    """
    if percentiles == "exact":
        hist = latency_histogram(norm, GROUP_KEYS, hit_values, error_threshold)
        out = summarize_histogram(hist, GROUP_KEYS)
    elif percentiles == "approx":
        out = approx_region_daily(norm, hit_values, error_threshold, accuracy)
    else:
        raise ValueError(f"percentiles must be 'exact' or 'approx', not {percentiles!r}")
    return conform(with_ratios(out), REGION_DAY_SCHEMA)


def approx_region_daily(
    norm: DataFrame,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """One-pass region-day aggregate with approximate percentiles."""
    lat = F.col(LATENCY)
    sketch = F.percentile_approx(lat, list(PERCENTILES), accuracy)
    out = norm.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes_served"),
        F.count_if(is_cache_hit(F.col("cache_status"), hit_values)).alias("cache_hit_count"),
        F.count_if(is_error(F.col("status"), error_threshold)).alias("error_count"),
        sketch.alias("__pcts"),
        F.try_divide(F.sum(lat.cast("long")).cast("double"), F.count(lat).cast("double")).alias("latency_avg_ms"),
    )
    return out.select(
        *out.columns[:-2],
        *[F.col("__pcts")[i].cast("double").alias(n) for i, n in enumerate(PERCENTILE_COLUMNS)],
        "latency_avg_ms",
    )


def region_daily_traffic(norm: DataFrame) -> DataFrame:
    """Requests and bytes served per region-day (NULL bytes count 0)."""
    return norm.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes_served"),
    )


def region_daily_cache(norm: DataFrame, hit_values: Iterable[str] = DEFAULT_HIT_VALUES) -> DataFrame:
    """Requests, cache hits and hit ratio per region-day."""
    out = norm.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(is_cache_hit(F.col("cache_status"), hit_values)).alias("cache_hit_count"),
    )
    return out.withColumn("cache_hit_ratio", guarded_ratio(F.col("cache_hit_count"), F.col("request_count")))


def region_daily_errors(norm: DataFrame, error_threshold: int = DEFAULT_ERROR_THRESHOLD) -> DataFrame:
    """Requests, errors and error rate per region-day."""
    out = norm.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(is_error(F.col("status"), error_threshold)).alias("error_count"),
    )
    return out.withColumn("error_rate", guarded_ratio(F.col("error_count"), F.col("request_count")))


def region_daily_latency(norm: DataFrame, percentiles: str = "exact", accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """p50, p95, p99 and mean latency per region-day; mean is always exact."""
    cols = ["edge_region", "dt", *PERCENTILE_COLUMNS, "latency_avg_ms"]
    if percentiles == "exact":
        hist = norm.groupBy(*GROUP_KEYS, LATENCY).agg(
            F.count(F.lit(1)).alias("requests"),
            F.lit(0).cast("long").alias("bytes_sum"),
            F.lit(0).cast("long").alias("hits"),
            F.lit(0).cast("long").alias("errors"),
        )
        return summarize_histogram(hist, GROUP_KEYS).select(*cols)
    lat = F.col(LATENCY)
    out = norm.groupBy(*GROUP_KEYS).agg(
        F.percentile_approx(lat, list(PERCENTILES), accuracy).alias("__pcts"),
        F.count(lat).alias("__n"),
        F.sum(lat.cast("long")).alias("__sum"),
    )
    return out.select(
        "edge_region",
        "dt",
        *[F.col("__pcts")[i].cast("double").alias(n) for i, n in enumerate(PERCENTILE_COLUMNS)],
        F.try_divide(F.col("__sum").cast("double"), F.col("__n").cast("double")).alias("latency_avg_ms"),
    )


def rollup_histogram(hist: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Re-key a histogram to coarser groups (for example ISO weeks, or none at all).

    Summing counts per (keys, latency) keeps the percentiles of the coarser
    groups exact; percentiles are never averaged.
    """
    return hist.groupBy(*keys, LATENCY).agg(
        F.sum("requests").alias("requests"),
        F.sum("bytes_sum").alias("bytes_sum"),
        F.sum("hits").alias("hits"),
        F.sum("errors").alias("errors"),
    )


def region_weekly_metrics(
    norm: DataFrame,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
) -> DataFrame:
    """Region metrics per ISO week (weeks start on Monday), exact percentiles."""
    daily = latency_histogram(norm, GROUP_KEYS, hit_values, error_threshold)
    week = F.date_trunc("week", F.col("dt").try_cast("date")).cast("date").cast("string")
    weekly = rollup_histogram(daily, ("edge_region", week.alias("week_start")))
    out = with_ratios(summarize_histogram(weekly, ("edge_region", "week_start")))
    return out.select(
        "edge_region",
        "week_start",
        *[f.name for f in REGION_DAY_SCHEMA.fields if f.name not in ("edge_region", "dt")],
    )


# Latency objective (ms) used by the default SLO report.
LATENCY_OBJECTIVE_MS = 200


def region_latency_slo(norm: DataFrame, objective_ms: int = LATENCY_OBJECTIVE_MS) -> DataFrame:
    """Per region-day: requests with a latency, those within ``objective_ms``,
    and the attained share (NULL when the group has no latency)."""
    lat = F.col(LATENCY)
    out = norm.groupBy(*GROUP_KEYS).agg(
        F.count(lat).alias("latency_requests"),
        F.count_if(lat <= F.lit(objective_ms)).alias("within_objective"),
    )
    return out.withColumn(
        "attainment", F.try_divide(F.col("within_objective").cast("double"), F.col("latency_requests").cast("double"))
    )


def region_hourly_peaks(norm: DataFrame) -> DataFrame:
    """Requests and exact p95 latency per region, UTC event day and hour.

    Hours come from the event time (rows without a readable time are left
    out), computed arithmetically so the session time zone cannot shift them.
    Percentiles go through the same histogram plan as the daily metrics.
    """
    ts = F.col("event_ts")
    timed = keep_rows(
        norm,
        ts.isNotNull(),
        [
            F.col("edge_region"),
            utc_day(ts).alias("event_day"),
            F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int").alias("hour"),
            F.col(LATENCY),
            F.col("bytes"),
            F.col("cache_status"),
            F.col("status"),
        ],
    )
    keys = ("edge_region", "event_day", "hour")
    hist = latency_histogram(timed, keys)
    out = summarize_histogram(hist, keys, (0.95,), ("latency_p95_ms",))
    return out.select(*keys, "request_count", "latency_p95_ms")
