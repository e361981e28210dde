"""Audit of the published region-day table against the logs it came from."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgepulse.functions.measures import DEFAULT_ERROR_THRESHOLD, DEFAULT_HIT_VALUES, is_cache_hit, is_error

FIGURES = ("request_count", "bytes_served", "cache_hit_count", "error_count")


def _partition_region() -> Column:
    """The region as a partitioned table reads it back: '' and NULL are one partition."""
    return F.nullif(F.col("edge_region"), F.lit("")).alias("edge_region")


def region_day_totals(
    norm: DataFrame,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
) -> DataFrame:
    """Requests, bytes, hits and errors per published partition, from normalized logs."""
    return norm.groupBy(_partition_region(), "dt").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes_served"),
        F.count_if(is_cache_hit(F.col("cache_status"), hit_values)).alias("cache_hit_count"),
        F.count_if(is_error(F.col("status"), error_threshold)).alias("error_count"),
    )


def published_table_audit(
    norm: DataFrame,
    published: DataFrame,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
) -> DataFrame:
    """Region-days whose published figures don't match the logs, with the finding.

    ``missing``: logged but not published; ``no_logs``: published but not logged;
    ``outdated``: both, with a difference in requests, bytes, hits or errors. Region-days that
    agree give no row. Published rows of one partition (left by appended runs) are added up.

    Both sides are aggregated before they meet, so the join handles region-days, not
    requests. It is null-safe: rows without a day are compared with each other, not lost.
    """
    logged = region_day_totals(norm, hit_values, error_threshold).alias("logged")
    stored = published.groupBy(_partition_region(), "dt").agg(*[F.sum(c).alias(c) for c in FIGURES]).alias("stored")
    left, right = (lambda c: F.col(f"logged.{c}")), (lambda c: F.col(f"stored.{c}"))
    same_partition = left("edge_region").eqNullSafe(right("edge_region")) & left("dt").eqNullSafe(right("dt"))
    differs = F.lit(False)
    for c in FIGURES:
        differs = differs | ~left(c).eqNullSafe(right(c))
    # Counts are never NULL on a side that has a row.
    finding = (
        F.when(right("request_count").isNull(), "missing")
        .when(left("request_count").isNull(), "no_logs")
        .when(differs, "outdated")
    )
    compared = logged.join(stored, same_partition, "full").select(
        F.coalesce(left("edge_region"), right("edge_region")).alias("edge_region"),
        F.coalesce(left("dt"), right("dt")).alias("dt"),
        finding.alias("finding"),
        left("request_count").alias("logged_requests"),
        right("request_count").alias("published_requests"),
        left("bytes_served").alias("logged_bytes"),
        right("bytes_served").alias("published_bytes"),
    )
    return compared.where(F.col("finding").isNotNull())
