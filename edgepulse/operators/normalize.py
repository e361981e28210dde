"""Normalization of access-log rows and request classification."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.functions.measures import (
    DEFAULT_ERROR_THRESHOLD,
    DEFAULT_HIT_VALUES,
    error_flag,
    hit_flag,
)
from edgepulse.functions.timeparse import day_key, event_time
from edgepulse.schemas import LOG_FIELDS, NORMALIZED_COLUMNS


def normalize_logs(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed log rows to normalized rows.

    * ``event_ts``: ISO-8601 event time (no zone means UTC), NULL if unreadable;
    * ``dt``: the directory day if present, else the event's UTC day, else NULL;
    * ``bytes``: NULL becomes 0;
    * rows without ``edge_region`` are dropped ('' is kept).

    The region filter is applied first so it reaches the scan as a pushed
    filter. ``keep`` names extra input columns to carry in front (line ids).
    """
    directory_dt = F.col("dt") if "dt" in df.columns else F.lit(None).cast("string")
    ts = event_time(F.col("timestamp"))
    cols = [F.col(c) for c in keep]
    for name, dtype in LOG_FIELDS:
        col = F.col(name) if df.schema[name].dataType == dtype else F.col(name).try_cast(dtype)
        if name == "bytes":
            col = F.coalesce(col, F.lit(0).cast("long"))
        cols.append(col.alias(name))
    staged = df.where(F.col("edge_region").isNotNull()).select(*cols, ts.alias("event_ts"), directory_dt.cast("string").alias("__dir_dt"))
    return staged.select(
        *[F.col(c) for c in keep],
        *[F.col(c) for c in NORMALIZED_COLUMNS if c not in ("dt",)],
        day_key(F.col("__dir_dt"), F.col("event_ts")).alias("dt"),
    )


def classify_requests(
    df: DataFrame,
    hit_values: Iterable[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
) -> DataFrame:
    """Mark each normalized request as cache hit and as error (never NULL)."""
    return df.select(
        "request_id",
        "edge_region",
        "dt",
        "status",
        "cache_status",
        hit_flag(F.col("cache_status"), hit_values).alias("is_hit"),
        error_flag(F.col("status"), error_threshold).alias("is_error"),
    )
