"""Scans of the dimension, the published region-day table and run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepulse.schemas import DIMENSION_SCHEMA, ENRICHED_SCHEMA, RUN_HISTORY_SCHEMA, column_names


def read_dimension(spark: SparkSession, path: str | None, fmt: str = "json") -> DataFrame | None:
    """The region dimension with its fixed schema, or None when unconfigured.

    An empty or missing path means "no dimension", so enrichment adds NULLs.
    """
    if not path:
        return None
    return spark.read.format(fmt).schema(DIMENSION_SCHEMA).load(path)


def read_published(
    spark: SparkSession,
    path: str,
    start_day: str | None = None,
    end_day: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The published region-day table, optionally for a day range.

    Declaring the schema keeps ``dt`` and ``edge_region`` as text when they are
    partition directories. The range is a filter on ``dt``: on a ``dt=``
    partitioned table it prunes directories (``PartitionFilters``), on plain
    files it is pushed to the scan (``PushedFilters``).
    """
    df = spark.read.format(fmt).schema(ENRICHED_SCHEMA).load(path)
    if start_day is not None or end_day is not None:
        if start_day is None or end_day is None:
            raise ValueError("give both start_day and end_day, or neither")
        df = df.where(F.col("dt").between(F.lit(start_day), F.lit(end_day)))
    return df.select(*column_names(ENRICHED_SCHEMA))


def read_run_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored run records with their fixed schema.

    For JSON run logs written by the daily job (``run_id=<id>/`` directories)
    the ``run_id`` comes from the record itself and the directory agrees.
    """
    return spark.read.format(fmt).schema(RUN_HISTORY_SCHEMA).load(path)
