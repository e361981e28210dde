"""Scans of access logs: raw JSON Lines file trees and typed columnar files.

Raw layout: ``<root>/dt=yyyy-MM-dd/<file>`` for files delivered into a day
directory or into folders below it (``dt=…/hour=…/<file>``), and files anywhere else under ``<root>`` for flat deliveries. The
directory day is taken from each file's own path, not from Spark's partition
discovery: discovery silently drops files that sit beside ``dt=`` directories,
and it would type the day as a date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepulse.schemas import TYPED_LOG_SCHEMA

# Directory day of a file path: the nearest ``dt=yyyy-MM-dd`` directory above it.
DAY_DIRECTORY_PATTERN = r".*/dt=(\d{4}-\d{2}-\d{2})/"


def directory_day(path: Column) -> Column:
    """``yyyy-MM-dd`` of the ``dt=`` directory above the file, at any depth, else NULL."""
    day = F.regexp_extract(path, DAY_DIRECTORY_PATTERN, 1)
    return F.when(day != F.lit(""), day)


def day_range(start_day: str, end_day: str) -> list[str]:
    """Every ``yyyy-MM-dd`` from ``start_day`` to ``end_day`` inclusive."""
    start = _dt.date.fromisoformat(start_day)
    end = _dt.date.fromisoformat(end_day)
    if end < start:
        raise ValueError(f"end_day {end_day} is before start_day {start_day}")
    return [(start + _dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def day_directories_glob(root: str, start_day: str, end_day: str) -> str:
    """One glob naming only the day directories of the range under ``root``."""
    days = day_range(start_day, end_day)
    return f"{root.rstrip('/')}/dt={{{','.join(days)}}}"


def _empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_name string, line string, dt string")


def _exists(spark: SparkSession, path: str) -> bool:
    """True when the path, or anything matching it as a glob, exists in its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(target))


def read_raw_lines(
    spark: SparkSession,
    root: str,
    start_day: str | None = None,
    end_day: str | None = None,
) -> DataFrame:
    """Raw JSON Lines under ``root`` as ``(file_name, line, dt)``.

    With ``start_day``/``end_day`` only the ``dt=`` directories of that range
    are listed and read (a glob over the day directories), so a rerun of a few
    days never lists or scans the rest of the tree; flat files are excluded.
    Without a range every file under ``root`` is read. A range without any
    directory gives no rows; a root that does not exist is an error.
    """
    if (start_day is None) != (end_day is None):
        raise ValueError("give both start_day and end_day, or neither")
    reader = spark.read.option("recursiveFileLookup", "true")
    if start_day is not None:
        path = day_directories_glob(root, start_day, end_day)
        try:
            df = reader.text(path)
        except Exception as exc:  # a range with no directory at all
            if ("PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)) and _exists(spark, root):
                return _empty_lines(spark)
            raise
    else:
        df = reader.text(root)
    path_col = F.col("_metadata.file_path")
    out = df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
        directory_day(path_col).alias("dt"),
    )
    if start_day is not None:
        out = out.where(F.col("dt").between(F.lit(start_day), F.lit(end_day)))
    return out


def read_typed_logs(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    start_day: str | None = None,
    end_day: str | None = None,
) -> DataFrame:
    """Access logs delivered in a typed format, read with the fixed schema.

    ``dt`` is the directory day as text: from ``dt=`` partition directories, or
    a ``dt`` column stored in the files, NULL for flat files. A day range is a
    filter on ``dt``; on a partitioned layout it prunes directories, on a flat
    Parquet file it becomes a pushed-down row-group filter.
    """
    df = spark.read.format(fmt).schema(TYPED_LOG_SCHEMA).load(path)
    if start_day is not None or end_day is not None:
        if start_day is None or end_day is None:
            raise ValueError("give both start_day and end_day, or neither")
        df = df.where(F.col("dt").between(F.lit(start_day), F.lit(end_day)))
    return df
