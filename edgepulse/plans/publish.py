"""Sinks: the published region-day table and the run-record log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# Files of an unpartitioned table, at most.
DEFAULT_FLAT_FILES = 8
DEFAULT_PARTITION_COLUMNS = ("dt", "edge_region")
SAVE_MODES = ("overwrite", "append", "errorifexists")


def cluster_for_write(df: DataFrame, partition_columns: Sequence[str], write_tasks: int | None = None) -> DataFrame:
    """Lay rows out so the writer makes few, whole files.

    With partition columns, hash them into ``write_tasks`` tasks (by default as
    many as the session's shuffles have): each directory's rows sit in one task,
    so each directory gets one file. Without them, ``write_tasks`` (by default 8)
    caps the file count; the finished rows are dealt out anew, so that the work
    before them keeps its own parallelism.
    """
    if write_tasks is not None and write_tasks < 1:
        raise ValueError("write_tasks must be at least 1")
    if partition_columns:
        tasks = write_tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(tasks, *partition_columns)
    return df.repartition(write_tasks or DEFAULT_FLAT_FILES)


def publish_table(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str] = DEFAULT_PARTITION_COLUMNS,
    fmt: str = "parquet",
    mode: str = "overwrite",
    overwrite: str = "static",
    write_tasks: int | None = None,
    written: Observation | None = None,
) -> str:
    """Write region-day rows to ``path`` and return the path.

    ``overwrite="static"`` replaces the whole table (a full rebuild).
    ``overwrite="dynamic"`` replaces only the partitions present in ``df`` and
    keeps every other partition (a rerun of some days). Both are idempotent: a
    rerun after a failed attempt leaves the table as if written once. With
    ``mode="append"`` rows are added and nothing is replaced, so a repeated run adds them
    again.

    ``written`` observes the rows as the last tasks write them: ``output_rows`` and
    ``rows_written``, the requests they stand for.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
    if not path:
        raise ValueError("an output path is required")
    if overwrite not in ("static", "dynamic"):
        raise ValueError(f"overwrite must be 'static' or 'dynamic', not {overwrite!r}")
    if overwrite == "dynamic" and mode == "overwrite" and not partition_columns:
        raise ValueError("a dynamic overwrite needs partition columns; without them it would replace the whole table")
    laid_out = cluster_for_write(df, partition_columns, write_tasks)
    if written is not None:
        requests = F.coalesce(F.sum("request_count"), F.lit(0)).cast("long").alias("rows_written")
        laid_out = laid_out.observe(written, F.count(F.lit(1)).alias("output_rows"), requests)
    writer = laid_out.write.mode(mode).format(fmt).option("partitionOverwriteMode", overwrite)
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.save(path)
    return path


def append_run_record(record: DataFrame, metrics_path: str, enabled: bool = True) -> str | None:
    """Append the one-row run record as JSON under ``run_id=<id>/``.

    NULL fields are written as explicit nulls. Returns the record's directory,
    or None when metrics are disabled (nothing is written).
    """
    if not enabled:
        return None
    if not metrics_path:
        raise ValueError("a metrics path is required when metrics are enabled")
    (
        record.coalesce(1)
        .write.mode("append")
        .option("ignoreNullFields", "false")
        .partitionBy("run_id")
        .json(metrics_path)
    )
    return metrics_path
