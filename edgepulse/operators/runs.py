"""Queries over the stored run records of the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepulse.functions.timeparse import instant
from edgepulse.schemas import RUN_HISTORY_SCHEMA

# Every stored column except the free-form ``extra`` map (maps cannot be
# compared, and ``extra`` carries no run fact).
RUN_COLUMNS = tuple(f.name for f in RUN_HISTORY_SCHEMA.fields if f.name != "extra")


def run_history_table(history: DataFrame) -> DataFrame:
    """Distinct run records with ``started_ts``/``finished_ts`` as instants.

    Records written twice collapse (partial aggregation keeps this cheap).
    """
    return (
        history.select(*RUN_COLUMNS)
        .distinct()
        .withColumns(
            {
                "started_ts": instant(F.col("started_at")),
                "finished_ts": instant(F.col("finished_at")),
            }
        )
    )


def latest_run_per_output(history: DataFrame) -> DataFrame:
    """The most recent run of each output path (latest start, then greatest id)."""
    runs = run_history_table(history)
    picked = F.struct("run_id", "started_at", "rows_read", "rows_written", "corrupt_rows")
    order = F.struct(F.col("started_ts"), F.col("run_id"))
    out = runs.groupBy("output_path").agg(F.max_by(picked, order).alias("r"))
    return out.select("output_path", "r.run_id", "r.started_at", "r.rows_read", "r.rows_written", "r.corrupt_rows")


def run_health_checks(history: DataFrame) -> DataFrame:
    """Runs whose record shows corrupt lines or written requests != rows read."""
    runs = history.select(*RUN_COLUMNS).distinct()
    mismatch = F.coalesce(F.col("rows_written") != F.col("rows_read"), F.lit(False))
    corrupt = F.coalesce(F.col("corrupt_rows") > 0, F.lit(False))
    return runs.where(mismatch | corrupt).select(
        "run_id",
        "output_path",
        "rows_read",
        "rows_written",
        "corrupt_rows",
        mismatch.alias("count_mismatch"),
        corrupt.alias("has_corrupt"),
    )
