"""Run the daily job: ``spark-submit -m edgepulse`` or ``python -m edgepulse``.

Arguments map one to one onto ``DailyJobConfig``; the Spark session comes from
``spark-submit`` (or a local session when run with plain Python).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from edgepulse.plans.daily import DailyJobConfig, run_daily_job
from edgepulse.plans.publish import SAVE_MODES


def parse_args(argv: list[str]) -> DailyJobConfig:
    p = argparse.ArgumentParser(prog="edgepulse", description="CDN access logs to the region-day table.")
    p.add_argument("--input", required=True, help="raw log root (json) or typed log path")
    p.add_argument("--output", required=True, help="published table path")
    p.add_argument("--metrics", help="run-record log path (required unless --no-metrics)")
    p.add_argument("--no-metrics", action="store_true", help="do not append a run record")
    p.add_argument("--input-format", default="json")
    p.add_argument("--dimension", help="region dimension path; omit for none")
    p.add_argument("--dimension-format", default="json")
    p.add_argument("--start-day", help="first directory day of a rerun (yyyy-MM-dd)")
    p.add_argument("--end-day", help="last directory day of a rerun (yyyy-MM-dd)")
    p.add_argument("--save-mode", choices=SAVE_MODES, default="overwrite",
                   help="append: add the rows and replace nothing; errorifexists: refuse an existing table")
    p.add_argument("--output-format", default="parquet")
    layout = p.add_mutually_exclusive_group()
    layout.add_argument("--partition-column", action="append", help="partition the table by this column (repeatable)")
    layout.add_argument("--flat", action="store_true", help="write an unpartitioned table")
    p.add_argument("--write-tasks", type=int)
    p.add_argument("--error-threshold", type=int, default=400)
    p.add_argument("--hit-value", action="append", help="cache status counted as a hit (repeatable)")
    p.add_argument("--on-corrupt", choices=("drop", "keep"), default="drop",
                   help="keep: count JSON objects with mistyped fields (set to NULL) in the metrics")
    a = p.parse_args(argv)
    kw = {}
    if a.hit_value:
        kw["hit_values"] = tuple(a.hit_value)
    if a.flat or a.partition_column:
        kw["partition_columns"] = tuple(a.partition_column or ())
    return DailyJobConfig(
        input_path=a.input,
        output_path=a.output,
        metrics_path=a.metrics,
        metrics_enabled=not a.no_metrics,
        input_format=a.input_format,
        dimension_path=a.dimension,
        dimension_format=a.dimension_format,
        start_day=a.start_day,
        end_day=a.end_day,
        save_mode=a.save_mode,
        output_format=a.output_format,
        write_tasks=a.write_tasks,
        error_threshold=a.error_threshold,
        on_corrupt=a.on_corrupt,
        **kw,
    )


def main(argv: list[str] | None = None) -> int:
    config = parse_args(sys.argv[1:] if argv is None else argv)
    config.validate()
    spark = SparkSession.builder.appName("edgepulse-daily").getOrCreate()
    result = run_daily_job(spark, config)
    print(result.record.asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
