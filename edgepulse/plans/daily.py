"""The daily job: raw access logs to the published region-day table plus one
run record.

Plan (one scan of the raw logs per run):

1. validate the configuration before any Spark work;
2. read raw JSON Lines (or a typed format) and parse every non-blank line;
3. one aggregation keyed by (line kind, edge_region, dt, latency) yields a small
   histogram holding everything the run needs: the corrupt-line count, the
   region-day metrics and the whole-input health figures. It is persisted,
   because both the table write and the run record read it;
4. region-day metrics from the histogram, enriched with the dimension, are
   clustered by the write keys and written; the rows are counted as they are written;
5. the run record is built from those counts and the persisted histogram, and appended.

A failure before step 5 raises and leaves no run record. With the default save
mode, rerunning with the same inputs rewrites the same partitions, so a rerun
after a failed attempt leaves the table as if the job ran once.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from edgepulse.functions.jsonlines import parse_struct, parsed_fields, text_screen
from edgepulse.functions.measures import DEFAULT_ERROR_THRESHOLD, DEFAULT_HIT_VALUES, is_cache_hit, is_error
from edgepulse.functions.timeparse import day_key, event_time
from edgepulse.operators.enrich import BROADCAST_ROW_LIMIT, enrich_with_regions
from edgepulse.operators.health import combine_rows, health_from_histogram
from edgepulse.operators.rollup import GROUP_KEYS, LATENCY, with_ratios, summarize_histogram
from edgepulse.plans.publish import DEFAULT_PARTITION_COLUMNS, SAVE_MODES, append_run_record, publish_table
from edgepulse.schemas import ENRICHED_SCHEMA, REGION_DAY_SCHEMA, RUN_RECORD_SCHEMA, conform
from edgepulse.sources.rawlogs import read_raw_lines, read_typed_logs
from edgepulse.sources.tables import read_dimension

RUN_TIME_FORMAT = "%Y-%m-%dT%H:%M:%S.%f+00:00"


@dataclass(frozen=True)
class DailyJobConfig:
    """Parameters of one run. Paths are URIs any Hadoop file system accepts.

    ``start_day``/``end_day`` restrict the run to those directory days and
    switch the write to dynamic overwrite. ``save_mode="append"`` adds the run's rows
    to the table and replaces nothing; ``"errorifexists"`` refuses an existing table.
    Without ``partition_columns`` the table is flat. ``on_corrupt="keep"`` counts lines
    that are one JSON object with mistyped fields (those fields NULL) in the
    metrics; they are still reported as corrupt. ``run_id``, ``started_at`` and
    ``finished_at`` pin the run identity and times (for replays and backfills);
    by default they come from the clock.
    """

    input_path: str
    output_path: str
    metrics_path: str | None = None
    metrics_enabled: bool = True
    input_format: str = "json"
    dimension_path: str | None = None
    dimension_format: str = "json"
    output_format: str = "parquet"
    save_mode: str = "overwrite"
    partition_columns: Sequence[str] = DEFAULT_PARTITION_COLUMNS
    write_tasks: int | None = None
    start_day: str | None = None
    end_day: str | None = None
    overwrite: str | None = None
    error_threshold: int = DEFAULT_ERROR_THRESHOLD
    hit_values: Sequence[str] = field(default=DEFAULT_HIT_VALUES)
    on_corrupt: str = "drop"
    join_strategy: str = "auto"
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT
    run_id: str | None = None
    started_at: str | None = None
    finished_at: str | None = None

    def validate(self) -> None:
        if not self.input_path:
            raise ValueError("input_path is required")
        if not self.output_path:
            raise ValueError("output_path is required")
        if self.metrics_enabled and not self.metrics_path:
            raise ValueError("metrics_path is required when metrics are enabled")
        if (self.start_day is None) != (self.end_day is None):
            raise ValueError("give both start_day and end_day, or neither")
        if self.save_mode not in SAVE_MODES:
            raise ValueError(f"save_mode must be one of {SAVE_MODES}, not {self.save_mode!r}")
        if self.save_mode == "overwrite" and self.overwrite_mode == "dynamic" and "dt" not in self.partition_columns:
            raise ValueError("a day-range run needs dt among the partition columns, or it would replace other days")
        if self.on_corrupt not in ON_CORRUPT:
            raise ValueError(f"on_corrupt must be one of {ON_CORRUPT}, not {self.on_corrupt!r}")

    @property
    def overwrite_mode(self) -> str:
        """A day-range run replaces only its partitions; a full run the table."""
        if self.overwrite:
            return self.overwrite
        return "dynamic" if self.start_day is not None else "static"


@dataclass(frozen=True)
class DailyJobResult:
    run_id: str
    output_path: str
    metrics_path: str | None
    record: Row


def new_run_id(now: _dt.datetime | None = None) -> str:
    """``yyyyMMddTHHmmssZ-`` and 8 hex digits."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"{now.strftime('%Y%m%dT%H%M%SZ')}-{uuid.uuid4().hex[:8]}"


# Kinds of non-blank lines, the first key of the run histogram.
VALID, PARTIAL, BROKEN = 0, 1, 2
ON_CORRUPT = ("drop", "keep")


def prepare_lines(lines: DataFrame) -> DataFrame:
    """Non-blank raw lines to the columns the histogram needs, with their kind.

    ``kind`` is VALID, PARTIAL (one JSON object with mistyped fields, which are
    NULL here) or BROKEN (anything else).
    """
    line = F.col("line")
    staged = lines.withColumns({"__parsed": parse_struct(line), "__screen": text_screen(line)})
    p = parsed_fields(line, F.col("__parsed"), F.col("__screen"))
    f = p["fields"]
    kind = F.when(~p["corrupt"], F.lit(VALID)).when(p["object"], F.lit(PARTIAL)).otherwise(F.lit(BROKEN))
    return staged.where(~p["blank"]).select(
        kind.alias("kind"),
        f["edge_region"].alias("edge_region"),
        f["timestamp"].alias("timestamp"),
        F.col("dt").alias("dir_dt"),
        f["status"].alias("status"),
        f["bytes"].alias("bytes"),
        f[LATENCY].alias(LATENCY),
        f["cache_status"].alias("cache_status"),
    )


def prepare_typed(logs: DataFrame) -> DataFrame:
    return logs.select(
        F.lit(VALID).alias("kind"),
        "edge_region",
        "timestamp",
        F.col("dt").alias("dir_dt"),
        "status",
        "bytes",
        LATENCY,
        "cache_status",
    )


def run_histogram(prepared: DataFrame, hit_values: Sequence[str], error_threshold: int) -> DataFrame:
    """Counts per (kind, edge_region, dt, latency) over all non-blank input.

    Corrupt lines fall in buckets of their own. The key includes the latency,
    so a hot region-day is spread over many reducers.
    """
    ts = event_time(F.col("timestamp"))
    staged = prepared.select(
        "kind",
        "edge_region",
        day_key(F.col("dir_dt"), ts).alias("dt"),
        LATENCY,
        F.coalesce(F.col("bytes"), F.lit(0).cast("long")).alias("bytes"),
        is_cache_hit(F.col("cache_status"), hit_values).alias("hit"),
        is_error(F.col("status"), error_threshold).alias("err"),
    )
    return staged.groupBy("kind", *GROUP_KEYS, LATENCY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes_sum"),
        F.count_if(F.col("hit")).alias("hits"),
        F.count_if(F.col("err")).alias("errors"),
    )


def valid_histogram(hist: DataFrame, on_corrupt: str = "drop") -> DataFrame:
    """Rows with a region that count in the metrics: what the normalized log
    would aggregate to. ``on_corrupt="keep"`` also counts partly valid objects,
    with their mistyped fields NULL."""
    if on_corrupt not in ON_CORRUPT:
        raise ValueError(f"on_corrupt must be one of {ON_CORRUPT}, not {on_corrupt!r}")
    kinds = [VALID] if on_corrupt == "drop" else [VALID, PARTIAL]
    return hist.where(F.col("kind").isin(kinds) & F.col("edge_region").isNotNull()).drop("kind")


def _iso(ts: _dt.datetime) -> str:
    return ts.astimezone(_dt.timezone.utc).strftime(RUN_TIME_FORMAT)


def run_daily_job(spark: SparkSession, config: DailyJobConfig) -> DailyJobResult:
    """Run the daily job end to end; see the module docstring for the plan."""
    config.validate()
    started = _dt.datetime.now(_dt.timezone.utc)
    run_id = config.run_id or new_run_id(started)

    if config.input_format == "json":
        lines = read_raw_lines(spark, config.input_path, config.start_day, config.end_day)
        prepared = prepare_lines(lines)
    else:
        logs = read_typed_logs(spark, config.input_path, config.input_format, config.start_day, config.end_day)
        prepared = prepare_typed(logs)

    hist = run_histogram(prepared, config.hit_values, config.error_threshold)
    hist = hist.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = valid_histogram(hist, config.on_corrupt)
        metrics = conform(with_ratios(summarize_histogram(valid, GROUP_KEYS)), REGION_DAY_SCHEMA)
        dim = read_dimension(spark, config.dimension_path, config.dimension_format)
        enriched = enrich_with_regions(metrics, dim, config.join_strategy, config.broadcast_row_limit)
        written = Observation("published rows")
        publish_table(
            conform(enriched, ENRICHED_SCHEMA),
            config.output_path,
            config.partition_columns,
            config.output_format,
            config.save_mode,
            config.overwrite_mode,
            config.write_tasks,
            written,
        )
        finished = _dt.datetime.now(_dt.timezone.utc)

        if config.started_at and config.finished_at:
            started = _dt.datetime.fromisoformat(config.started_at)
            finished = _dt.datetime.fromisoformat(config.finished_at)
        record = build_run_record(
            hist,
            written.get,
            run_id=run_id,
            on_corrupt=config.on_corrupt,
            started_at=config.started_at or _iso(started),
            finished_at=config.finished_at or _iso(finished),
            duration_seconds=round((finished - started).total_seconds(), 3),
            input_path=config.input_path,
            output_path=config.output_path,
            spark_app_id=spark.conf.get("spark.app.id", None),
        )
        row = record.first()
        record_df = spark.createDataFrame([row], RUN_RECORD_SCHEMA)
        append_run_record(record_df, config.metrics_path or "", config.metrics_enabled)
    finally:
        hist.unpersist()
    return DailyJobResult(run_id, config.output_path, config.metrics_path if config.metrics_enabled else None, row)


def build_run_record(
    hist: DataFrame,
    written: Mapping[str, int],
    run_id: str,
    on_corrupt: str = "drop",
    started_at: str | None = None,
    finished_at: str | None = None,
    duration_seconds: float | None = None,
    input_path: str | None = None,
    output_path: str | None = None,
    spark_app_id: str | None = None,
) -> DataFrame:
    """The one-row run record from the run histogram and the counts of the write.

    ``rows_read``: normalized rows; ``corrupt_rows``: corrupt lines (kept or not);
    ``distinct_regions``: distinct non-null regions. From ``written``, as observed by
    ``publish_table``: ``output_rows``, the region-day rows, and ``rows_written``, the
    requests they stand for.
    """
    corrupt = hist.agg(
        F.coalesce(F.sum(F.when(F.col("kind") != F.lit(VALID), F.col("requests"))), F.lit(0))
        .cast("long")
        .alias("corrupt_rows")
    )
    valid = valid_histogram(hist, on_corrupt)
    regions = valid.agg(F.count_distinct("edge_region").alias("distinct_regions"))
    row = combine_rows(health_from_histogram(valid), regions, corrupt)
    return row.select(
        F.lit(run_id).alias("run_id"),
        "rows_read",
        *[F.lit(written[name]).cast("long").alias(name) for name in ("rows_written", "output_rows")],
        "corrupt_rows",
        "distinct_regions",
        "global_cache_hit_ratio",
        "global_error_rate",
        "global_latency_p95_ms",
        F.lit("success").alias("status"),
        F.lit(duration_seconds).cast("double").alias("duration_seconds"),
        F.lit(started_at).cast("string").alias("started_at"),
        F.lit(finished_at).cast("string").alias("finished_at"),
        F.lit(input_path).cast("string").alias("input_path"),
        F.lit(output_path).cast("string").alias("output_path"),
        F.lit(spark_app_id).cast("string").alias("spark_app_id"),
        F.lit(None).cast("map<string,string>").alias("extra"),
    )
