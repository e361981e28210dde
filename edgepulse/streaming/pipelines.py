"""Structured Streaming versions of ingest and the region-day rollups.

Every stream checkpoints its progress (and state) under a caller-given
checkpoint location, and every sink is idempotent per micro-batch: a batch
writes into its own ``batch_id=<n>`` directory with overwrite, so a batch
replayed after a failure or restart replaces its own earlier output instead
of adding to it.

* ``run_json_ingest``: raw line records to normalized rows, with a per-batch
  corrupt-line tally. Stateless.
* ``run_dedup_ingest``: the same rows, but every record once, however often and
  however late exporters deliver it.
* ``run_histogram_stream``: the latency histogram of the batch rollups kept as
  Spark streaming state, all rows kept however late; each batch appends the
  new values of the keys it changed (update mode), and readers take the latest
  value per key. Region-day metrics and whole-input health are derived from
  it exactly as in batch.
* ``run_closed_day_stream``: an event-time watermark closes UTC days; a closed
  (region, day) histogram is emitted once (append mode), summarized and
  written, and rows later than the watermark are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from edgepulse.functions.measures import DEFAULT_ERROR_THRESHOLD, DEFAULT_HIT_VALUES
from edgepulse.functions.selection import keep_rows
from edgepulse.functions.timeparse import utc_day
from edgepulse.operators import parsing
from edgepulse.operators.enrich import enrich_with_regions
from edgepulse.operators.health import health_from_histogram
from edgepulse.operators.normalize import normalize_logs
from edgepulse.operators.rollup import GROUP_KEYS, LATENCY, with_ratios, latency_histogram, summarize_histogram
from edgepulse.plans.publish import publish_table
from edgepulse.schemas import ENRICHED_SCHEMA, NORMALIZED_COLUMNS, REGION_DAY_SCHEMA, TYPED_LOG_SCHEMA, conform

LINE_RECORD_SCHEMA = "file_name string, line_number bigint, line string, dt string"

BATCH_COLUMN = "batch_id"


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _run(writer, checkpoint_path: str, trigger: str | None = None) -> StreamingQuery | None:
    """Start the stream.

    ``trigger=None`` processes everything available, then stops (a scheduled
    catch-up run); it waits and raises if the stream failed. A processing-time
    interval such as ``"1 minute"`` keeps the stream running and returns its
    handle.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger is not None:
        return writer.trigger(processingTime=trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return None


def read_stream(
    spark: SparkSession, source_path: str, schema, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_path)


# --- ingest --------------------------------------------------------------------


def run_json_ingest(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> StreamingQuery | None:
    """Raw line records (file_name, line_number, line, dt) to normalized rows.

    Writes ``<output>/rows/batch_id=<n>/`` (valid lines with a region,
    normalized) and ``<output>/quality/batch_id=<n>/`` (lines, blank, corrupt
    and valid counts of the batch). Replayed batches overwrite their own
    directories, so each line lands exactly once.
    """
    lines = read_stream(spark, source_path, LINE_RECORD_SCHEMA, fmt, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = parsing.valid_log_lines(batch)
            rows = normalize_logs(valid, keep=("file_name", "line_number"))
            rows.write.mode("overwrite").parquet(_batch_dir(f"{output_path}/rows", batch_id))
            tally = parsing.corrupt_tally(batch).agg(
                *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (
                    "lines", "blank_lines", "corrupt_lines", "valid_lines")]
            )
            tally.write.mode("overwrite").parquet(_batch_dir(f"{output_path}/quality", batch_id))
        finally:
            batch.unpersist()

    return _run(lines.writeStream.foreachBatch(write_batch), checkpoint_path, trigger)


def read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    """The normalized rows written by ``run_json_ingest``."""
    df = spark.read.parquet(f"{output_path}/rows")
    return df.drop(BATCH_COLUMN)


def read_ingest_quality(spark: SparkSession, output_path: str) -> DataFrame:
    """Per-batch line tallies written by ``run_json_ingest``."""
    return spark.read.parquet(f"{output_path}/quality")


RECORD_HASH = "record_hash"


def run_dedup_ingest(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> StreamingQuery | None:
    """Raw line records to normalized rows, each distinct record once.

    Records are the same when all normalized columns are equal (NULL equals NULL), wherever
    and whenever they were delivered; rows that only share a request id all stay. No record is
    dropped for being late or for an unreadable time, so the stream's state remembers every
    record it has seen, as 32 bytes each plus its day. The state survives restarts. It grows
    with the table: set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
    provider to keep it on disk, and ``spark.sql.shuffle.partitions`` for its final size
    before the first run.
    """
    lines = read_stream(spark, source_path, LINE_RECORD_SCHEMA, fmt, max_files_per_trigger)
    rows = normalize_logs(parsing.valid_log_lines(lines))
    # event_ts follows from timestamp. Explicit nulls keep a missing field apart from others.
    record = F.to_json(F.struct(*[c for c in NORMALIZED_COLUMNS if c != "event_ts"]), {"ignoreNullFields": "false"})
    once = rows.withColumn(RECORD_HASH, F.unhex(F.sha2(record, 256))).dropDuplicates(["dt", RECORD_HASH])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.drop(RECORD_HASH).write.mode("overwrite").parquet(_batch_dir(output_path, batch_id))

    return _run(once.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint_path, trigger)


# --- region-day state, all rows kept -----------------------------------------------


HISTOGRAM_KEYS = (*GROUP_KEYS, LATENCY)


def run_histogram_stream(
    spark: SparkSession,
    source_path: str,
    state_table: str,
    checkpoint_path: str,
    fmt: str = "parquet",
    hit_values: Sequence[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> StreamingQuery | None:
    """Maintain the (edge_region, dt, latency) histogram of a log stream.

    The counts live in Spark's checkpointed state store (update mode); each
    batch appends the changed keys' new totals under ``batch_id=<n>``. The
    number of state partitions is fixed by ``spark.sql.shuffle.partitions`` when
    the checkpoint is first created, so size it for the stream's lifetime.
    """
    logs = read_stream(spark, source_path, TYPED_LOG_SCHEMA, fmt, max_files_per_trigger)
    hist = latency_histogram(normalize_logs(logs), GROUP_KEYS, hit_values, error_threshold)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(state_table, batch_id))

    return _run(hist.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint_path, trigger)


def _snapshot_root(state_table: str) -> str:
    return f"{state_table.rstrip('/')}.snapshots"


def _latest_snapshot(spark: SparkSession, state_table: str) -> int | None:
    """Highest batch id folded into a committed snapshot of ``state_table``.

    Snapshot directories appear only when their write job commits, so a
    snapshot interrupted mid-write is never picked up.
    """
    try:
        snapshots = spark.read.parquet(_snapshot_root(state_table))
    except AnalysisException:
        return None
    return snapshots.agg(F.max("upto")).first()[0]


def _latest_per_key(log: DataFrame) -> DataFrame:
    values = F.struct("requests", "bytes_sum", "hits", "errors")
    latest = log.groupBy(*HISTOGRAM_KEYS).agg(F.max_by(values, F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*HISTOGRAM_KEYS, "v.requests", "v.bytes_sum", "v.hits", "v.errors")


def read_histogram_state(spark: SparkSession, state_table: str) -> DataFrame:
    """Latest totals per histogram key: the row of the highest batch id.

    When a snapshot exists (``compact_histogram_state``), only the newest
    snapshot and the batches after it are read; the filter on ``batch_id``
    prunes the older batch directories.
    """
    log = spark.read.parquet(state_table)
    upto = _latest_snapshot(spark, state_table)
    if upto is not None:
        base = spark.read.parquet(f"{_snapshot_root(state_table)}/upto={upto}").withColumn(
            BATCH_COLUMN, F.lit(upto)
        )
        log = base.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(upto)))
    return _latest_per_key(log)


def compact_histogram_state(spark: SparkSession, state_table: str) -> int | None:
    """Fold every batch written so far into one snapshot; returns its batch id.

    Readers switch to the snapshot plus later batches, so their cost stops
    growing with the stream's age. Nothing is deleted: the batch directories
    stay for the stream's own replay and for a retention policy to expire.
    """
    log = spark.read.parquet(state_table)
    upto = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    latest = read_histogram_state(spark, state_table)
    current = _latest_snapshot(spark, state_table)
    if current is not None and current >= upto:
        return current
    latest.write.mode("overwrite").parquet(f"{_snapshot_root(state_table)}/upto={upto}")
    return upto


def metrics_from_state(spark: SparkSession, state_table: str) -> DataFrame:
    """Region-day metrics of everything the histogram stream has seen."""
    hist = read_histogram_state(spark, state_table)
    return conform(with_ratios(summarize_histogram(hist, GROUP_KEYS)), REGION_DAY_SCHEMA)


def health_from_state(spark: SparkSession, state_table: str) -> DataFrame:
    """Whole-input health of everything the histogram stream has seen."""
    return health_from_histogram(read_histogram_state(spark, state_table))


# --- closed days under a watermark ------------------------------------------------


def closed_day_histogram(logs: DataFrame, watermark: str, hit_values, error_threshold) -> DataFrame:
    """Histogram per (region, UTC event day, latency) under an event-time watermark.

    Rows whose event time is older than the watermark are dropped; rows with
    no readable event time cannot be placed on a day and are dropped too.
    """
    parsed = normalize_logs(logs)
    norm = keep_rows(parsed, F.col("event_ts").isNotNull(), [F.col(c) for c in parsed.columns])
    timed = norm.withWatermark("event_ts", watermark).withColumn("day", F.window("event_ts", "1 day"))
    hist = latency_histogram(timed.drop("dt"), ("edge_region", "day"), hit_values, error_threshold)
    return hist.withColumn("dt", utc_day(F.col("day.start"))).drop("day")


def run_closed_day_stream(
    spark: SparkSession,
    source_path: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    watermark: str = "2 days",
    fmt: str = "parquet",
    hit_values: Sequence[str] = DEFAULT_HIT_VALUES,
    error_threshold: int = DEFAULT_ERROR_THRESHOLD,
    max_files_per_trigger: int | None = None,
    trigger: str | None = None,
) -> StreamingQuery | None:
    """Emit region-day metrics once per closed day and hand them to ``sink``.

    In append mode every histogram row of a (region, day) is emitted in the
    batch where the watermark passes the day's end, so each batch summarizes
    complete groups.
    """
    logs = read_stream(spark, source_path, TYPED_LOG_SCHEMA, fmt, max_files_per_trigger)
    hist = closed_day_histogram(logs, watermark, hit_values, error_threshold)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        metrics = conform(with_ratios(summarize_histogram(batch, GROUP_KEYS)), REGION_DAY_SCHEMA)
        sink(metrics, batch_id)

    return _run(hist.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint_path, trigger)


def batch_table_sink(path: str) -> Callable[[DataFrame, int], None]:
    """Write each batch's closed-day metrics under ``batch_id=<n>`` (idempotent)."""

    def sink(metrics: DataFrame, batch_id: int) -> None:
        metrics.write.mode("overwrite").parquet(_batch_dir(path, batch_id))

    return sink


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def published_table_sink(
    path: str, dimension: DataFrame | None, write_tasks: int | None = None
) -> Callable[[DataFrame, int], None]:
    """Publish each batch's closed days into the partitioned table.

    Dynamic partition overwrite replaces exactly the (dt, edge_region)
    partitions of the batch, so a replayed batch rewrites the same files.
    """

    def sink(metrics: DataFrame, batch_id: int) -> None:
        enriched = conform(enrich_with_regions(metrics, dimension), ENRICHED_SCHEMA)
        publish_table(enriched, path, overwrite="dynamic", write_tasks=write_tasks)

    return sink
