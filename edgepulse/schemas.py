"""Fixed schemas of the access-log data model and of every table it produces.

Every reader declares its schema instead of inferring it, so undeclared keys in
the raw logs are ignored and the column types never depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten fields of one access-log record, in their declared order.
LOG_FIELDS = (
    ("timestamp", T.StringType()),
    ("client_ip", T.StringType()),
    ("method", T.StringType()),
    ("uri", T.StringType()),
    ("status", T.IntegerType()),
    ("bytes", T.LongType()),
    ("time_taken_ms", T.IntegerType()),
    ("cache_status", T.StringType()),
    ("edge_region", T.StringType()),
    ("request_id", T.StringType()),
)
LOG_FIELD_NAMES = tuple(name for name, _ in LOG_FIELDS)
TEXT_FIELD_NAMES = tuple(n for n, t in LOG_FIELDS if isinstance(t, T.StringType))

ACCESS_LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# Typed (columnar) delivery: the ten fields plus the directory day as text.
TYPED_LOG_SCHEMA = T.StructType(ACCESS_LOG_SCHEMA.fields + [T.StructField("dt", T.StringType(), True)])

# Normalized log: the ten fields, the parsed event time and the day key.
NORMALIZED_COLUMNS = LOG_FIELD_NAMES + ("event_ts", "dt")

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("edge_region", T.StringType(), True),
        T.StructField("region_tier", T.StringType(), True),
        T.StructField("region_display_name", T.StringType(), True),
    ]
)
DIMENSION_ATTRIBUTES = ("region_tier", "region_display_name")

# Region-day aggregate, in output order.
REGION_DAY_SCHEMA = T.StructType(
    [
        T.StructField("edge_region", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("request_count", T.LongType(), False),
        T.StructField("bytes_served", T.LongType(), False),
        T.StructField("cache_hit_count", T.LongType(), False),
        T.StructField("cache_hit_ratio", T.DoubleType(), False),
        T.StructField("error_count", T.LongType(), False),
        T.StructField("error_rate", T.DoubleType(), False),
        T.StructField("latency_p50_ms", T.DoubleType(), True),
        T.StructField("latency_p95_ms", T.DoubleType(), True),
        T.StructField("latency_p99_ms", T.DoubleType(), True),
        T.StructField("latency_avg_ms", T.DoubleType(), True),
    ]
)

# The published table: the aggregate plus the two dimension attributes.
ENRICHED_SCHEMA = T.StructType(
    REGION_DAY_SCHEMA.fields
    + [
        T.StructField("region_tier", T.StringType(), True),
        T.StructField("region_display_name", T.StringType(), True),
    ]
)

# One record per successful run of the daily job.
RUN_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_written", T.LongType(), False),
        T.StructField("output_rows", T.LongType(), False),
        T.StructField("corrupt_rows", T.LongType(), False),
        T.StructField("distinct_regions", T.LongType(), False),
        T.StructField("global_cache_hit_ratio", T.DoubleType(), False),
        T.StructField("global_error_rate", T.DoubleType(), False),
        T.StructField("global_latency_p95_ms", T.DoubleType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("duration_seconds", T.DoubleType(), True),
        T.StructField("started_at", T.StringType(), True),
        T.StructField("finished_at", T.StringType(), True),
        T.StructField("input_path", T.StringType(), True),
        T.StructField("output_path", T.StringType(), True),
        T.StructField("spark_app_id", T.StringType(), True),
        T.StructField("extra", T.MapType(T.StringType(), T.StringType()), True),
    ]
)

# Stored run history, as earlier runs wrote it.
RUN_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("started_at", T.StringType(), True),
        T.StructField("finished_at", T.StringType(), True),
        T.StructField("duration_seconds", T.DoubleType(), True),
        T.StructField("input_path", T.StringType(), True),
        T.StructField("output_path", T.StringType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("corrupt_rows", T.LongType(), True),
        T.StructField("distinct_regions", T.LongType(), True),
        T.StructField("global_cache_hit_ratio", T.DoubleType(), True),
        T.StructField("global_error_rate", T.DoubleType(), True),
        T.StructField("global_latency_p95_ms", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("spark_app_id", T.StringType(), True),
        T.StructField("extra", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types.

    Columns missing from ``df`` become typed NULLs; extra columns are dropped.
    This is a single Project node, so Catalyst folds it into the adjacent stage.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
