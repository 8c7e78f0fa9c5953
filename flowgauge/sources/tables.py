"""Input table schemas and a reader that enforces them."""

from __future__ import annotations

import math
from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowgauge.sources import files
from flowgauge.sources.versions import VersionStore

SCHEMAS = {
    "traffic_readings": """
        reading_id BIGINT, station_id BIGINT, received_at TIMESTAMP_NTZ, holiday STRING, temp DOUBLE,
        rain_1h DOUBLE, snow_1h DOUBLE, clouds_all DOUBLE, weather_main STRING, weather_description STRING,
        date_time TIMESTAMP_NTZ, traffic_volume BIGINT""",
    "raw_files": """
        file_id BIGINT, station_id BIGINT, file_path STRING, pinned_sha256 STRING, file_bytes BINARY""",
    "feature_records": """
        record_id BIGINT, batch_name STRING, station_id BIGINT, date_time TIMESTAMP_NTZ, temp DOUBLE,
        rain_1h DOUBLE, snow_1h DOUBLE, clouds_all DOUBLE, hour INT, month INT, day_of_week INT,
        is_weekend INT, is_holiday INT, weather_main STRING, lag_1h_volume DOUBLE, lag_24h_volume DOUBLE,
        lag_168h_volume DOUBLE, rolling_3h_volume DOUBLE, rolling_24h_volume DOUBLE, traffic_volume BIGINT,
        high_traffic INT""",
    "model_runs": """
        run_id BIGINT, model_name STRING, model_version STRING, trained_at TIMESTAMP_NTZ, commit_sha STRING,
        data_hash STRING, task_type STRING, feature_columns ARRAY<STRING>,
        metrics STRUCT<accuracy: DOUBLE, balanced_accuracy: DOUBLE, f1_macro: DOUBLE, f1_weighted: DOUBLE,
                       precision_macro: DOUBLE, recall_macro: DOUBLE, roc_auc: DOUBLE>,
        gate_passed BOOLEAN, local_tools_ready BOOLEAN""",
    "predictions": """
        prediction_id BIGINT, run_id BIGINT, record_id BIGINT, split_name STRING, fold INT, label INT,
        prediction INT, score DOUBLE""",
    "search_scores": """
        score_id BIGINT, run_id BIGINT, stage STRING, candidate STRING,
        params STRUCT<class_weight: STRING, l2_regularization: DOUBLE, learning_rate: DOUBLE, max_iter: INT,
                      max_leaf_nodes: INT>,
        fold INT, accuracy DOUBLE, balanced_accuracy DOUBLE, f1_macro DOUBLE, roc_auc DOUBLE""",
    "report_files": "run_id BIGINT, report_name STRING, body STRING",
    "predict_requests": "payload_id BIGINT, client_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "service_logs": "log_id BIGINT, pod STRING, logged_at TIMESTAMP_NTZ, message STRING",
    "api_probes": """
        probe_id BIGINT, api_url STRING, probed_at TIMESTAMP_NTZ, expected_version STRING, health_status INT,
        health_body STRING, predict_status INT, predict_body STRING""",
    "workflow_runs": """
        workflow_run_id BIGINT, commit_sha STRING, workflow_name STRING, run_status STRING,
        conclusion STRING, trigger_event STRING, created_at TIMESTAMP_NTZ""",
    "repo_files": "commit_sha STRING, file_path STRING, file_bytes BINARY",
    "build_files": "build_file_id BIGINT, commit_sha STRING, file_path STRING, file_bytes BINARY",
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING""",
}

_MIN_BYTES_PER_TASK = 48 << 10
_ROW_GROUP_BYTES = 128 << 20


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def declared_schema(table_name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table_name])


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any ``required_columns`` missing from ``df``."""
    actual_columns = set(df.columns)
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any extra columns.

    For a versioned table, read the latest version.
    """
    path = table_path(data_dir, table_name)
    versions = VersionStore(spark, path)
    df = spark.read.parquet((versions.begun() and versions.newest()) or path)
    schema = declared_schema(table_name)
    require_columns(df, schema.names, table_name)
    return df.to(schema)


def repartition_small_input(df: DataFrame, core_fraction: float = 1.0) -> DataFrame:
    """Repartition a small input across ``core_fraction`` of the cores before expensive per-row work.

    A Parquet row group is read by one task, so a few small files would leave most cores idle.
    The shuffle is skipped for tiny inputs and for inputs large enough to use every core.
    """
    spark = df.sparkSession
    num_cores = math.ceil(spark.sparkContext.defaultParallelism * core_fraction)
    if not 0 < files.count_input_files(df) < num_cores:
        return df
    input_bytes = sum(files.size(spark, unquote(path)) for path in df.inputFiles())
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < num_cores * _ROW_GROUP_BYTES
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small amount of driver-side data, such as model coefficients."""
    spark_schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
