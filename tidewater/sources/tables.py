"""The event tables and their declared schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers always go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the scan.
Streaming readers take the declared schema below, since a file stream cannot infer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import ensure_utc

# Declared schemas of the event tables (Spark DDL).
SCHEMAS = {
    "app_access": (
        "log_pos BIGINT, req_id STRING, device STRING, device_type STRING, os STRING, "
        "event STRING, net STRING, channel STRING, uid STRING, nu INT, nu2 INT, ip STRING, "
        "time BIGINT, version STRING, province STRING, city STRING, "
        "product STRUCT<category: STRING, name: STRING>"
    ),
    "traffic_readings": (
        "log_pos BIGINT, area_id STRING, road_id STRING, monitor_id STRING, camera_id STRING, "
        "action_time BIGINT, car STRING, speed DOUBLE"
    ),
    "speed_limits": (
        "area_id STRING, road_id STRING, monitor_id STRING, limit_speed DOUBLE, "
        "updated_at TIMESTAMP"
    ),
    "vehicle_reports": (
        "log_pos BIGINT, vehicle_id BIGINT, sim_no STRING, plate_no STRING, send_time BIGINT, "
        "online BOOLEAN, latitude DOUBLE, longitude DOUBLE, velocity DOUBLE, direction INT"
    ),
    "host_metrics": (
        "name STRING, ts BIGINT, fields MAP<STRING, DOUBLE>, tags MAP<STRING, STRING>"
    ),
    "alert_rules": (
        "rule_id BIGINT, name STRING, measurement STRING, thresholds STRING, valid_from TIMESTAMP"
    ),
    "change_log": (
        "seq BIGINT, database STRING, table_name STRING, type STRING, es BIGINT, "
        "pk_names ARRAY<STRING>, data ARRAY<MAP<STRING, STRING>>, old ARRAY<MAP<STRING, STRING>>"
    ),
    "sdk_messages": "log_pos BIGINT, recv_ts TIMESTAMP, payload STRING",
    "server_logs": (
        "ts_text STRING, metadata MAP<STRING, STRING>, host MAP<STRING, STRING>, "
        "source STRING, message STRING"
    ),
    "gift_records": (
        "uid STRING, vid BIGINT, good_id STRING, gold STRING, type STRING, timestamp BIGINT"
    ),
    "videos": (
        "vid BIGINT, uid STRING, area STRING, status STRING, start_time STRING, "
        "end_time STRING, share_num STRING, type STRING, watch_num INT"
    ),
    "dispatch_lines": "file_name STRING, line STRING",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one event table as a batch DataFrame."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))


def stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one event table folder as a stream of Parquet files with the declared schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if os.path.isfile(path):
        # a table stored as a single file: follow its folder, filtered to that file name
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)
