"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["app_access", "traffic_readings", "speed_limits", "vehicle_reports", "host_metrics",
          "alert_rules", "change_log", "sdk_messages", "server_logs", "gift_records", "videos",
          "dispatch_lines", "alert_targets", "province_areas", "media_catalog", "case_reports"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, f"{float(v):.6f}")
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.6f}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, dict):
        return (4, str(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return (4, str(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return (5, str([_norm(x) for x in v]))
    return (6, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, base: str):
    got = normalize(spark_rows(df))
    con = duck(base)
    want = normalize(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"first difference at sorted row {i}:\n spark  {g}\n duckdb {w}"
