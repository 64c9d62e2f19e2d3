"""Shared cleaning steps for the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import clean_event, clean_plate
from tidewater.sources.tables import load


def distinct_by(df: DataFrame, key: str, cols=None, dedup: bool = True) -> DataFrame:
    """One row per ``key`` for tables whose rows equal in ``key`` are full copies (replays).

    Because copies are identical, a ``distinct`` over the projected columns (which must
    include ``key``) keeps exactly one row per key. Projecting first keeps column pruning
    at the scan, and ``distinct`` runs as a hash aggregate with map-side combining --
    unlike ``dropDuplicates``, which needs a sort-based ``first`` for struct columns.
    """
    if cols is not None:
        names = [key] + [c for c in cols if c != key]
        df = df.select(*names)
    # dedup=False leaves the copies for a later step that removes them in its own
    # partitioning (the ordered scans' ``distinct_input``)
    return df.distinct() if dedup else df


def access_records(spark: SparkSession, base: str, cols=None, dedup: bool = True) -> DataFrame:
    """App access records, one per log position (optionally only some columns)."""
    return distinct_by(load(spark, base, "app_access"), "log_pos", cols, dedup)


def access_events(spark: SparkSession, base: str, cols=None, dedup: bool = True) -> DataFrame:
    """Access records with the event name cleaned (lower-cased, trimmed)."""
    if cols is not None and "event" not in cols:
        cols = list(cols) + ["event"]
    return access_records(spark, base, cols, dedup).withColumn("event", clean_event("event"))


def camera_readings(spark: SparkSession, base: str, need_speed: bool = True, cols=None, dedup: bool = True) -> DataFrame:
    """Camera readings, one per log position, with a cleaned plate; rows without a plate
    (and, when ``need_speed``, without a valid speed) are dropped."""
    if cols is not None:
        cols = list(dict.fromkeys(list(cols) + ["car"] + (["speed"] if need_speed else [])))
    df = distinct_by(load(spark, base, "traffic_readings"), "log_pos", cols, dedup).withColumn("car", clean_plate("car"))
    df = df.filter(F.col("car").isNotNull())
    if need_speed:
        df = df.filter(F.col("speed").isNotNull() & (F.col("speed") >= 0))
    return df


def gps_reports(spark: SparkSession, base: str, cols=None, dedup: bool = True) -> DataFrame:
    """Vehicle GPS reports, one per log position."""
    return distinct_by(load(spark, base, "vehicle_reports"), "log_pos", cols, dedup)


def gifts(spark: SparkSession, base: str) -> DataFrame:
    """Gift records as they are (repeats are separate gifts) with gold read as an integer;
    rows whose gold is not all digits are dropped."""
    g = load(spark, base, "gift_records")
    t = F.trim(F.col("gold"))
    return (g.filter(t.rlike("^[0-9]+$"))
             .withColumn("gold_n", t.try_cast("bigint"))
             .filter(F.col("gold_n").isNotNull()))


DEDUP_SQL_TEMPLATE = "(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key}) = 1)"


def dedup_sql(table: str, key: str) -> str:
    """DuckDB text for "one row per key" over a table whose equal-key rows are copies."""
    return DEDUP_SQL_TEMPLATE.format(table=table, key=key)
