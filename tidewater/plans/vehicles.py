"""Jobs over vehicle GPS reports: latest position, offline and online events, averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import utc_date_of_ms
from tidewater.operators.sequences import latest_per_key
from tidewater.operators.stateful import detect_offline, detect_online
from tidewater.plans.common import dedup_sql, gps_reports

G = dedup_sql("vehicle_reports", "log_pos")
TIME_WIDTH = 60_000
POSITION = ["log_pos", "plate_no", "sim_no", "send_time", "latitude", "longitude", "velocity", "online"]


def vehicle_latest_position(spark: SparkSession, base: str) -> DataFrame:
    """Current position per vehicle: the report with the largest send time (then log_pos).

    ``max_by`` is aggregated partially on each partition before the shuffle, so a vehicle
    with many reports costs no more than one row per partition in the exchange.
    """
    r = gps_reports(spark, base, ["vehicle_id", *POSITION[1:]])
    return latest_per_key(r, "vehicle_id", ["send_time", "log_pos"], POSITION).select("vehicle_id", *POSITION)


VEHICLE_LATEST_POSITION_SQL = f"""
SELECT vehicle_id, log_pos, plate_no, sim_no, send_time, latitude, longitude, velocity, online FROM {G} g
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY send_time DESC, log_pos DESC) = 1
"""


def _reports(spark: SparkSession, base: str) -> DataFrame:
    return gps_reports(spark, base, ["vehicle_id", "plate_no", "send_time", "latitude", "longitude"])


def _as_of(spark: SparkSession, base: str, as_of):
    if as_of is not None:
        return int(as_of)
    # a single scalar: the end of the observed period, which replayed copies can't change
    return gps_reports(spark, base, ["send_time"], dedup=False).agg(F.max("send_time")).first()[0]


def vehicle_offline_events(spark: SparkSession, base: str, silence_ms: int = 180_000, as_of=None) -> DataFrame:
    """A vehicle's last report once ``silence_ms`` pass without a newer report."""
    d = detect_offline(_reports(spark, base), "vehicle_id", "send_time", "log_pos", silence_ms,
                       _as_of(spark, base, as_of), TIME_WIDTH)
    return d.select("vehicle_id", "log_pos", "plate_no", F.col("send_time").alias("last_send_time"),
                    "offline_at", "latitude", "longitude")


_NEXT_SQL = f"""(SELECT *, lead(send_time) OVER (PARTITION BY vehicle_id ORDER BY send_time, log_pos) AS nt,
                        lead(log_pos) OVER (PARTITION BY vehicle_id ORDER BY send_time, log_pos) AS nl,
                        (SELECT max(send_time) FROM vehicle_reports) AS as_of FROM {G} g)"""

VEHICLE_OFFLINE_EVENTS_SQL = f"""
SELECT vehicle_id, log_pos, plate_no, send_time AS last_send_time, send_time + 180000 AS offline_at, latitude, longitude
FROM {_NEXT_SQL} n WHERE (nt IS NOT NULL AND nt >= send_time + 180000) OR (nt IS NULL AND as_of >= send_time + 180000)
"""


def vehicle_presence_log(spark: SparkSession, base: str, silence_ms: int = 180_000, as_of=None) -> DataFrame:
    """Offline events and the came-online events of the report after each silence."""
    off = detect_offline(_reports(spark, base), "vehicle_id", "send_time", "log_pos", silence_ms,
                         _as_of(spark, base, as_of), TIME_WIDTH)
    a = off.select("vehicle_id", F.lit("offline").alias("state"), F.col("offline_at").alias("event_time"), "log_pos")
    b = detect_online(off, "vehicle_id", "send_time", "log_pos").select(
        "vehicle_id", F.lit("online").alias("state"), F.col("online_at").alias("event_time"), "log_pos")
    return a.unionByName(b)


VEHICLE_PRESENCE_LOG_SQL = f"""
WITH o AS (SELECT * FROM {_NEXT_SQL} n
           WHERE (nt IS NOT NULL AND nt >= send_time + 180000) OR (nt IS NULL AND as_of >= send_time + 180000))
SELECT vehicle_id, 'offline' AS state, send_time + 180000 AS event_time, log_pos FROM o
UNION ALL SELECT vehicle_id, 'online', nt, nl FROM o WHERE nt IS NOT NULL
"""


def vehicle_daily_averages(spark: SparkSession, base: str) -> DataFrame:
    """Mean velocity and report count per day and per (vehicle, day), in one pass with
    grouping sets."""
    r = gps_reports(spark, base, ["vehicle_id", "send_time", "velocity"]).filter(F.col("velocity").isNotNull())
    r = r.withColumn("day", utc_date_of_ms("send_time"))
    g = r.groupingSets([["day"], ["day", "vehicle_id"]], "day", "vehicle_id").agg(
        F.avg("velocity").alias("avg_velocity"), F.count(F.lit(1)).alias("reports"),
        F.grouping("vehicle_id").alias("__g"))
    return g.select(F.when(F.col("__g") == 1, "day").otherwise("vehicle_day").alias("scope"), "day",
                    "vehicle_id", "avg_velocity", "reports")


VEHICLE_DAILY_AVERAGES_SQL = f"""
SELECT CASE WHEN grouping(vehicle_id) = 1 THEN 'day' ELSE 'vehicle_day' END AS scope,
       CAST(make_timestamp(send_time * 1000) AS DATE) AS day, vehicle_id, avg(velocity) AS avg_velocity, count(*) AS reports
FROM {G} g WHERE velocity IS NOT NULL
GROUP BY GROUPING SETS ((CAST(make_timestamp(send_time * 1000) AS DATE)), (CAST(make_timestamp(send_time * 1000) AS DATE), vehicle_id))
"""
