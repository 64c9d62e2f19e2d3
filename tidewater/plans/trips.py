"""Jobs that follow vehicles along their way: trips, travel times, provinces, violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import ms_to_ts, utc_date_of_ms
from tidewater.operators.joins import area_lookup
from tidewater.operators.scan import bucket_of, ordered_scan
from tidewater.operators.windows import sessionize
from tidewater.plans import traffic
from tidewater.plans.common import camera_readings, dedup_sql, gps_reports
from tidewater.sources.tables import load

EARTH_KM = 6371.0
TIME_WIDTH = 60_000
G = dedup_sql("vehicle_reports", "log_pos")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    a = F.sin(F.radians(lat2 - lat1) / 2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def vehicle_trips(spark: SparkSession, base: str, silence_ms: int = 180_000) -> DataFrame:
    """Each vehicle's reports cut into trips where it was silent for ``silence_ms`` or longer, with
    the distance between valid positions one after the other."""
    r = gps_reports(spark, base, ["vehicle_id", "send_time", "latitude", "longitude", "velocity"])
    r = sessionize(r, ["vehicle_id"], "send_time", silence_ms - 1, "log_pos", "trip_start", TIME_WIDTH)
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    place = F.when(valid, F.struct("send_time", "log_pos", "latitude", "longitude"))
    r = ordered_scan(r, ["vehicle_id"], ["send_time", "log_pos"], bucket_of("send_time", TIME_WIDTH), {"before": ("max", place)}, levels=1)
    leg = F.when(valid & (F.col("before.send_time") >= F.col("trip_start")),
                 great_circle_km(F.col("before.latitude"), F.col("before.longitude"), F.col("latitude"), F.col("longitude")))
    known = F.when(~F.isnan("velocity"), F.col("velocity"))
    return r.groupBy("vehicle_id", "trip_start").agg(
        F.max("send_time").alias("end"), F.count("*").alias("reports"), F.coalesce(F.sum(leg), F.lit(0.0)).alias("distance_km"),
        F.max(known).alias("max_velocity")).select(
        "vehicle_id", ms_to_ts("trip_start").alias("start_time"), ms_to_ts("end").alias("end_time"), "reports", "distance_km", "max_velocity")


VEHICLE_TRIPS_SQL = f"""
WITH r AS (SELECT *, send_time - lag(send_time) OVER (PARTITION BY vehicle_id ORDER BY send_time, log_pos) AS gap FROM {G} g0),
t AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap >= 180000) OVER (PARTITION BY vehicle_id ORDER BY send_time, log_pos) AS trip FROM r),
v AS (SELECT log_pos, latitude, longitude, lag(latitude) OVER w AS la, lag(longitude) OVER w AS lo FROM t
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
      WINDOW w AS (PARTITION BY vehicle_id, trip ORDER BY send_time, log_pos)),
d AS (SELECT log_pos, CASE WHEN la IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - la) / 2) ** 2
             + cos(radians(la)) * cos(radians(latitude)) * sin(radians(longitude - lo) / 2) ** 2))) END AS km FROM v)
SELECT vehicle_id, make_timestamp(min(send_time) * 1000) AS start_time, make_timestamp(max(send_time) * 1000) AS end_time, count(*) AS reports,
       coalesce(sum(km), 0) AS distance_km, max(velocity) AS max_velocity
FROM t LEFT JOIN d USING (log_pos) GROUP BY vehicle_id, trip
"""


def checkpoint_travel_times(spark: SparkSession, base: str, longest_ms: int = 600_000) -> DataFrame:
    """Median time between two checkpoints that a car passes one right after the other, per hour."""
    r = camera_readings(spark, base, need_speed=False, cols=["action_time", *traffic.CHECKPOINT])
    r = r.select("log_pos", "car", "action_time", F.concat_ws("_", *traffic.CHECKPOINT).alias("checkpoint"))
    before = F.struct("action_time", "log_pos", "checkpoint")
    r = ordered_scan(r, ["car"], ["action_time", "log_pos"], bucket_of("action_time", TIME_WIDTH), {"before": ("max", before)}, levels=1)
    took = F.col("action_time") - F.col("before.action_time")
    r = r.filter((F.col("before.checkpoint") != F.col("checkpoint")) & (took <= longest_ms))
    return r.groupBy(F.col("before.checkpoint").alias("from_checkpoint"), F.col("checkpoint").alias("to_checkpoint"),
                     F.date_trunc("hour", ms_to_ts("before.action_time")).alias("hour")).agg(
        F.count("*").alias("passages"), F.median(took).alias("median_ms"))


CHECKPOINT_TRAVEL_TIMES_SQL = f"""
WITH r AS (SELECT upper(trim(car)) AS car, action_time, concat_ws('_', area_id, road_id, monitor_id) AS c, log_pos
           FROM {traffic.T} t0 WHERE trim(car) <> ''),
n AS (SELECT c, action_time, lead(c) OVER w AS nc, lead(action_time) OVER w AS nt FROM r WINDOW w AS (PARTITION BY car ORDER BY action_time, log_pos))
SELECT c AS from_checkpoint, nc AS to_checkpoint, date_trunc('hour', make_timestamp(action_time * 1000)) AS hour, count(*) AS passages,
       median(nt - action_time) AS median_ms
FROM n WHERE nc <> c AND nt - action_time <= 600000 GROUP BY ALL
"""


def vehicle_province_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Every GPS report with the province that holds its position; null in open water, outside all
    provinces or without a position. A live geocoding service can take the place of the area
    table through ``operators.joins.remote_enrich``."""
    r = gps_reports(spark, base, ["vehicle_id", "send_time", "latitude", "longitude"])
    return area_lookup(r, "latitude", "longitude", load(spark, base, "province_areas"), ["province"])


VEHICLE_PROVINCE_ENRICH_SQL = f"""
SELECT log_pos, vehicle_id, send_time, latitude, longitude, province FROM {G} g0
LEFT JOIN province_areas ON latitude >= lat_from AND latitude < lat_to AND longitude >= lon_from AND longitude < lon_to
"""


def car_violation_register(spark: SparkSession, base: str) -> DataFrame:
    """One row per car and day with violations: speeding, cloned plates and dangerous driving
    counted, the worst excess, the last violation and how often police were sent."""
    over = traffic.over_speed_readings(spark, base)
    kinds = {"speeding": over.select("car", F.col("action_time").alias("at"), (F.col("speed") - F.col("limit_speed")).alias("over")),
             "cloned": traffic.cloned_plate_alerts(spark, base).select("car", F.col("action_time").alias("at")),
             "dangerous": traffic.dangerous_driver_alerts(spark, base).select("car", F.col("first_time").alias("at")),
             "dispatches": traffic.dispatches(spark, base).select("police_id", "car", F.col("police_time").alias("at"), "state").distinct().drop("police_id", "state")}
    events = None
    for kind, rows in kinds.items():
        rows = rows.withColumn("kind", F.lit(kind))
        events = rows if events is None else events.unionByName(rows, allowMissingColumns=True)
    is_violation = F.col("kind") != "dispatches"
    days = events.groupBy("car", utc_date_of_ms("at").alias("day")).agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("speeding", "cloned", "dangerous")], F.max("over").alias("max_over"),
        ms_to_ts(F.max(F.when(is_violation, F.col("at")))).alias("last_violation"), F.count_if(~is_violation).alias("dispatches"))
    return days.filter("last_violation is not null")


CAR_VIOLATION_REGISTER_SQL = f"""
WITH e AS (SELECT 'speeding' AS k, car, action_time AS t, speed - limit_speed AS over FROM ({traffic.OVER_SPEED_READINGS_SQL}) s
  UNION ALL SELECT 'cloned', car, action_time, NULL FROM ({traffic.CLONED_PLATE_ALERTS_SQL}) c
  UNION ALL SELECT 'dangerous', car, first_time, NULL FROM ({traffic.DANGEROUS_DRIVER_ALERTS_SQL}) d
  UNION ALL SELECT 'dispatch', car, police_time, NULL FROM (SELECT DISTINCT police_id, car, police_time, state
                                                            FROM ({traffic.DISPATCH_LINE_PARSE_SQL}) p WHERE valid) q)
SELECT car, CAST(make_timestamp(t * 1000) AS DATE) AS day, count(*) FILTER (WHERE k = 'speeding') AS speeding, count(*) FILTER (WHERE k = 'cloned') AS cloned,
       count(*) FILTER (WHERE k = 'dangerous') AS dangerous, max(over) AS max_over, make_timestamp(max(t) FILTER (WHERE k <> 'dispatch') * 1000) AS last_violation,
       count(*) FILTER (WHERE k = 'dispatch') AS dispatches
FROM e GROUP BY ALL HAVING count(*) FILTER (WHERE k <> 'dispatch') > 0
"""
