"""Jobs over road camera readings, speed limits and police dispatch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import clean_plate, ms_to_ts, ts_to_ms
from tidewater.operators.aggregates import new_keys_per_window, sliding_average, window_distinct
from tidewater.operators.joins import (
    asof_join, interval_join, over_limit, version_intervals, watchlist_track, window_join_full, window_join_inner,
    window_join_left, window_sides,
)
from tidewater.operators.ranking import top_by_bands
from tidewater.operators.scan import bucket_of
from tidewater.operators.sequences import (
    count_window, match_times, rapid_repeats, repeated_violations, sliding_count_window, threshold_batches,
)
from tidewater.operators.stateful import reconcile_streams
from tidewater.operators.windows import window_contents
from tidewater.plans.common import camera_readings, dedup_sql, distinct_by, gps_reports
from tidewater.sources.tables import load

T = dedup_sql("traffic_readings", "log_pos")
G = dedup_sql("vehicle_reports", "log_pos")
CHECKPOINT = ["area_id", "road_id", "monitor_id"]
ORDER_WIDTH = 1 << 12
TIME_WIDTH = 60_000
# Readings with a non-empty plate and a valid speed, as DuckDB text.
CLEAN_T = f"""(SELECT * REPLACE (upper(trim(car)) AS car) FROM {T} t0
  WHERE car IS NOT NULL AND trim(car) <> '' AND speed IS NOT NULL AND speed >= 0)"""


def limit_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Speed-limit versions per checkpoint as validity intervals (null limits ignored;
    equal version times keep the larger limit)."""
    lim = load(spark, base, "speed_limits").filter(F.col("limit_speed").isNotNull())
    return version_intervals(lim, CHECKPOINT, ts_to_ms("updated_at"), ["limit_speed"])


def readings_with_limit(spark: SparkSession, base: str, readings: DataFrame) -> DataFrame:
    """Readings with the limit in force at their time (null when none applies), plus
    ``limit_since_ms``."""
    out = asof_join(readings, limit_intervals(spark, base), CHECKPOINT, F.col("action_time"))
    return out.withColumnRenamed("__since", "limit_since_ms")


def speed_limit_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the speed-limit version in force at its time."""
    r = distinct_by(load(spark, base, "traffic_readings"), "log_pos",
                    ["area_id", "road_id", "monitor_id", "action_time"])
    out = readings_with_limit(spark, base, r)
    return out.select("log_pos", *CHECKPOINT, "action_time", "limit_speed",
                      ms_to_ts("limit_since_ms").alias("limit_since"))


_LIMITS_SQL = """(SELECT area_id, road_id, monitor_id, updated_at, max(limit_speed) AS limit_speed
  FROM speed_limits WHERE limit_speed IS NOT NULL GROUP BY ALL)"""

SPEED_LIMIT_ASOF_SQL = f"""
WITH r AS (SELECT *, make_timestamp(action_time * 1000)::TIMESTAMPTZ AS t FROM {T} t0), v AS {_LIMITS_SQL}
SELECT r.log_pos, r.area_id, r.road_id, r.monitor_id, r.action_time, v.limit_speed, v.updated_at AS limit_since
FROM r ASOF LEFT JOIN v ON r.area_id = v.area_id AND r.road_id = v.road_id AND r.monitor_id = v.monitor_id
  AND r.t >= v.updated_at
"""


def over_speed(spark: SparkSession, base: str, default_limit: float = 60.0, factor: float = 1.2) -> DataFrame:
    """Readings faster than ``factor`` times the limit in force (``default_limit`` if none)."""
    r = camera_readings(spark, base, cols=[*CHECKPOINT, "action_time"])
    lim = load(spark, base, "speed_limits")
    return over_limit(r, lim, CHECKPOINT, "action_time", ts_to_ms("updated_at"), "limit_speed", "speed",
                      default_limit, factor)


def over_speed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Camera readings over 1.2 times the checkpoint's limit in force, default 60."""
    return over_speed(spark, base).select("log_pos", "car", *CHECKPOINT, "action_time", "speed", "limit_speed")


_OVER_SQL = """(SELECT r.*, coalesce(v.limit_speed, {default}) AS lim
  FROM (SELECT *, make_timestamp(action_time * 1000)::TIMESTAMPTZ AS t FROM {clean} c) r
  ASOF LEFT JOIN {limits} v ON r.area_id = v.area_id AND r.road_id = v.road_id AND r.monitor_id = v.monitor_id
  AND r.t >= v.updated_at)"""


def _over_sql(default):
    return _OVER_SQL.format(default=default, clean=CLEAN_T, limits=_LIMITS_SQL)


OVER_SPEED_READINGS_SQL = f"""
SELECT log_pos, car, area_id, road_id, monitor_id, action_time, speed, lim AS limit_speed
FROM {_over_sql('60.0')} o WHERE speed > lim * 1.2
"""


def checkpoint_avg_speed(spark: SparkSession, base: str, size_ms: int = 300_000, slide_ms: int = 60_000) -> DataFrame:
    """Mean speed (2 decimals) and reading count per checkpoint over sliding windows."""
    r = camera_readings(spark, base, cols=[*CHECKPOINT, "action_time"]).withColumn("ts", ms_to_ts("action_time"))
    # the mean is taken over decimals so that half-up rounding sees the exact mean
    out = sliding_average(r, CHECKPOINT, "ts", "speed", size_ms, slide_ms)
    return out.select(*CHECKPOINT, "window_start", "window_end", "avg_speed", F.col("rows").alias("car_count"))


CHECKPOINT_AVG_SPEED_SQL = f"""
WITH x AS (SELECT c.*, (action_time // 60000 - k) * 60000 AS ws FROM {CLEAN_T} c, range(5) t(k))
SELECT area_id, road_id, monitor_id, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 300000) * 1000) AS window_end, round(avg(speed::DECIMAL(20, 6)), 2) AS avg_speed, count(*) AS car_count
FROM x GROUP BY area_id, road_id, monitor_id, ws
"""


def checkpoint_speed_band_top5(spark: SparkSession, base: str, size_ms: int = 60_000, slide_ms: int = 10_000,
                               n: int = 5) -> DataFrame:
    """Per sliding window, the ``n`` checkpoints with the most fast readings, ranked by the
    counts in four bands (>=120, 90-120, 60-90, <60), fastest band first."""
    r = camera_readings(spark, base, cols=[*CHECKPOINT, "action_time"]).withColumn("ts", ms_to_ts("action_time"))
    # speed bands, fastest first: name, lower bound (inclusive), upper bound (exclusive)
    bands = [("high_cnt", 120.0, float("inf")), ("mid_cnt", 90.0, 120.0), ("normal_cnt", 60.0, 90.0),
             ("low_cnt", float("-inf"), 60.0)]
    top = top_by_bands(r, CHECKPOINT, "speed", bands, "ts", size_ms, slide_ms, n)
    return top.select("window_start", "window_end", "rank", *CHECKPOINT, "high_cnt", "mid_cnt", "normal_cnt", "low_cnt")


CHECKPOINT_SPEED_BAND_TOP5_SQL = f"""
WITH x AS (SELECT c.*, (action_time // 10000 - k) * 10000 AS ws FROM {CLEAN_T} c, range(6) t(k)),
b AS (SELECT ws, area_id, road_id, monitor_id,
        count(*) FILTER (WHERE speed >= 120) AS high_cnt,
        count(*) FILTER (WHERE speed >= 90 AND speed < 120) AS mid_cnt,
        count(*) FILTER (WHERE speed >= 60 AND speed < 90) AS normal_cnt,
        count(*) FILTER (WHERE speed < 60) AS low_cnt FROM x GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY high_cnt DESC, mid_cnt DESC, normal_cnt DESC,
        low_cnt DESC, area_id, road_id, monitor_id) AS rank FROM b)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       CAST(rank AS INTEGER) AS rank, area_id, road_id, monitor_id, high_cnt, mid_cnt, normal_cnt, low_cnt
FROM k WHERE rank <= 5
"""


def cloned_plate_alerts(spark: SparkSession, base: str, within_ms: int = 10_000) -> DataFrame:
    """Readings under ``within_ms`` from the largest earlier-arrived time of the same plate."""
    r = camera_readings(spark, base, need_speed=False, cols=["action_time", "area_id", "monitor_id"], dedup=False)
    d = rapid_repeats(r, "car", "action_time", within_ms, "log_pos", width=ORDER_WIDTH, distinct_input=True)
    return d.select("log_pos", "car", "action_time", F.col("prev_max_action_time").alias("prev_max_time"),
                    "area_id", "monitor_id")


CLONED_PLATE_ALERTS_SQL = f"""
WITH r AS (SELECT *, upper(trim(car)) AS p FROM {T} t0 WHERE car IS NOT NULL AND trim(car) <> ''),
m AS (SELECT *, max(action_time) OVER (PARTITION BY p ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r)
SELECT log_pos, p AS car, action_time, mx AS prev_max_time, area_id, monitor_id FROM m
WHERE mx IS NOT NULL AND abs(action_time - mx) < 10000
"""


def dangerous_driver_alerts(spark: SparkSession, base: str, default_limit: float = 10.0, n: int = 3,
                            within_ms: int = 5_000) -> DataFrame:
    """Three over-limit readings of one plate within ``within_ms`` (gaps allowed, matches
    overlapping): over-limit readings are numbered per car with a bucketed scan and each
    meets its two successors by equi-joins on (car, number)."""
    ov = over_speed(spark, base, default_limit=default_limit).select("car", "log_pos", "action_time", "speed")
    m = repeated_violations(ov, "car", "action_time", "log_pos", n, within_ms, bucket_of("action_time", TIME_WIDTH),
                            cols=["speed"])
    return m.select("car", F.col("log_pos0").alias("first_log_pos"), F.col("action_time0").alias("first_time"),
                    F.col(f"action_time{n - 1}").alias("last_time"),
                    F.array(*[F.col(f"speed{i}") for i in range(n)]).alias("speeds"))


DANGEROUS_DRIVER_ALERTS_SQL = f"""
WITH o AS (SELECT * FROM {_over_sql('10.0')} x WHERE speed > lim * 1.2),
n AS (SELECT *, lead(speed, 1) OVER w AS s1, lead(speed, 2) OVER w AS s2, lead(action_time, 2) OVER w AS t2
      FROM o WINDOW w AS (PARTITION BY car ORDER BY action_time, log_pos))
SELECT car, log_pos AS first_log_pos, action_time AS first_time, t2 AS last_time, [speed, s1, s2] AS speeds
FROM n WHERE t2 IS NOT NULL AND t2 - action_time < 5000
"""


def area_distinct_plates_per_minute(spark: SparkSession, base: str, size_ms: int = 60_000) -> DataFrame:
    """Distinct plates per area per tumbling minute."""
    r = load(spark, base, "traffic_readings").select("area_id", clean_plate("car").alias("car"),
                                                     ms_to_ts("action_time").alias("ts"))
    return window_distinct(r.filter(F.col("car").isNotNull()), ["area_id"], "ts", "car", size_ms, name="plates")


AREA_DISTINCT_PLATES_PER_MINUTE_SQL = """
SELECT area_id, make_timestamp((action_time // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((action_time // 60000) * 60000 + 60000) * 1000) AS window_end,
       count(DISTINCT upper(trim(car))) AS plates
FROM traffic_readings WHERE car IS NOT NULL AND trim(car) <> '' GROUP BY ALL
"""


def new_plates_per_area_minute(spark: SparkSession, base: str, size_ms: int = 60_000,
                               prefix: str | None = None) -> DataFrame:
    """Plates seen in an area for the first time, counted per tumbling minute."""
    r = load(spark, base, "traffic_readings").select("area_id", clean_plate("car").alias("car"), "action_time")
    r = r.filter(F.col("car").isNotNull())
    if prefix:
        r = r.filter(F.col("car").startswith(prefix))
    return new_keys_per_window(r, ["area_id"], "car", "action_time", size_ms, name="new_plates")


NEW_PLATES_PER_AREA_MINUTE_SQL = """
WITH f AS (SELECT area_id, upper(trim(car)) AS car, min(action_time) AS t FROM traffic_readings
           WHERE car IS NOT NULL AND trim(car) <> '' GROUP BY ALL)
SELECT area_id, make_timestamp((t // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((t // 60000) * 60000 + 60000) * 1000) AS window_end, count(*) AS new_plates
FROM f GROUP BY ALL
"""


def parse_dispatch_lines(lines: DataFrame) -> DataFrame:
    """Dispatch CSV lines to typed records; ``valid`` flags lines that parse.

    A valid line has exactly four comma-separated fields (each trimmed), is not the
    header, has a non-empty id and car, an all-digit epoch-ms time and a non-empty state.
    """
    f = F.split(F.trim(F.col("line")), ",", -1)
    fld = [F.trim(F.get(f, i)) for i in range(4)]
    valid = ((F.size(f) == 4) & (fld[0] != "policeId") & (fld[0] != "") & (fld[1] != "")
             & fld[2].rlike("^[0-9]+$") & (fld[3] != ""))
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        "file_name", "line", valid.alias("valid"),
        F.when(valid, fld[0]).alias("police_id"), F.when(valid, F.upper(fld[1])).alias("car"),
        F.when(valid, fld[2].try_cast("bigint")).alias("police_time"),
        F.when(valid, F.lower(fld[3])).alias("state"))


def dispatch_line_parse(spark: SparkSession, base: str) -> DataFrame:
    """Dispatch files read line by line into typed records, invalid lines flagged."""
    return parse_dispatch_lines(load(spark, base, "dispatch_lines"))


_DISPATCH_SQL = """(SELECT file_name, line, f,
    len(f) = 4 AND trim(f[1]) <> 'policeId' AND trim(f[1]) <> '' AND trim(f[2]) <> ''
    AND regexp_full_match(trim(f[3]), '[0-9]+') AND trim(f[4]) <> '' AS valid
  FROM (SELECT *, string_split(trim(line), ',') AS f FROM dispatch_lines))"""

DISPATCH_LINE_PARSE_SQL = f"""
SELECT file_name, line, coalesce(valid, false) AS valid,
  CASE WHEN valid THEN trim(f[1]) END AS police_id, CASE WHEN valid THEN upper(trim(f[2])) END AS car,
  CASE WHEN valid THEN CAST(trim(f[3]) AS BIGINT) END AS police_time, CASE WHEN valid THEN lower(trim(f[4])) END AS state
FROM {_DISPATCH_SQL} d
"""


def dispatches(spark: SparkSession, base: str) -> DataFrame:
    """Valid dispatch records (repeated lines kept)."""
    return dispatch_line_parse(spark, base).filter("valid")


def dispatch_violation_pairs(spark: SparkSession, base: str, within_ms: int = 10_000) -> DataFrame:
    """Over-speed violations paired with dispatches of the same car within ``within_ms``
    either way (both ends included), through a bucketed range join."""
    v = over_speed(spark, base).select("log_pos", "car", "action_time", "speed")
    d = dispatches(spark, base).select("car", "police_id", "police_time", F.col("state").alias("police_state"))
    p = interval_join(v, d, ["car"], "action_time", "police_time", -within_ms, within_ms)
    return p.select("log_pos", "car", "action_time", "speed", "police_id", "police_time", "police_state")


DISPATCH_VIOLATION_PAIRS_SQL = f"""
WITH v AS (SELECT * FROM {_over_sql('60.0')} x WHERE speed > lim * 1.2),
d AS (SELECT trim(f[1]) AS police_id, upper(trim(f[2])) AS car, CAST(trim(f[3]) AS BIGINT) AS police_time,
             lower(trim(f[4])) AS police_state FROM {_DISPATCH_SQL} x WHERE valid)
SELECT v.log_pos, v.car, v.action_time, v.speed, d.police_id, d.police_time, d.police_state
FROM v JOIN d ON v.car = d.car AND d.police_time BETWEEN v.action_time - 10000 AND v.action_time + 10000
"""


def dispatch_violation_reconcile(spark: SparkSession, base: str, timeout_ms: int = 5_000) -> DataFrame:
    """One-to-one matching of violations and dispatches per car, in either order."""
    v = over_speed(spark, base).select("car", "log_pos", "action_time")
    d = dispatches(spark, base).select("car", "police_id", "police_time")
    return reconcile_streams(v, d, timeout_ms)


def watchlist_from_dispatches(lines: DataFrame, state: str = "dispatched") -> DataFrame:
    """Cars under police dispatch: four-field lines whose state is ``state`` (any case)."""
    f = F.split(F.trim(F.col("line")), ",", -1)
    return (lines.filter((F.size(f) == 4) & (F.lower(F.trim(F.get(f, 3))) == state))
                 .select(F.upper(F.trim(F.get(f, 1))).alias("car")).distinct())


def watchlist_car_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Readings of watch-listed cars as a trail keyed ``car_actiontime``."""
    r = camera_readings(spark, base, need_speed=False,
                        cols=["action_time", *CHECKPOINT, "camera_id", "speed"])
    wl = watchlist_from_dispatches(load(spark, base, "dispatch_lines"))
    t = watchlist_track(r, wl, "car", "action_time")
    return t.select("track_key", "log_pos", "car", "action_time", *CHECKPOINT, "camera_id", "speed")


WATCHLIST_CAR_TRACKS_SQL = f"""
WITH w AS (SELECT DISTINCT upper(trim(string_split(trim(line), ',')[2])) AS car FROM dispatch_lines
           WHERE len(string_split(trim(line), ',')) = 4 AND lower(trim(string_split(trim(line), ',')[4])) = 'dispatched'),
r AS (SELECT * REPLACE (upper(trim(car)) AS car) FROM {T} t0 WHERE car IS NOT NULL AND trim(car) <> '')
SELECT r.car || '_' || CAST(r.action_time AS VARCHAR) AS track_key, r.log_pos, r.car, r.action_time,
       r.area_id, r.road_id, r.monitor_id, r.camera_id, r.speed
FROM r SEMI JOIN w ON r.car = w.car
"""


def car_count_window_sums(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Sum of speeds over each five consecutive readings of a car."""
    r = camera_readings(spark, base, cols=[], dedup=False)
    return count_window(r, ["car"], n, "log_pos", "speed", width=ORDER_WIDTH, distinct_input=True).select(
        "car", "group_no", "first_log_pos", "last_log_pos", "speed_sum")


CAR_COUNT_WINDOW_SUMS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY car ORDER BY log_pos) AS rn FROM {CLEAN_T} c)
SELECT car, (rn - 1) // 5 + 1 AS group_no, min(log_pos) AS first_log_pos, max(log_pos) AS last_log_pos,
       sum(speed) AS speed_sum
FROM r GROUP BY car, (rn - 1) // 5 + 1 HAVING count(*) = 5
"""


def car_sliding_count_sums(spark: SparkSession, base: str, size: int = 4, slide: int = 3) -> DataFrame:
    """On every ``slide``-th reading of a car, the sum of speeds over its last ``size``
    readings."""
    r = camera_readings(spark, base, cols=[], dedup=False)
    return sliding_count_window(r, ["car"], size, slide, "log_pos", "speed", width=ORDER_WIDTH,
                                distinct_input=True).select(
        "car", "reading_no", "log_pos", "speed_sum", "n")


CAR_SLIDING_COUNT_SUMS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY car ORDER BY log_pos) AS rn FROM {CLEAN_T} c),
s AS (SELECT car, rn, log_pos, sum(speed) OVER (PARTITION BY car ORDER BY rn ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS speed_sum,
             count(*) OVER (PARTITION BY car ORDER BY rn ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n FROM r)
SELECT car, rn AS reading_no, log_pos, speed_sum, CAST(n AS INTEGER) AS n FROM s WHERE rn % 3 = 0
"""


def speeding_batches(spark: SparkSession, base: str, threshold: float = 100.0, n: int = 3, keys=()) -> DataFrame:
    """Readings above ``threshold`` in arrival order, emitted in batches of ``n``."""
    r = distinct_by(load(spark, base, "traffic_readings"), "log_pos", ["speed", *keys], dedup=False)
    return threshold_batches(r, "speed", threshold, n, "log_pos", keys, width=ORDER_WIDTH, distinct_input=True).select(
        *keys, "batch_no", "log_pos_list", "speeds")


SPEEDING_BATCHES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY log_pos) AS rn FROM {T} t0 WHERE speed > 100)
SELECT (rn - 1) // 3 + 1 AS batch_no, list(log_pos ORDER BY log_pos) AS log_pos_list,
       list(speed ORDER BY log_pos) AS speeds
FROM r GROUP BY (rn - 1) // 3 + 1 HAVING count(*) = 3
"""


def five_fast_readings(spark: SparkSession, base: str, threshold: float = 100.0, n: int = 5) -> DataFrame:
    """Fast readings that begin a run of ``n`` fast readings of the same car (gaps allowed):
    those with at least ``n - 1`` later fast readings, counted by a reverse bucketed scan."""
    r = camera_readings(spark, base, need_speed=False, cols=["action_time", "speed"])
    d = match_times(r, "car", F.col("speed") > threshold, n, ["action_time", "log_pos"],
                    -bucket_of("action_time", TIME_WIDTH))
    return d.select("car", "log_pos", "action_time", "speed")


FIVE_FAST_READINGS_SQL = f"""
WITH r AS (SELECT * REPLACE (upper(trim(car)) AS car) FROM {T} t0 WHERE car IS NOT NULL AND trim(car) <> '' AND speed > 100),
c AS (SELECT *, count(*) OVER (PARTITION BY car ORDER BY action_time DESC, log_pos DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later FROM r)
SELECT car, log_pos, action_time, speed FROM c WHERE later >= 4
"""


def checkpoint_minute_speed_lists(spark: SparkSession, base: str, size_ms: int = 60_000) -> DataFrame:
    """Each checkpoint's minute of readings handed to a list function: sorted speeds."""
    r = distinct_by(load(spark, base, "traffic_readings"), "log_pos", [*CHECKPOINT, "action_time", "speed"])
    r = r.filter(F.col("speed").isNotNull() & (F.col("speed") >= 0)).withColumn("ts", ms_to_ts("action_time"))
    out = window_contents(r, CHECKPOINT, "ts", size_ms, "speed", name="speeds")
    return out.select(*CHECKPOINT, "window_start", "window_end", "speeds", "n")


CHECKPOINT_MINUTE_SPEED_LISTS_SQL = f"""
SELECT area_id, road_id, monitor_id, make_timestamp((action_time // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((action_time // 60000) * 60000 + 60000) * 1000) AS window_end,
       list(speed ORDER BY speed) AS speeds, count(*) AS n
FROM {T} t0 WHERE speed IS NOT NULL AND speed >= 0 GROUP BY ALL
"""


def speed_stream_metrics(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Row counts and speed distribution of the camera ingest as one row (the same
    expressions feed ``observe`` on a streaming or writing ingest)."""
    return load(spark, base, "traffic_readings").agg(*speed_metric_exprs(accuracy))


def speed_metric_exprs(accuracy: int = 10_000):
    s = F.col("speed")
    ok = F.when(s >= 0, s)
    return [F.count(F.lit(1)).alias("rows"), F.count_if(s.isNull()).alias("null_speed"),
            F.count_if(s < 0).alias("bad_speed"), F.max(s).alias("max_speed"),
            F.percentile_approx(ok, 0.5, accuracy).alias("p50"),
            F.percentile_approx(ok, 0.95, accuracy).alias("p95")]


def plate_observations(spark: SparkSession, base: str) -> DataFrame:
    """Camera sightings and GPS reports as one bag of plate observations."""
    cam = distinct_by(load(spark, base, "traffic_readings"), "log_pos", ["car", "action_time", "monitor_id", "speed"])
    gps = gps_reports(spark, base, ["plate_no", "send_time", "velocity"])
    a = cam.select(F.lit("camera").alias("source"), "log_pos", clean_plate("car").alias("plate"),
                   F.col("action_time").alias("obs_time"), F.col("monitor_id").alias("place"), "speed")
    b = gps.select(F.lit("gps").alias("source"), "log_pos", clean_plate("plate_no").alias("plate"),
                   F.col("send_time").alias("obs_time"), F.lit(None).cast("string").alias("place"),
                   F.col("velocity").alias("speed"))
    return a.unionByName(b).filter(F.col("plate").isNotNull())


def plate_position_union(spark: SparkSession, base: str) -> DataFrame:
    """Union of camera sightings and GPS reports with a common shape."""
    return plate_observations(spark, base)


PLATE_POSITION_UNION_SQL = f"""
SELECT * FROM (
  SELECT 'camera' AS source, log_pos, upper(trim(car)) AS plate, action_time AS obs_time, monitor_id AS place, speed FROM {T} a
  UNION ALL
  SELECT 'gps', log_pos, upper(trim(plate_no)), send_time, NULL, velocity FROM {G} b)
WHERE plate IS NOT NULL AND plate <> ''
"""


def all_seen_plates(spark: SparkSession, base: str) -> DataFrame:
    """Distinct plates seen by cameras or GPS terminals."""
    a = load(spark, base, "traffic_readings").select(clean_plate("car").alias("plate"))
    b = load(spark, base, "vehicle_reports").select(clean_plate("plate_no").alias("plate"))
    return a.union(b).filter(F.col("plate").isNotNull()).distinct()


ALL_SEEN_PLATES_SQL = """
SELECT plate FROM (SELECT upper(trim(car)) AS plate FROM traffic_readings
                   UNION SELECT upper(trim(plate_no)) FROM vehicle_reports)
WHERE plate IS NOT NULL AND plate <> ''
"""


def camera_gps_sides(spark: SparkSession, base: str, size_ms: int = 10_000, delay_ms: int = 5_100):
    """Both sides of the camera/GPS window joins: kept rows with plate and window."""
    cam = distinct_by(load(spark, base, "traffic_readings"), "log_pos", ["car", "action_time", "monitor_id"], dedup=False)
    cam = cam.withColumn("plate", clean_plate("car")).filter(F.col("plate").isNotNull())
    gps = gps_reports(spark, base, ["plate_no", "send_time", "latitude", "longitude"], dedup=False)
    gps = gps.withColumn("plate", clean_plate("plate_no")).filter(F.col("plate").isNotNull())
    return (window_sides(cam, "plate", "action_time", "log_pos", size_ms, delay_ms),
            window_sides(gps, "plate", "send_time", "log_pos", size_ms, delay_ms))


def camera_gps_window_inner(spark: SparkSession, base: str) -> DataFrame:
    """Camera and GPS rows of the same plate in the same ten-second window."""
    cam, gps = camera_gps_sides(spark, base)
    j = window_join_inner(cam.select("plate", "window_start", F.col("log_pos").alias("cam_log_pos"), "action_time"),
                          gps.select("plate", "window_start", F.col("log_pos").alias("gps_log_pos"), "send_time"),
                          "plate")
    return j.select("plate", "window_start", "cam_log_pos", "gps_log_pos", "action_time", "send_time")


def camera_gps_window_left(spark: SparkSession, base: str) -> DataFrame:
    """The inner pairs plus camera rows with no GPS row in their window."""
    cam, gps = camera_gps_sides(spark, base)
    j = window_join_left(cam.select("plate", "window_start", F.col("log_pos").alias("cam_log_pos"), "action_time"),
                         gps.select("plate", "window_start", F.col("log_pos").alias("gps_log_pos"), "send_time"),
                         "plate")
    return j.select("plate", "window_start", "cam_log_pos", "gps_log_pos", "action_time", "send_time")


def camera_gps_window_full(spark: SparkSession, base: str) -> DataFrame:
    """One row per plate and window with the last camera row and the last GPS row."""
    cam, gps = camera_gps_sides(spark, base)
    j = window_join_full(cam, gps, "plate", "log_pos", ["log_pos", "monitor_id"], ["log_pos", "latitude", "longitude"])
    return j.select("plate", "window_start", F.col("__l.log_pos").alias("cam_log_pos"),
                    F.col("__l.monitor_id").alias("monitor_id"), F.col("__r.log_pos").alias("gps_log_pos"),
                    F.col("__r.latitude").alias("latitude"), F.col("__r.longitude").alias("longitude"))


_SIDES_SQL = f"""
c0 AS (SELECT log_pos, upper(trim(car)) AS plate, action_time, monitor_id FROM {T} a WHERE car IS NOT NULL AND trim(car) <> ''),
c AS (SELECT *, (action_time // 10000) * 10000 AS ws FROM (
        SELECT *, max(action_time) OVER (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5100 AS wm FROM c0)
      WHERE wm IS NULL OR (action_time // 10000) * 10000 + 10000 - 1 > wm),
g0 AS (SELECT log_pos, upper(trim(plate_no)) AS plate, send_time, latitude, longitude FROM {G} b
       WHERE plate_no IS NOT NULL AND trim(plate_no) <> ''),
g AS (SELECT *, (send_time // 10000) * 10000 AS ws FROM (
        SELECT *, max(send_time) OVER (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5100 AS wm FROM g0)
      WHERE wm IS NULL OR (send_time // 10000) * 10000 + 10000 - 1 > wm)"""

CAMERA_GPS_WINDOW_INNER_SQL = f"""
WITH {_SIDES_SQL}
SELECT c.plate, make_timestamp(c.ws * 1000) AS window_start, c.log_pos AS cam_log_pos, g.log_pos AS gps_log_pos,
       c.action_time, g.send_time
FROM c JOIN g ON c.plate = g.plate AND c.ws = g.ws
"""

CAMERA_GPS_WINDOW_LEFT_SQL = f"""
WITH {_SIDES_SQL}
SELECT c.plate, make_timestamp(c.ws * 1000) AS window_start, c.log_pos AS cam_log_pos, g.log_pos AS gps_log_pos,
       c.action_time, g.send_time
FROM c LEFT JOIN g ON c.plate = g.plate AND c.ws = g.ws
"""

CAMERA_GPS_WINDOW_FULL_SQL = f"""
WITH {_SIDES_SQL},
cl AS (SELECT plate, ws, arg_max(log_pos, log_pos) AS cam_log_pos, arg_max(monitor_id, log_pos) AS monitor_id FROM c GROUP BY ALL),
gl AS (SELECT plate, ws, arg_max(log_pos, log_pos) AS gps_log_pos, arg_max(latitude, log_pos) AS latitude,
              arg_max(longitude, log_pos) AS longitude FROM g GROUP BY ALL)
SELECT coalesce(cl.plate, gl.plate) AS plate, make_timestamp(coalesce(cl.ws, gl.ws) * 1000) AS window_start,
       cam_log_pos, monitor_id, gps_log_pos, latitude, longitude
FROM cl FULL JOIN gl ON cl.plate = gl.plate AND cl.ws = gl.ws
"""


CAMERA_LINE_SCHEMA = ("area_id string, road_id string, monitor_id string, camera_id string, "
                      "action_time bigint, car string, speed double")


def camera_lines(readings: DataFrame, sep: str = "\t") -> DataFrame:
    """Readings rendered as the cameras' tab-separated lines (the raw feed format)."""
    return readings.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in
                                              ["area_id", "road_id", "monitor_id", "camera_id", "action_time",
                                               "car", "speed"]]).alias("value"))


def parse_camera_lines(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Tab-separated camera lines to typed readings; short or unreadable lines dropped."""
    from tidewater.operators.transforms import parse_events
    return parse_events(lines, "value", sep, CAMERA_LINE_SCHEMA)
