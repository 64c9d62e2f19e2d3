"""Jobs over live-video gifts and the video catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import s_to_ts
from tidewater.operators.aggregates import demographic_reports, group_average
from tidewater.functions.sql_functions import udaf_window_sum, udtf_split_columns
from tidewater.operators.dates import age_records
from tidewater.operators.joins import join_totals
from tidewater.operators.ml import hash_split, logistic_classify
from tidewater.operators.ranking import render_ranked_list, top_n_per_group
from tidewater.operators.scan import bucket_of
from tidewater.operators.sequences import running_total
from tidewater.operators.setops import add_relations
from tidewater.operators.windows import window_aggregate
from tidewater.plans.common import gifts
from tidewater.sources.sinks import to_wide_cells
from tidewater.sources.tables import load

# gifts whose gold is all digits, as DuckDB text
_GIFTS = "(SELECT *, CAST(trim(gold) AS BIGINT) AS g FROM gift_records WHERE regexp_full_match(trim(gold), '[0-9]+'))"


def owner_area_totals(spark: SparkSession, base: str) -> DataFrame:
    """Gold per video aggregated first, then joined to the catalogue and summed per
    (owner, area): aggregating before the join shrinks the hot video to one row."""
    v = load(spark, base, "videos").select("vid", "uid", "area")
    return join_totals(gifts(spark, base), v, "vid", F.col("gold_n"), ["uid", "area"], "total_gold")


def gift_owner_area_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total gift gold per video owner and area."""
    return owner_area_totals(spark, base)


GIFT_OWNER_AREA_TOTALS_SQL = f"""
SELECT v.uid, v.area, sum(s.gold) AS total_gold
FROM (SELECT vid, sum(g) AS gold FROM {_GIFTS} g GROUP BY vid) s JOIN videos v USING (vid)
GROUP BY v.uid, v.area
"""


def top_gold_earners_per_area(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` top-earning owners per area rendered as ``uid:total,uid:total``."""
    t = owner_area_totals(spark, base)
    top = top_n_per_group(t, ["area"], [F.col("total_gold").desc(), F.col("uid").asc()], n)
    return render_ranked_list(top, ["area"], "rank", F.concat_ws(":", "uid", F.col("total_gold").cast("string")), "top3")


TOP_GOLD_EARNERS_PER_AREA_SQL = f"""
WITH t AS (SELECT v.uid, v.area, sum(s.gold) AS total
           FROM (SELECT vid, sum(g) AS gold FROM {_GIFTS} g GROUP BY vid) s JOIN videos v USING (vid) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY total DESC, uid) AS rk FROM t)
SELECT area, string_agg(uid || ':' || CAST(total AS VARCHAR), ',' ORDER BY rk) AS top3 FROM r WHERE rk <= 3 GROUP BY area
"""


def gift_gold_tumbling(spark: SparkSession, base: str, size_ms: int = 10_000) -> DataFrame:
    """Gold and gift count per sender in tumbling event-time windows."""
    g = gifts(spark, base).withColumn("ts", s_to_ts("timestamp"))
    return window_aggregate(g, ["uid"], "ts", [F.sum("gold_n").alias("gold"), F.count(F.lit(1)).alias("gifts")],
                            size_ms)


GIFT_GOLD_TUMBLING_SQL = f"""
SELECT uid, make_timestamp((timestamp // 10) * 10 * 1000000) AS window_start,
       make_timestamp(((timestamp // 10) * 10 + 10) * 1000000) AS window_end, sum(g) AS gold, count(*) AS gifts
FROM {_GIFTS} x GROUP BY ALL
"""


def video_gold_sliding(spark: SparkSession, base: str, size_ms: int = 10_000, slide_ms: int = 2_000) -> DataFrame:
    """Gold and gift count per video over sliding windows."""
    g = gifts(spark, base).withColumn("ts", s_to_ts("timestamp"))
    return window_aggregate(g, ["vid"], "ts", [F.sum("gold_n").alias("gold"), F.count(F.lit(1)).alias("gifts")],
                            size_ms, slide_ms)


VIDEO_GOLD_SLIDING_SQL = f"""
WITH x AS (SELECT g.*, (timestamp // 2 - k) * 2 AS ws FROM {_GIFTS} g, range(5) t(k))
SELECT vid, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       sum(g) AS gold, count(*) AS gifts FROM x GROUP BY vid, ws
"""


def gift_running_total(spark: SparkSession, base: str, width_s: int = 3_600) -> DataFrame:
    """Running gold per sender, one output per gift, in (time, vid, good, gold, type) order."""
    g = gifts(spark, base).select("uid", "vid", "good_id", "timestamp", F.col("gold_n").alias("gold"), "type")
    d = running_total(g, ["uid"], "gold", ["timestamp", "vid", "good_id", "gold", "type"],
                      bucket_of("timestamp", width_s), name="running_gold", levels=1)
    return d.select("uid", "vid", "good_id", "timestamp", "gold", "running_gold")


GIFT_RUNNING_TOTAL_SQL = f"""
SELECT uid, vid, good_id, timestamp, g AS gold,
       sum(g) OVER (PARTITION BY uid ORDER BY timestamp, vid, good_id, g, type ROWS UNBOUNDED PRECEDING) AS running_gold
FROM {_GIFTS} x
"""


def gift_video_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each gift with its video's owner, area and type (nulls when the video is unknown)."""
    v = load(spark, base, "videos").select("vid", F.col("uid").alias("owner_uid"), "area",
                                            F.col("type").alias("video_type"))
    g = load(spark, base, "gift_records").select("uid", "vid", "good_id", "gold", "timestamp")
    return g.join(v, "vid", "left").select("uid", "vid", "good_id", "gold", "timestamp", "owner_uid", "area",
                                           "video_type")


GIFT_VIDEO_LOOKUP_SQL = """
SELECT g.uid, g.vid, g.good_id, g.gold, g.timestamp, v.uid AS owner_uid, v.area, v.type AS video_type
FROM gift_records g LEFT JOIN videos v USING (vid)
"""


def gift_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (sender, video owner) pairs of gifts."""
    # one row per sender and video before the join, so a hot video brings no more than its senders
    g = load(spark, base, "gift_records").select(F.col("uid").alias("user_id"), "vid").distinct()
    v = load(spark, base, "videos").select("vid", F.col("uid").alias("rel_user_id"))
    return g.join(v, "vid").select("user_id", "rel_user_id").distinct()


def gift_relation_mirror(spark: SparkSession, base: str) -> DataFrame:
    """Gift relations stored with their mirror edges."""
    return add_relations(gift_edges(spark, base), "gift")


_GIFT_EDGES = "(SELECT DISTINCT g.uid AS s, v.uid AS o FROM gift_records g JOIN videos v USING (vid))"

GIFT_RELATION_MIRROR_SQL = f"""
SELECT DISTINCT * FROM (SELECT s AS user_id, o AS rel_user_id, 'gift' AS rel_type, 1 AS by_type FROM {_GIFT_EDGES} e
                        UNION ALL SELECT o, s, 'gift', 0 FROM {_GIFT_EDGES} e)
"""


def video_watch_average(spark: SparkSession, base: str) -> DataFrame:
    """Mean watch count and video count per (area, type)."""
    v = load(spark, base, "videos")
    return group_average(v, ["area", "type"], "watch_num", "avg_watch").withColumnRenamed("rows", "videos")


VIDEO_WATCH_AVERAGE_SQL = "SELECT area, type, avg(watch_num) AS avg_watch, count(*) AS videos FROM videos GROUP BY ALL"


def video_grouped_reports(spark: SparkSession, base: str) -> DataFrame:
    """Four grouped-mean reports over the catalogue in one pass (grouping sets): integer
    means truncated toward zero, share means over parseable values, ranked per report."""
    v = load(spark, base, "videos")
    reports = {"by_area": ["area"], "by_type": ["type"], "by_status": ["status"], "by_area_type": ["area", "type"]}
    r = demographic_reports(v, reports, "watch_num", F.trim("share_num").try_cast("double"))
    return r.select("report", "grp", F.col("mean_int").alias("mean_watch"), F.col("mean_double").alias("mean_share"),
                    "rank")


VIDEO_GROUPED_REPORTS_SQL = """
WITH v AS (SELECT *, TRY_CAST(trim(share_num) AS DOUBLE) AS share FROM videos),
g AS (SELECT 'by_area' AS report, area AS grp, sum(watch_num) AS s, count(watch_num) AS c, avg(share) AS ms FROM v GROUP BY area
      UNION ALL SELECT 'by_type', type, sum(watch_num), count(watch_num), avg(share) FROM v GROUP BY type
      UNION ALL SELECT 'by_status', status, sum(watch_num), count(watch_num), avg(share) FROM v GROUP BY status
      UNION ALL SELECT 'by_area_type', area || '|' || type, sum(watch_num), count(watch_num), avg(share) FROM v GROUP BY area, type)
SELECT report, grp, CAST(trunc(s / c) AS BIGINT) AS mean_watch, ms AS mean_share,
       CAST(row_number() OVER (PARTITION BY report ORDER BY trunc(s / c) DESC, grp) AS INTEGER) AS rank
FROM g
"""


def video_start_split(spark: SparkSession, base: str) -> DataFrame:
    """The start time text split laterally into date and clock text."""
    v = load(spark, base, "videos").select("vid", "start_time")
    return udtf_split_columns(v, "start_time", " ", ("start_date", "start_clock")).select("vid", "start_date",
                                                                                        "start_clock")


VIDEO_START_SPLIT_SQL = """
SELECT vid, CASE WHEN instr(start_time, ' ') > 0 THEN substr(start_time, 1, instr(start_time, ' ') - 1) END AS start_date,
       CASE WHEN instr(start_time, ' ') > 0 THEN substr(start_time, instr(start_time, ' ') + 1) END AS start_clock
FROM videos
"""


def video_wide_cells(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows as wide-store cells keyed by a hashed vid."""
    return to_wide_cells(load(spark, base, "videos"), ["vid"], "info")


VIDEO_WIDE_CELLS_SQL = """
WITH k AS (SELECT *, CAST(vid AS VARCHAR) AS kt FROM videos),
c AS (SELECT substr(md5(kt), 1, 8) || '_' || kt AS row_key, uid, area, status, start_time, end_time, share_num, type,
             CAST(watch_num AS VARCHAR) AS watch_num FROM k)
SELECT row_key, 'info' AS family, upper(qualifier) AS qualifier, value
FROM (UNPIVOT c ON uid, area, status, start_time, end_time, share_num, type, watch_num INTO NAME qualifier VALUE value)
WHERE value IS NOT NULL
"""


def video_age_records(spark: SparkSession, base: str) -> DataFrame:
    """Elapsed days, months and years between a video's start and end, with an age band."""
    v = load(spark, base, "videos").select("vid", "start_time", "end_time")
    return age_records(v, "start_time", "end_time").select("vid", "days", "months", "years", "band")


def video_type_logistic(spark: SparkSession, base: str, train_share: int = 80, model_path: str | None = None) -> DataFrame:
    """Multiclass logistic regression of video type from watch count, share count and
    duration, on a split by a hash of vid; returns predictions and the test accuracy."""
    v = load(spark, base, "videos")
    fmt = F.lit("yyyy-MM-dd HH:mm:ss")
    dur = (F.unix_timestamp(F.try_to_timestamp("end_time", fmt)) - F.unix_timestamp(F.try_to_timestamp("start_time", fmt))) / 60
    d = v.select("vid", "type", F.col("watch_num").cast("double").alias("watch"),
                 F.coalesce(F.trim("share_num").try_cast("double"), F.lit(0.0)).alias("share"),
                 F.coalesce(dur, F.lit(0.0)).cast("double").alias("minutes"),
                 hash_split(F.col("vid"), train_share).alias("split"))
    scored, acc = logistic_classify(d, ["watch", "share", "minutes"], "type", model_path=model_path)
    return scored.select("vid", "split", "type", "prediction", F.lit(acc).cast("double").alias("accuracy"))


def totals_with_opening(opening: DataFrame, stream: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: the stored opening total (0 if absent) plus the streamed amounts, each
    amount counted once: both sides are aggregated to one row per key before joining."""
    o = opening.groupBy(key).agg(F.sum(value).alias("opening"))
    s = stream.groupBy(key).agg(F.sum(value).alias("streamed"))
    j = o.join(s, key, "full")
    return j.select(key, F.coalesce("opening", F.lit(0)).cast("long").alias("opening"),
                    F.coalesce("streamed", F.lit(0)).cast("long").alias("streamed"),
                    (F.coalesce("opening", F.lit(0)) + F.coalesce("streamed", F.lit(0))).cast("long").alias("total"))


VIDEO_AGE_RECORDS_SQL = """
WITH v AS (SELECT vid, TRY_STRPTIME(start_time, '%Y-%m-%d %H:%M:%S') AS s, TRY_STRPTIME(end_time, '%Y-%m-%d %H:%M:%S') AS e
           FROM videos),
a AS (SELECT *, year(e) - year(s) AS y0 FROM v),
b AS (SELECT *, CASE WHEN s + to_years(CAST(y0 AS INTEGER)) > e THEN y0 - 1 ELSE y0 END AS y FROM a),
c AS (SELECT *, s + to_years(CAST(y AS INTEGER)) AS b1 FROM b),
d AS (SELECT *, (year(e) - year(b1)) * 12 + month(e) - month(b1) AS m0 FROM c),
f AS (SELECT *, CASE WHEN b1 + to_months(CAST(m0 AS INTEGER)) > e THEN m0 - 1 ELSE m0 END AS m FROM d),
g AS (SELECT *, floor(epoch(e - (b1 + to_months(CAST(m AS INTEGER)))) / 86400) AS dd, epoch(e) - epoch(s) AS secs FROM f)
SELECT vid, CAST(floor(secs / 86400) AS BIGINT) AS days,
       round(CAST(y * 12 + m AS DECIMAL(38, 12)) + CAST(dd AS DECIMAL(38, 12)) / 30, 6)::DECIMAL(18, 6) AS months,
       round(CAST(y AS DECIMAL(38, 12)) + CAST(m AS DECIMAL(38, 12)) / 12 + CAST(dd AS DECIMAL(38, 12)) / 365, 6)::DECIMAL(18, 6) AS years,
       CASE WHEN s IS NULL OR e IS NULL THEN NULL WHEN secs < 60 THEN 'just_now' WHEN secs < 2700 THEN 'minutes'
            WHEN secs < 86400 THEN 'hours' WHEN secs < 172800 THEN 'yesterday' WHEN secs < 2592000 THEN 'days'
            WHEN secs < 29030400 THEN 'months' ELSE 'years' END AS band
FROM g
"""


def video_gold_user_aggregate(spark: SparkSession, base: str, size_ms: int = 2_000) -> DataFrame:
    """Gold per video per tumbling window through the SQL-registered user aggregate."""
    g = gifts(spark, base).withColumn("ts", s_to_ts("timestamp"))
    out = udaf_window_sum(g, ["vid"], "ts", size_ms, "gold_n", name="gold")
    return out.withColumn("gold", F.col("gold").cast("long"))


VIDEO_GOLD_USER_AGGREGATE_SQL = f"""
SELECT vid, make_timestamp((timestamp // 2) * 2 * 1000000) AS window_start,
       make_timestamp(((timestamp // 2) * 2 + 2) * 1000000) AS window_end, sum(g) AS gold
FROM {_GIFTS} x GROUP BY ALL
"""
