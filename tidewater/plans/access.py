"""Jobs over the app access log: hot products, page views, visitors, sessions, dedup,
sequence patterns, lateness audits, changelogs and the calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import ms_to_ts, utc_date_of_ms
from tidewater.functions.sql_functions import udf_window_labels
from tidewater.operators.aggregates import (
    distinct_keys, group_having, page_views, unique_visitors, unique_visitors_approx,
)
from tidewater.operators.dates import calendar_dimension as calendar_table
from tidewater.operators.dates import extract_region
from tidewater.operators.ranking import order_limit, top_n_per_group
from tidewater.operators.scan import bucket_of
from tidewater.operators.sequences import flag_first_seen, match_followed_by, match_next
from tidewater.operators.stateful import expiring_dedup
from tidewater.operators.windows import (
    allowed_lateness_agg, changelog_agg, closed_on_arrival, sessionize, split_late, split_late_by_marker,
    watermark_before, with_windows,
)
from tidewater.plans.common import access_events, access_records, dedup_sql
from tidewater.sources.tables import load

R = dedup_sql("app_access", "log_pos")
ORDER_WIDTH = 1 << 12
TIME_WIDTH = 60_000


def hot_products_sliding_top3(spark: SparkSession, base: str, size_ms: int = 300_000,
                              slide_ms: int = 60_000, delay_ms: int = 20_000, n: int = 3) -> DataFrame:
    """The ``n`` most counted products per (window, event, category) over sliding windows.

    Lateness follows a stream with a ``delay_ms`` watermark: a record does not count in a
    window that had closed when it arrived (arrival order is ``log_pos``). The watermark
    moves on every record, including ``startup`` and product-less ones, which are left out
    of the counts afterwards.
    """
    recs = watermark_before(access_events(spark, base, ["time", "event", "product"], dedup=False),
                            "log_pos", "time", delay_ms, distinct_input=True)
    recs = recs.filter((F.col("event") != "startup") & F.col("product.name").isNotNull())
    counted = (with_windows(recs.select(ms_to_ts("time").alias("ts"), "watermark_ms", "event",
                                        F.col("product.category").alias("category"),
                                        F.col("product.name").alias("product")),
                            "ts", size_ms, slide_ms)
               .filter(~closed_on_arrival(F.col("window_end"), F.col("watermark_ms"))))
    counts = counted.groupBy("window_start", "window_end", "event", "category", "product").agg(
        F.count(F.lit(1)).alias("cnt"))
    # a record counts only in the windows still open when it arrived, so the windowed
    # count is taken over the (record, window) pairs rather than through window_top_n
    ranked = top_n_per_group(counts, ["window_start", "event", "category"],
                             [F.col("cnt").desc(), F.col("product").asc()], n)
    return ranked.select("window_start", "window_end", "event", "category", "rank", "product", "cnt")


HOT_PRODUCTS_SLIDING_TOP3_SQL = f"""
WITH r AS {R},
w AS (SELECT *, max(time) OVER (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20000 AS wm
      FROM r),
f AS (SELECT time, wm, lower(trim(event)) AS event, product.category AS category, product.name AS product
      FROM w WHERE lower(trim(event)) <> 'startup' AND product.name IS NOT NULL),
x AS (SELECT f.*, (time // 60000 - k) * 60000 AS ws FROM f, range(5) t(k)),
c AS (SELECT ws, event, category, product, count(*) AS cnt FROM x
      WHERE wm IS NULL OR ws + 300000 - 1 > wm GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY ws, event, category ORDER BY cnt DESC, product) AS rank FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
       event, category, CAST(rank AS INTEGER) AS rank, product, cnt
FROM rk WHERE rank <= 3
"""


def channel_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page views and the latest event time per channel; replays count once."""
    recs = access_records(spark, base, ["channel", "time"])
    return page_views(recs, ["channel"], last="time").select("channel", "pv", ms_to_ts("last_time").alias("last_time"))


CHANNEL_PAGE_VIEWS_SQL = f"""
SELECT channel, count(*) AS pv, make_timestamp(max(time) * 1000) AS last_time FROM {R} r GROUP BY channel
"""


def _visitor():
    return F.when(F.col("uid").isNotNull() & (F.trim(F.col("uid")) != ""), F.col("uid"))


def daily_product_pv_uv(spark: SparkSession, base: str) -> DataFrame:
    """Exact daily page views and distinct visitors per product."""
    recs = access_records(spark, base, ["time", "uid", "product"]).filter(F.col("product.name").isNotNull())
    d = recs.select(utc_date_of_ms("time").alias("day"), F.col("product.name").alias("product"),
                    _visitor().alias("visitor"))
    return unique_visitors(d, ["day", "product"], F.col("visitor"))


DAILY_PRODUCT_PV_UV_SQL = f"""
SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day, product.name AS product, count(*) AS pv,
       count(DISTINCT CASE WHEN uid IS NOT NULL AND trim(uid) <> '' THEN uid END) AS uv
FROM {R} r WHERE product.name IS NOT NULL GROUP BY ALL
"""


def daily_product_uv_sketches(spark: SparkSession, base: str, lg_k: int = 12) -> DataFrame:
    """Mergeable HyperLogLog sketches of daily visitors per product (``sketch`` column)."""
    recs = access_records(spark, base, ["time", "uid", "product"]).filter(F.col("product.name").isNotNull())
    vis = recs.select(utc_date_of_ms("time").alias("day"), F.col("product.name").alias("product"),
                      _visitor().alias("visitor"))
    return unique_visitors_approx(vis, ["day", "product"], F.col("visitor"), lg_k).drop("uv_est")


def daily_product_uv_approx(spark: SparkSession, base: str, lg_k: int = 12) -> DataFrame:
    """Approximate daily distinct visitors per product from mergeable sketches."""
    sk = daily_product_uv_sketches(spark, base, lg_k)
    return sk.select("day", "product", F.hll_sketch_estimate("sketch").alias("uv_est"))


def merge_uv_sketches(sketches: DataFrame, keys, name: str = "uv_est") -> DataFrame:
    """Merge per-day (or per-partition) sketches into coarser groups, e.g. weeks."""
    return sketches.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name))


def access_request_dedup(spark: SparkSession, base: str, ttl_ms: int = 129_600_000) -> DataFrame:
    """Keep the first record per request id; an id is forgotten ``ttl_ms`` after the record
    that was kept (dropped duplicates do not extend it). Event time, arrival order. The
    kept positions come from a constant-memory fold over request-sorted partitions that reads
    three columns. The whole records are shuffled once, by ``log_pos``: both the join with the
    kept positions and the dropping of replayed copies use this partitioning."""
    kept = expiring_dedup(access_records(spark, base, ["req_id", "time"], dedup=False), "req_id", "log_pos", "time", ttl_ms)
    return access_records(spark, base, dedup=False).join(kept, "log_pos", "left_semi").dropDuplicates(["log_pos"])


ACCESS_REQUEST_DEDUP_SQL = f"""
WITH RECURSIVE r AS {R},
chain(req_id, log_pos, time) AS (
  SELECT req_id, min(log_pos), arg_min(time, log_pos) FROM r GROUP BY req_id
  UNION ALL
  SELECT c.req_id, n.log_pos, n.time FROM chain c,
    LATERAL (SELECT log_pos, time FROM r WHERE r.req_id = c.req_id AND r.log_pos > c.log_pos
             AND r.time >= c.time + 129600000 ORDER BY log_pos LIMIT 1) n
)
SELECT r.* FROM r SEMI JOIN chain USING (log_pos)
"""


def first_startup_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flag each device's first startup within its device type.

    The first record per group is found with a (partially aggregated, skew-safe) min, and
    joined back on the unique ``log_pos`` rather than on the possibly hot group key.
    """
    st = access_events(spark, base, ["device_type", "device", "time"]).filter(F.col("event") == "startup")
    return flag_first_seen(st, ["device_type", "device"], ["time"], "log_pos").select(
        "log_pos", "device_type", "device", "time", "is_first")


FIRST_STARTUP_FLAGS_SQL = f"""
SELECT log_pos, device_type, device, time,
       row_number() OVER (PARTITION BY device_type, device ORDER BY time, log_pos) = 1 AS is_first
FROM {R} r WHERE lower(trim(event)) = 'startup'
"""


def distinct_user_products(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (user, product) pairs."""
    a = load(spark, base, "app_access").select("uid", F.col("product.name").alias("product"))
    return distinct_keys(a.filter(F.col("uid").isNotNull() & F.col("product").isNotNull()), ["uid", "product"])


DISTINCT_USER_PRODUCTS_SQL = """
SELECT DISTINCT uid, product.name AS product FROM app_access WHERE uid IS NOT NULL AND product.name IS NOT NULL
"""


def repeat_payers(spark: SparkSession, base: str, minimum: int = 2) -> DataFrame:
    """Users with at least ``minimum`` pay events, most first."""
    recs = access_events(spark, base, ["uid"]).filter((F.col("event") == "pay") & F.col("uid").isNotNull())
    return group_having(recs, ["uid"], minimum, name="pays")


REPEAT_PAYERS_SQL = f"""
SELECT uid, count(*) AS pays FROM {R} r WHERE uid IS NOT NULL AND lower(trim(event)) = 'pay'
GROUP BY uid HAVING count(*) >= 2
"""


def top_paid_products(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Global top ``n`` products by pay events."""
    recs = access_events(spark, base, ["product"]).filter(
        (F.col("event") == "pay") & F.col("product.name").isNotNull())
    counts = recs.groupBy(F.col("product.name").alias("product")).agg(F.count(F.lit(1)).alias("pays"))
    top = order_limit(counts, [F.col("pays").desc(), F.col("product").asc()], n, rank_name="rank")
    return top.select("rank", "product", "pays")


TOP_PAID_PRODUCTS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, product, pays FROM (
  SELECT product.name AS product, count(*) AS pays,
         row_number() OVER (ORDER BY count(*) DESC, product.name) AS rank
  FROM {R} r WHERE lower(trim(event)) = 'pay' AND product.name IS NOT NULL GROUP BY product.name)
WHERE rank <= 10
"""


def device_sessions(spark: SparkSession, base: str, gap_ms: int = 5_000) -> DataFrame:
    """Per-device sessions ending ``gap_ms`` after their last record, with pay counts."""
    recs = access_events(spark, base, ["device", "time"])
    tagged = sessionize(recs, ["device"], "time", gap_ms, "log_pos", width=TIME_WIDTH)
    return (tagged.groupBy("device", "session_start_ms")
                  .agg(F.max("time").alias("last"), F.count(F.lit(1)).alias("records"),
                       F.count_if(F.col("event") == "pay").alias("pays"))
                  .select("device", ms_to_ts("session_start_ms").alias("session_start"),
                          ms_to_ts(F.col("last") + gap_ms).alias("session_end"), "records", "pays"))


DEVICE_SESSIONS_SQL = f"""
WITH r AS {R},
g AS (SELECT *, CASE WHEN lag(time) OVER (PARTITION BY device ORDER BY time, log_pos) IS NULL
                       OR time - lag(time) OVER (PARTITION BY device ORDER BY time, log_pos) > 5000
                     THEN 1 ELSE 0 END AS s FROM r),
h AS (SELECT *, sum(s) OVER (PARTITION BY device ORDER BY time, log_pos ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT device, make_timestamp(min(time) * 1000) AS session_start, make_timestamp((max(time) + 5000) * 1000) AS session_end,
       count(*) AS records, count(*) FILTER (WHERE lower(trim(event)) = 'pay') AS pays
FROM h GROUP BY device, sid
"""


def event_count_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Unwindowed count per event as a changelog: a retraction of the old count (if any)
    and an addition of the new count for every record, in arrival order."""
    return changelog_agg(access_events(spark, base, [], dedup=False), ["event"], "log_pos", ORDER_WIDTH,
                         distinct_input=True).select(
        "log_pos", "kind", "event", "cnt")


EVENT_COUNT_CHANGELOG_SQL = f"""
WITH r AS (SELECT log_pos, lower(trim(event)) AS event FROM {R} r0),
c AS (SELECT *, count(*) OVER (PARTITION BY event ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c FROM r)
SELECT log_pos, 'retract' AS kind, event, c AS cnt FROM c WHERE c > 0
UNION ALL SELECT log_pos, 'add', event, c + 1 FROM c
"""


def addcart_then_order(spark: SparkSession, base: str) -> DataFrame:
    """An add-to-cart whose very next record of the same device is an order.

    Records are numbered per device with a bucketed scan, then each record meets its
    successor through an equi-join on (device, number) -- no per-device window.
    """
    recs = access_events(spark, base, ["device", "time"])
    m = match_next(recs, "device", ["time", "log_pos"], F.col("event") == "addcart", F.col("event") == "order",
                   bucket_of("time", TIME_WIDTH), cols=["log_pos", "time"])
    return m.select("device", "first_log_pos", "first_time", "next_log_pos", "next_time")


ADDCART_THEN_ORDER_SQL = f"""
WITH r AS (SELECT log_pos, device, time, lower(trim(event)) AS event FROM {R} r0),
n AS (SELECT *, lead(event) OVER w AS ne, lead(log_pos) OVER w AS nl, lead(time) OVER w AS nt
      FROM r WINDOW w AS (PARTITION BY device ORDER BY time, log_pos))
SELECT device, log_pos AS first_log_pos, time AS first_time, nl AS next_log_pos, nt AS next_time
FROM n WHERE event = 'addcart' AND ne = 'order'
"""


def click_followed_by_pay(spark: SparkSession, base: str, within_ms: int = 10_000,
                          mode: str = "any") -> DataFrame:
    """Every (click, later pay) pair of a device with ``0 < pay - click < within_ms``.

    ``mode='first'`` keeps, per click, only the earliest pay (then smallest log_pos).
    """
    recs = access_events(spark, base, ["device", "time"])
    pairs = match_followed_by(recs, "device", "time", "log_pos", F.col("event") == "click", F.col("event") == "pay",
                              within_ms, mode, prefix=("click", "pay"))
    return pairs.select("device", "click_log_pos", "click_time", "pay_log_pos", "pay_time")


CLICK_FOLLOWED_BY_PAY_SQL = f"""
WITH r AS (SELECT log_pos, device, time, lower(trim(event)) AS event FROM {R} r0)
SELECT c.device, c.log_pos AS click_log_pos, c.time AS click_time, p.log_pos AS pay_log_pos, p.time AS pay_time
FROM r c JOIN r p ON c.device = p.device AND p.time > c.time AND p.time < c.time + 10000
WHERE c.event = 'click' AND p.event = 'pay'
"""


def late_record_split(spark: SparkSession, base: str, size_ms: int = 10_000, delay_ms: int = 5_000) -> DataFrame:
    """Tag each record late when its tumbling window had closed on arrival."""
    recs = access_records(spark, base, ["event", "time"], dedup=False)
    return split_late(recs, "log_pos", "time", size_ms, delay_ms, distinct_input=True).select("log_pos", "event", "time", "window_start",
                                                                         "is_late")


LATE_RECORD_SPLIT_SQL = f"""
WITH r AS {R},
w AS (SELECT *, max(time) OVER (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM r)
SELECT log_pos, event, time, make_timestamp((time // 10000) * 10000 * 1000) AS window_start,
       coalesce((time // 10000) * 10000 + 10000 - 1 <= wm, false) AS is_late
FROM w
"""


def late_tolerant_window_counts(spark: SparkSession, base: str, size_ms: int = 10_000,
                                delay_ms: int = 5_000, lateness_ms: int = 2) -> DataFrame:
    """Final per-event tumbling counts when late records are still accepted for
    ``lateness_ms`` after the window closes."""
    recs = access_events(spark, base, ["time"], dedup=False)
    return allowed_lateness_agg(recs, ["event"], "log_pos", "time", size_ms, delay_ms, lateness_ms,
                                [F.count(F.lit(1)).alias("cnt")], distinct_input=True)


LATE_TOLERANT_WINDOW_COUNTS_SQL = f"""
WITH r AS {R},
w AS (SELECT *, max(time) OVER (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm FROM r)
SELECT lower(trim(event)) AS event, make_timestamp((time // 10000) * 10000 * 1000) AS window_start,
       make_timestamp(((time // 10000) * 10000 + 10000) * 1000) AS window_end, count(*) AS cnt
FROM w WHERE wm IS NULL OR (time // 10000) * 10000 + 10000 - 1 + 2 > wm GROUP BY ALL
"""


def marker_watermark_split(spark: SparkSession, base: str, size_ms: int = 10_000, modulus: int = 3) -> DataFrame:
    """Lateness audit where only marker records (time divisible by ``modulus``) move the
    watermark."""
    recs = access_records(spark, base, ["time"], dedup=False)
    d = split_late_by_marker(recs, "log_pos", "time", size_ms, F.pmod("time", F.lit(modulus)) == 0,
                             distinct_input=True)
    return d.select("log_pos", "time", "window_start", "is_marker", "is_late")


MARKER_WATERMARK_SPLIT_SQL = f"""
WITH r AS {R},
w AS (SELECT *, time % 3 = 0 AS is_marker,
             max(CASE WHEN time % 3 = 0 THEN time END) OVER (ORDER BY log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM r)
SELECT log_pos, time, make_timestamp((time // 10000) * 10000 * 1000) AS window_start, is_marker,
       coalesce((time // 10000) * 10000 + 10000 - 1 <= wm, false) AS is_late
FROM w
"""


def access_topic_messages(spark: SparkSession, base: str, prefix: str = "access_",
                          default: str = "access_default") -> DataFrame:
    """Serialize records as JSON messages keyed by device, topic taken from the event."""
    recs = access_records(spark, base)
    ev = F.lower(F.trim(F.col("event")))
    topic = F.when(F.coalesce(ev, F.lit("")) == "", F.lit(default)).otherwise(F.concat(F.lit(prefix), ev))
    return recs.select("log_pos", topic.alias("topic"), F.col("device").alias("msg_key"),
                       F.to_json(F.struct(*[F.col(c) for c in recs.columns])).alias("value"))


def address_region(addresses: DataFrame, address: str = "address", name: str = "region") -> DataFrame:
    """The region of an address: its last whitespace-separated token, null when blank."""
    return extract_region(addresses, address, name)


def calendar_dimension(spark: SparkSession, base: str) -> DataFrame:
    """A date dimension over the UTC date span of the access log."""
    span = load(spark, base, "app_access").agg(utc_date_of_ms(F.min("time")).alias("lo"),
                                               utc_date_of_ms(F.max("time")).alias("hi"))
    return calendar_table(span, "lo", "hi")


def product_views_zoned_labels(spark: SparkSession, base: str, size_ms: int = 10_000,
                               zone: str = "+08:00", fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Browse views per product per tumbling window, with bounds rendered in ``zone``
    through the SQL-registered ``zoned_label`` function."""
    recs = access_events(spark, base, ["time", "product"]).filter(
        (F.col("event") == "browse") & F.col("product.name").isNotNull())
    d = recs.select(F.col("product.name").alias("product"), ms_to_ts("time").alias("ts"))
    out = udf_window_labels(d, "ts", size_ms, ["product"], zone, fmt)
    return out.select("product", "window_start", "start_label", "end_label", F.col("cnt").alias("views"))


PRODUCT_VIEWS_ZONED_LABELS_SQL = f"""
SELECT product.name AS product, make_timestamp((time // 10000) * 10000 * 1000) AS window_start,
       strftime(make_timestamp((time // 10000) * 10000 * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS start_label,
       strftime(make_timestamp(((time // 10000) * 10000 + 10000) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS end_label,
       count(*) AS views
FROM {R} r WHERE lower(trim(event)) = 'browse' AND product.name IS NOT NULL GROUP BY ALL
"""


def weekly_product_uv_approx(spark: SparkSession, base: str, lg_k: int = 12) -> DataFrame:
    """Weekly distinct visitors per product, merged from the daily sketches (weeks start
    on Monday) without rereading the visitors."""
    sk = daily_product_uv_sketches(spark, base, lg_k).withColumn("week_start", F.date_trunc("week", "day").cast("date"))
    return merge_uv_sketches(sk, ["week_start", "product"])


def device_daily_activity(spark: SparkSession, base: str, gap_ms: int = 5_000) -> DataFrame:
    """Per device and UTC day (of the session start): records, sessions and pays."""
    s = device_sessions(spark, base, gap_ms)
    return (s.groupBy("device", F.to_date("session_start").alias("day"))
             .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("sessions"), F.sum("pays").alias("pays")))


DEVICE_DAILY_ACTIVITY_SQL = f"""
WITH s AS ({DEVICE_SESSIONS_SQL})
SELECT device, CAST(session_start AS DATE) AS day, sum(records) AS records, count(*) AS sessions, sum(pays) AS pays
FROM s GROUP BY ALL
"""
