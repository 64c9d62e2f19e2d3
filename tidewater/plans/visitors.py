"""Jobs that follow devices and readers over time: the purchase funnel, retention and how
experiments convert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import clean_event, utc_date_of_ms
from tidewater.operators.funnels import steps_reached
from tidewater.plans.sdk import app_sdk_event_etl, parsed_messages
from tidewater.sources.tables import load

STAGES = ("browse", "click", "addcart", "order", "pay")


def purchase_funnel(spark: SparkSession, base: str, stages=STAGES) -> DataFrame:
    """Per day and channel, how many devices reach each stage on the way to a payment, and their
    share of those that browse. Replayed records change nothing, so they aren't dropped first."""
    a = load(spark, base, "app_access").select(utc_date_of_ms("time").alias("day"), "channel", "device", "time",
                                               F.array_position(F.lit(list(stages)), clean_event("event")).cast("int").alias("step"))
    reached = steps_reached(a.filter("step > 0"), ["day", "channel", "device"], "step", "time", len(stages))
    counts = reached.groupBy("day", "channel").agg(
        F.array(*[F.count_if(F.col("reached") >= k + 1) for k in range(len(stages))]).alias("n")).filter(F.get("n", F.lit(0)) > 0)
    out = counts.select("day", "channel", F.get("n", F.lit(0)).alias("first"), F.posexplode("n").alias("k", "devices"))
    return out.select("day", "channel", (F.col("k") + 1).alias("step"), F.get(F.lit(list(stages)), F.col("k")).alias("stage"),
                      "devices", (F.col("devices") / F.col("first")).alias("rate"))


PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT CAST(make_timestamp(time * 1000) AS DATE) AS day, channel, device, time, lower(trim(event)) AS event FROM app_access),
s1 AS (SELECT day, channel, device, min(time) AS t FROM e WHERE event = 'browse' GROUP BY ALL),
s2 AS (SELECT s.day, s.channel, s.device, min(e.time) AS t FROM s1 s JOIN e ON e.day = s.day AND e.channel IS NOT DISTINCT FROM s.channel
       AND e.device = s.device AND e.event = 'click' AND e.time >= s.t GROUP BY ALL),
s3 AS (SELECT s.day, s.channel, s.device, min(e.time) AS t FROM s2 s JOIN e ON e.day = s.day AND e.channel IS NOT DISTINCT FROM s.channel
       AND e.device = s.device AND e.event = 'addcart' AND e.time >= s.t GROUP BY ALL),
s4 AS (SELECT s.day, s.channel, s.device, min(e.time) AS t FROM s3 s JOIN e ON e.day = s.day AND e.channel IS NOT DISTINCT FROM s.channel
       AND e.device = s.device AND e.event = 'order' AND e.time >= s.t GROUP BY ALL),
s5 AS (SELECT s.day, s.channel, s.device, min(e.time) AS t FROM s4 s JOIN e ON e.day = s.day AND e.channel IS NOT DISTINCT FROM s.channel
       AND e.device = s.device AND e.event = 'pay' AND e.time >= s.t GROUP BY ALL),
c AS (SELECT day, channel, 1 AS step, 'browse' AS stage, count(*) AS n FROM s1 GROUP BY ALL
      UNION ALL SELECT day, channel, 2, 'click', count(*) FROM s2 GROUP BY ALL UNION ALL SELECT day, channel, 3, 'addcart', count(*) FROM s3 GROUP BY ALL
      UNION ALL SELECT day, channel, 4, 'order', count(*) FROM s4 GROUP BY ALL UNION ALL SELECT day, channel, 5, 'pay', count(*) FROM s5 GROUP BY ALL)
SELECT f.day, f.channel, k.step, k.stage, coalesce(c.n, 0) AS devices, coalesce(c.n, 0) / f.n AS rate
FROM (SELECT * FROM c WHERE step = 1) f CROSS JOIN (VALUES (1, 'browse'), (2, 'click'), (3, 'addcart'), (4, 'order'), (5, 'pay')) k(step, stage)
LEFT JOIN c ON c.day = f.day AND c.channel IS NOT DISTINCT FROM f.channel AND c.step = k.step
"""


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per first active day, how many of its devices are active again so many days later."""
    days = load(spark, base, "app_access").groupBy("device").agg(F.collect_set(utc_date_of_ms("time")).alias("days"))
    seen = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(F.count("*").alias("devices"))
    sizes = counts.filter("day_no = 0").select("cohort_day", F.col("devices").alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select("cohort_day", "day_no", "devices", "cohort_size", (F.col("devices") / F.col("cohort_size")).alias("rate"))


DEVICE_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT device, CAST(make_timestamp(time * 1000) AS DATE) AS day FROM app_access),
c AS (SELECT device, min(day) AS cohort_day FROM a GROUP BY device)
SELECT cohort_day, day - cohort_day AS day_no, count(*) AS devices, any_value(n) AS cohort_size, count(*) / any_value(n) AS rate
FROM a JOIN c USING (device) JOIN (SELECT cohort_day, count(*) AS n FROM c GROUP BY cohort_day) USING (cohort_day) GROUP BY ALL
"""


def timed_app_events(spark: SparkSession, base: str) -> DataFrame:
    """Exposures and clicks of known articles with the time ``t_ms`` their message carries."""
    times = parsed_messages(spark, base).select("log_pos", F.trim("t").alias("t"))
    times = times.filter(F.col("t").rlike("^[+-]?[0-9]+$")).select("log_pos", F.col("t").try_cast("bigint").alias("t_ms")).filter("t_ms is not null")
    return app_sdk_event_etl(spark, base).filter("article_id is not null").drop("record_json", "article_title").join(times, "log_pos")


def experiment_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and experiment group, the share of shown (reader, article) pairs that is later
    clicked or put in the cart. A pair needs only its first exposure and its last clicks."""
    e = timed_app_events(spark, base)
    pair = ["did", "article_id"]
    last = e.filter("label <> 'exposure'").groupBy(*pair).agg(
        F.max(F.when(F.col("label") == "detailclick", F.col("t_ms"))).alias("clicked_at"),
        F.max(F.when(F.col("label") == "ecommerceclick", F.col("t_ms"))).alias("carted_at"))
    shown = e.filter("label = 'exposure'").groupBy("channel", "experiment", *pair).agg(F.min("t_ms").alias("shown_at"))
    out = shown.join(last, pair, "left").groupBy("channel", "experiment").agg(
        F.count("*").alias("exposed"), F.count_if(F.col("clicked_at") >= F.col("shown_at")).alias("clicked"),
        F.count_if(F.col("carted_at") >= F.col("shown_at")).alias("carted"))
    return out.withColumns({"click_rate": F.col("clicked") / F.col("exposed"), "cart_rate": F.col("carted") / F.col("exposed")})
