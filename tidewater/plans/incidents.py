"""Jobs that condense alerts, errors and metric points: incidents and whom to notify, error
groups, and summaries for long-term storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import ms_to_ts
from tidewater.operators.windows import sessionize
from tidewater.plans import logs, metrics
from tidewater.sources.tables import load

SERIES = ["name", "measurement", "cluster_name", "host_ip"]


def active_rule_targets(spark: SparkSession, base: str) -> DataFrame:
    """``rule_id, targets``: whom to notify about each rule's alerts."""
    t = load(spark, base, "alert_targets").filter("type = 'rule' and status = 0")
    return t.groupBy(F.col("type_id").alias("rule_id")).agg(F.array_sort(F.collect_set("target_id")).alias("targets"))


def alert_target_attach(spark: SparkSession, base: str) -> DataFrame:
    """Each threshold alert once for every active target of its rule; alerts without one are left out."""
    return metrics.metric_threshold_alerts(spark, base).join(active_rule_targets(spark, base), "rule_id").withColumn(
        "target_id", F.explode("targets")).drop("targets")


ALERT_TARGET_ATTACH_SQL = f"""
SELECT a.*, t.target_id FROM ({metrics.METRIC_THRESHOLD_ALERTS_SQL}) a
JOIN (SELECT DISTINCT type_id, target_id FROM alert_targets WHERE type = 'rule' AND status = 0) t ON t.type_id = a.rule_id
"""


def alert_incidents(spark: SparkSession, base: str, gap_ms: int = 60_000) -> DataFrame:
    """Alerts of one host and metric field merged into an incident while at most ``gap_ms`` pass
    between them, with everyone to be notified."""
    a = sessionize(metrics.metric_threshold_alerts(spark, base), SERIES, "ts", gap_ms, "rule_id", "start")
    i = a.groupBy(*SERIES, "start").agg(F.max("ts").alias("end"), F.count("*").alias("alerts"), F.max("value").alias("peak"),
                                        F.array_sort(F.collect_set("rule_id")).alias("rule_ids"))
    named = i.withColumn("rule_id", F.explode("rule_ids")).join(active_rule_targets(spark, base), "rule_id", "left")
    out = named.groupBy(*SERIES, "start", "end", "alerts", "peak", "rule_ids").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("targets")))).alias("targets"))
    return out.select(*SERIES, ms_to_ts("start").alias("start_time"), ms_to_ts("end").alias("end_time"), "alerts", "peak", "rule_ids", "targets")


ALERT_INCIDENTS_SQL = f"""
WITH a AS (SELECT *, ts - lag(ts) OVER (PARTITION BY name, measurement, cluster_name, host_ip ORDER BY ts) AS gap FROM ({metrics.METRIC_THRESHOLD_ALERTS_SQL}) x),
s AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 60000) OVER (PARTITION BY name, measurement, cluster_name, host_ip ORDER BY ts) AS i FROM a),
g AS (SELECT name, measurement, cluster_name, host_ip, i, min(ts) AS s, max(ts) AS e, count(*) AS alerts, max(value) AS peak,
             list_sort(list(DISTINCT rule_id)) AS rule_ids FROM s GROUP BY ALL)
SELECT name, measurement, cluster_name, host_ip, make_timestamp(s * 1000) AS start_time, make_timestamp(e * 1000) AS end_time, alerts, peak, rule_ids,
       coalesce((SELECT list_sort(list(DISTINCT target_id)) FROM alert_targets WHERE type = 'rule' AND status = 0 AND list_contains(rule_ids, type_id)), []) AS targets
FROM g
"""


def host_metric_rollups(spark: SparkSession, base: str) -> DataFrame:
    """Minute, hour and day summaries per host, metric and field. Hours and days are summed up
    from minutes, so points are read and shuffled once."""
    p = metrics.distinct_points(load(spark, base, "host_metrics"))
    key = ["cluster_name", "host_ip", "metric", "field"]
    v = p.select("ts", F.col("tags")["cluster_name"].alias("cluster_name"), F.col("tags")["host_ip"].alias("host_ip"),
                 F.lower("name").alias("metric"), F.explode("fields").alias("field", "value")).filter("value is not null and not isnan(value)")
    minutes = v.groupBy(F.date_trunc("minute", ms_to_ts("ts")).alias("minute"), *key).agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.sum("value").alias("total"),
        F.max(F.struct("ts", "value")).alias("last"))
    starts = F.create_map(*[x for r in ("minute", "hour", "day") for x in (F.lit(r), F.date_trunc(r, "minute"))])
    return minutes.select("*", F.explode(starts).alias("resolution", "bucket_start")).groupBy("resolution", "bucket_start", *key).agg(
        F.sum("n").alias("points"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
        (F.sum("total") / F.sum("n")).alias("avg_value"), F.max("last")["value"].alias("last_value"))


HOST_METRIC_ROLLUPS_SQL = f"""
WITH v AS (SELECT ts, lower(name) AS metric, tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, unnest(map_keys(fields)) AS field,
                  unnest(map_values(fields)) AS value FROM {metrics._DP} d)
SELECT r.resolution, date_trunc(r.resolution, make_timestamp(ts * 1000)) AS bucket_start, cluster_name, host_ip, metric, field, count(*) AS points,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value, last(value ORDER BY ts, value) AS last_value
FROM v CROSS JOIN (VALUES ('minute'), ('hour'), ('day')) r(resolution) WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
"""


def error_groups(spark: SparkSession, base: str) -> DataFrame:
    """Logged errors grouped by exception and the place in the code that raised it."""
    lines = F.transform(F.split("message", "\n"), lambda line: F.regexp_replace(line, r"^\s+|\s+$", ""))
    e = logs.error_log_alerts(spark, base).select("log_time", "host_name", F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))).alias("lines"))
    names = F.filter(F.transform("lines", lambda line: F.substring_index(line, ":", 1)), lambda x: x.rlike(r"^\S*(Exception|Error)$"))
    frames = F.filter("lines", lambda line: line.startswith("at "))
    frame = F.regexp_replace(F.get(frames, F.lit(0)), "^at ", "")
    return e.groupBy(F.get(names, F.lit(0)).alias("exception"), frame.alias("top_frame")).agg(
        F.count("*").alias("errors"), F.count_distinct("host_name").alias("hosts"), F.min("log_time").alias("first_seen"), F.max("log_time").alias("last_seen"))


ERROR_GROUPS_SQL = rf"""
WITH e AS (SELECT *, list_transform(string_split(message, chr(10))[2:], lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS l FROM ({logs.ERROR_LOG_ALERTS_SQL}) a)
SELECT list_filter(list_transform(l, lambda x: string_split(x, ':')[1]), lambda x: regexp_full_match(x, '\S*(Exception|Error)'))[1] AS exception,
       substr(list_filter(l, lambda x: starts_with(x, 'at '))[1], 4) AS top_frame, count(*) AS errors, count(DISTINCT host_name) AS hosts,
       min(log_time) AS first_seen, max(log_time) AS last_seen
FROM e GROUP BY ALL
"""
