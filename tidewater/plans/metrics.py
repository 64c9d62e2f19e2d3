"""Jobs over host metric points and alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import ms_to_ts, ts_to_ms
from tidewater.operators.joins import threshold_alerts, version_intervals
from tidewater.operators.ml import kmeans_clusters
from tidewater.operators.stateful import silence_alerts
from tidewater.operators.scan import bucket_of, ordered_scan
from tidewater.sources.sinks import metric_points
from tidewater.sources.tables import load

TIME_WIDTH = 60_000


def distinct_points(df: DataFrame) -> DataFrame:
    """Distinct metric points. Map columns cannot be compared, so each map is turned into
    its sorted entry list for the distinct and rebuilt afterwards."""
    flat = df.select("name", "ts", F.array_sort(F.map_entries("fields")).alias("f"),
                     F.array_sort(F.map_entries("tags")).alias("g")).distinct()
    return flat.select("name", "ts", F.map_from_entries("f").alias("fields"), F.map_from_entries("g").alias("tags"))


def host_points(spark: SparkSession, base: str) -> DataFrame:
    """Distinct points that carry a host_ip tag, with the metric name lower-cased."""
    p = distinct_points(load(spark, base, "host_metrics"))
    return (p.withColumn("name", F.lower("name"))
             .withColumn("host_ip", F.col("tags")["host_ip"])
             .withColumn("cluster_name", F.col("tags")["cluster_name"])
             .filter(F.col("host_ip").isNotNull()))


_DP = "(SELECT DISTINCT name, ts, fields, tags FROM host_metrics)"
_HP = f"(SELECT lower(name) AS name, ts, fields, tags, tags['host_ip'] AS host_ip, tags['cluster_name'] AS cluster_name FROM {_DP} d WHERE tags['host_ip'] IS NOT NULL)"


def host_outage_alerts(spark: SparkSession, base: str, silence_ms: int = 10_000, limit: int = 61,
                       as_of=None) -> DataFrame:
    """Outage alerts every ``silence_ms`` of a host's silence (at most ``limit`` per
    silence) and a recovery on its next report, carrying the host's last cpu, mem and
    swap usage and load5 at or before the last report.

    Per host the distinct report times are scanned (bucketed by time) for the next report
    and for the last known value of each metric, so no host is processed in one task.
    """
    p = host_points(spark, base)
    if as_of is None:
        as_of = load(spark, base, "host_metrics").agg(F.max("ts")).first()[0]
    carried = {n: F.when(F.col("name") == m, F.col("fields")[k]) for n, (m, k) in {
        "cpu_used_pct": ("cpu", "usedPercent"), "mem_used_pct": ("mem", "usedPercent"),
        "swap_used_pct": ("swap", "usedPercent"), "load5": ("load", "load5")}.items()}
    return silence_alerts(p, ["cluster_name", "host_ip"], "ts", silence_ms, limit, as_of, carried, TIME_WIDTH)


HOST_OUTAGE_ALERTS_SQL = f"""
WITH p AS {_HP},
t AS (SELECT cluster_name, host_ip, ts,
        max(CASE WHEN name = 'cpu' THEN fields['usedPercent'] END) AS cpu,
        max(CASE WHEN name = 'mem' THEN fields['usedPercent'] END) AS mem,
        max(CASE WHEN name = 'swap' THEN fields['usedPercent'] END) AS swap,
        max(CASE WHEN name = 'load' THEN fields['load5'] END) AS load5 FROM p GROUP BY ALL),
l AS (SELECT *, last_value(cpu IGNORE NULLS) OVER w AS lc, last_value(mem IGNORE NULLS) OVER w AS lm,
        last_value(swap IGNORE NULLS) OVER w AS ls, last_value(load5 IGNORE NULLS) OVER w AS ll,
        lead(ts) OVER (PARTITION BY cluster_name, host_ip ORDER BY ts) AS nt
      FROM t WINDOW w AS (PARTITION BY cluster_name, host_ip ORDER BY ts ROWS UNBOUNDED PRECEDING)),
n AS (SELECT *, least(61, CAST(ceil((coalesce(nt, (SELECT max(ts) FROM host_metrics)) - ts) / 10000) AS BIGINT) - 1) AS na FROM l)
SELECT cluster_name, host_ip, 'outage' AS kind, ts + 10000 * k AS alert_time, CAST(k AS INTEGER) AS alert_no, ts AS last_report,
       lc AS cpu_used_pct, lm AS mem_used_pct, ls AS swap_used_pct, ll AS load5
FROM n, range(1, 62) r(k) WHERE k <= na
UNION ALL
SELECT cluster_name, host_ip, 'recovery', nt, NULL, ts, lc, lm, ls, ll FROM n WHERE na >= 1 AND nt IS NOT NULL
"""


def rule_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Alert rule versions with a numeric threshold as validity intervals per
    (name, measurement); equal start times keep the larger rule id."""
    rules = load(spark, base, "alert_rules").withColumn("threshold", F.trim("thresholds").try_cast("double"))
    rules = rules.filter(F.col("threshold").isNotNull())
    return version_intervals(rules, ["name", "measurement"], ts_to_ms("valid_from"), ["rule_id", "threshold"],
                             prefer=F.col("rule_id"))


def metric_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Points whose field exceeds the threshold of the rule version in force at their time."""
    p = distinct_points(load(spark, base, "host_metrics")).withColumn("name", F.lower("name"))
    pts = p.select("name", "ts", "fields", F.col("tags")["cluster_name"].alias("cluster_name"),
                   F.col("tags")["host_ip"].alias("host_ip"))
    rules = load(spark, base, "alert_rules").withColumn("threshold", F.trim("thresholds").try_cast("double"))
    j = threshold_alerts(pts, rules, "name", "ts", "fields")
    return j.select("rule_id", "name", "measurement", "threshold", "value", "ts", "cluster_name", "host_ip")


METRIC_THRESHOLD_ALERTS_SQL = f"""
WITH r AS (SELECT name, measurement, valid_from, arg_max(rule_id, rule_id) AS rule_id,
                  arg_max(CAST(trim(thresholds) AS DOUBLE), rule_id) AS threshold
           FROM alert_rules WHERE TRY_CAST(trim(thresholds) AS DOUBLE) IS NOT NULL GROUP BY ALL),
e AS (SELECT lower(name) AS name, ts, make_timestamp(ts * 1000)::TIMESTAMPTZ AS t, tags['cluster_name'] AS cluster_name,
             tags['host_ip'] AS host_ip, unnest(map_keys(fields)) AS measurement, unnest(map_values(fields)) AS value
      FROM {_DP} d)
SELECT r.rule_id, e.name, e.measurement, r.threshold, e.value, e.ts, e.cluster_name, e.host_ip
FROM e ASOF JOIN r ON e.name = r.name AND e.measurement = r.measurement AND e.t >= r.valid_from
WHERE e.value IS NOT NULL AND e.value > r.threshold
"""


def metric_points_export(spark: SparkSession, base: str) -> DataFrame:
    """One time-series point per field of each distinct metric row, with tag values made
    safe for URLs (each of ``: % ( )`` becomes ``-``)."""
    p = distinct_points(load(spark, base, "host_metrics"))
    return metric_points(p, F.lower("name"), ms_to_ts("ts"), "tags", "fields")


METRIC_POINTS_EXPORT_SQL = f"""
SELECT metric, ts, field, value, tags FROM (
  SELECT lower(name) AS metric, make_timestamp(ts * 1000) AS ts,
         map_from_entries(list_transform(map_entries(tags), lambda e: {{'key': e.key, 'value': translate(e.value, ':%()', '----')}})) AS tags,
         unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value
  FROM {_DP} d) WHERE value IS NOT NULL
"""


def route_of(name) -> F.Column:
    """First matching route of a metric name: cpu, memory (mem or swap), load, other."""
    n = F.lower(name)
    return (F.when(n == "cpu", "cpu").when(n.isin("mem", "swap"), "memory")
             .when(n == "load", "load").otherwise("other"))


def metric_stream_routing(spark: SparkSession, base: str) -> DataFrame:
    """Each metric row tagged with its single output route."""
    m = load(spark, base, "host_metrics")
    return m.select("name", "ts", F.col("tags")["host_ip"].alias("host_ip"), route_of(F.col("name")).alias("route"))


METRIC_STREAM_ROUTING_SQL = """
SELECT name, ts, tags['host_ip'] AS host_ip,
       CASE WHEN lower(name) = 'cpu' THEN 'cpu' WHEN lower(name) IN ('mem', 'swap') THEN 'memory'
            WHEN lower(name) = 'load' THEN 'load' ELSE 'other' END AS route
FROM host_metrics
"""


def host_latest_metrics_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The latest point per (host_ip, name): the batch form of the keyed upsert."""
    p = host_points(spark, base)
    best = p.groupBy("host_ip", "name").agg(F.max_by(F.struct("cluster_name", "ts", "fields"), "ts").alias("b"))
    return best.select("host_ip", "name", F.col("b.cluster_name").alias("cluster_name"), F.col("b.ts").alias("ts"),
                       F.col("b.fields").alias("fields"))


def host_features(spark: SparkSession, base: str) -> DataFrame:
    """Per host: mean cpu, mem and swap usage and mean load1/5/15; hosts missing any are
    left out."""
    p = host_points(spark, base)
    feats = {"cpu_used": ("cpu", "usedPercent"), "mem_used": ("mem", "usedPercent"),
             "swap_used": ("swap", "usedPercent"), "load1": ("load", "load1"), "load5": ("load", "load5"),
             "load15": ("load", "load15")}
    f = p.groupBy("host_ip").agg(*[F.avg(F.when(F.col("name") == n, F.col("fields")[k])).alias(a)
                                   for a, (n, k) in feats.items()])
    return f.dropna(subset=list(feats))


def host_kmeans_clusters(spark: SparkSession, base: str, k: int = 2, max_iter: int = 10, seed: int = 7,
                         model_path: str | None = None) -> DataFrame:
    """Two clusters of hosts by their mean load and usage (unscaled), the cheapest of several
    MLlib k-means runs from random starts with fixed seeds. Optionally saves the fitted model."""
    f = host_features(spark, base)
    cols = ["cpu_used", "mem_used", "swap_used", "load1", "load5", "load15"]
    return kmeans_clusters(f, cols, k, max_iter, seed, model_path).select("host_ip", "cluster")


def windowed_model_scoring(spark: SparkSession, base: str, size_ms: int = 5_000) -> DataFrame:
    """Refit a linear model of load5 on load1 every ``size_ms`` window of load points and
    score each load point with the latest model fitted on windows that ended at or before
    its time. Only the fits, one row per window, are put in order; points meet the model
    in force through their window."""
    p = distinct_points(load(spark, base, "host_metrics")).filter(F.lower("name") == "load")
    pts = p.select(F.col("tags")["host_ip"].alias("host_ip"), "ts", F.col("fields")["load1"].alias("x"), F.col("fields")["load5"].alias("y"),
                   F.floor(F.col("ts") / size_ms).alias("w")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    fits = pts.groupBy("w").agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"))
    model = F.when(F.col("slope").isNotNull(), F.struct(((F.col("w") + 1) * size_ms).alias("fitted_at"), "slope", "intercept"))
    in_force = ordered_scan(fits, [], ["w"], bucket_of("w", 1 << 12), {"m": ("max", model)}, levels=1).filter("m is not null")
    d = pts.join(in_force.select("w", "m"), "w")
    pred = F.col("m.slope") * F.col("x") + F.col("m.intercept")
    return d.select("host_ip", "ts", F.col("x").alias("load1"), F.col("y").alias("load5"),
                    F.col("m.fitted_at").alias("model_time"), pred.alias("predicted_load5"),
                    (F.col("y") - pred).alias("residual"))
