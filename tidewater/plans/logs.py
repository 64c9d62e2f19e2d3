"""Jobs over shipped server logs: structuring, error alerts, web access leaderboards,
word and token counts, media links, path pieces and time normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dates import normalize_timestamps
from tidewater.functions.sql_functions import udtf_split_rows
from tidewater.operators.aggregates import word_count
from tidewater.operators.ranking import top_tokens
from tidewater.operators.transforms import json_object
from tidewater.sources.tables import load

LEVELS = ["TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL"]
LOG_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})"
LEVEL_PATTERN = r"(?i)\b(" + "|".join(LEVELS) + r")\b"


def structure_logs(raw: DataFrame) -> DataFrame:
    """Shipped log events to structured records: event time and level from the message,
    log type from the source path, host and topic tags."""
    msg = F.col("message")
    stamp = F.regexp_extract(msg, LOG_TIME_PATTERN, 1)
    log_time = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss,SSS")))
    first_line = F.substring_index(msg, "\n", 1)
    after = F.when(F.instr(first_line, "]") > 0, F.expr("substr(substring_index(message, '\\n', 1), "
                                                         "instr(substring_index(message, '\\n', 1), ']') + 1)"))
    lvl = F.regexp_extract(after, LEVEL_PATTERN, 1)
    level = F.when(lvl != "", F.upper(lvl))
    src = F.col("source")
    kind = (F.when(src.contains("middleware"), "MIDDLEWARE").when(src.contains("app"), "APP")
             .when(src.contains("docker"), "DOCKER").otherwise("MACHINE"))
    return raw.select(log_time.alias("log_time"), level.alias("level"), kind.alias("type"),
                      F.col("host")["name"].alias("host_name"), F.col("metadata")["topic"].alias("topic"),
                      "source", "message")


def shipped_log_structuring(spark: SparkSession, base: str) -> DataFrame:
    """Every shipped log event as a structured record."""
    return structure_logs(load(spark, base, "server_logs"))


_STRUCT = r"""(SELECT CASE WHEN regexp_matches(message, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}')
            THEN TRY_STRPTIME(substr(message, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END AS log_time,
       upper(nullif(regexp_extract(CASE WHEN instr(split_part(message, chr(10), 1), ']') > 0
             THEN substr(split_part(message, chr(10), 1), instr(split_part(message, chr(10), 1), ']') + 1) END,
             '(?i)\b(TRACE|DEBUG|INFO|WARN|ERROR|FATAL)\b', 1), '')) AS level,
       CASE WHEN contains(source, 'middleware') THEN 'MIDDLEWARE' WHEN contains(source, 'app') THEN 'APP'
            WHEN contains(source, 'docker') THEN 'DOCKER' ELSE 'MACHINE' END AS type,
       host['name'] AS host_name, metadata['topic'] AS topic, source, message FROM server_logs)"""

SHIPPED_LOG_STRUCTURING_SQL = f"SELECT * FROM {_STRUCT} s"


def error_log_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Structured log events at ERROR level."""
    s = shipped_log_structuring(spark, base)
    return s.filter(F.col("level") == "ERROR").select("log_time", "level", "type", "host_name", "source", "message")


ERROR_LOG_ALERTS_SQL = f"SELECT log_time, level, type, host_name, source, message FROM {_STRUCT} s WHERE level = 'ERROR'"

STAT_SCHEMA = ("url STRING, method STRING, ip STRING, class_method STRING, args STRING, "
               "userVO STRUCT<id: BIGINT, username: STRING, email: STRING>, cookieMap MAP<STRING, STRING>")


def extract_log_payload(logs: DataFrame, marker: str = "STATLOG:", schema: str = STAT_SCHEMA) -> DataFrame:
    """The JSON object after the first ``marker`` in each message, parsed with ``schema``;
    rows without the marker, with malformed JSON or with a blank url are dropped."""
    after = F.expr(f"substr(message, instr(message, '{marker}') + {len(marker)})")
    d = logs.filter(F.instr("message", marker) > 0).select(
        json_object(after, f"struct<{schema}>").alias("p"), json_object(after).alias("__obj"))
    d = d.filter(F.col("__obj").isNotNull() & F.col("p.url").isNotNull() & (F.trim("p.url") != ""))
    return d.select("p.*")


def web_access_leaderboards(spark: SparkSession, base: str, bot: str = "Googlebot") -> DataFrame:
    """Four request counts in one aggregation: each request is exploded into its
    (board, user, url) members and counted with a single group-by."""
    p = extract_log_payload(load(spark, base, "server_logs"))
    user = F.col("userVO.username")
    is_bot = F.exists(F.map_values("cookieMap"), lambda v: v.contains(bot))
    members = F.array(
        F.struct(F.lit("url").alias("board"), F.lit(None).cast("string").alias("user_name"), F.col("url").alias("url")),
        F.when(user.isNotNull(), F.struct(F.lit("user").alias("board"), user.alias("user_name"),
                                          F.lit(None).cast("string").alias("url"))),
        F.when(user.isNotNull(), F.struct(F.lit("user_url").alias("board"), user.alias("user_name"),
                                          F.col("url").alias("url"))),
        F.when(F.coalesce(is_bot, F.lit(False)), F.struct(F.lit("bot_url").alias("board"),
                                                          F.lit(None).cast("string").alias("user_name"),
                                                          F.col("url").alias("url"))))
    m = p.select(F.explode(F.filter(members, lambda x: x.isNotNull())).alias("m")).select("m.*")
    return m.groupBy("board", "user_name", "url").agg(F.count(F.lit(1)).alias("cnt"))


WEB_ACCESS_LEADERBOARDS_SQL = r"""
WITH p AS (SELECT substr(message, instr(message, 'STATLOG:') + 8) AS j FROM server_logs WHERE instr(message, 'STATLOG:') > 0),
q AS (SELECT j->>'url' AS url, j->'userVO'->>'username' AS user_name,
             list_bool_or(list_transform(json_keys(j->'cookieMap'), lambda k: contains(j->'cookieMap'->>k, 'Googlebot'))) AS bot
      FROM p WHERE json_valid(j) AND json_type(j) = 'OBJECT' AND j->>'url' IS NOT NULL AND trim(j->>'url') <> '')
SELECT 'url' AS board, NULL AS user_name, url, count(*) AS cnt FROM q GROUP BY url
UNION ALL SELECT 'user', user_name, NULL, count(*) FROM q WHERE user_name IS NOT NULL GROUP BY user_name
UNION ALL SELECT 'user_url', user_name, url, count(*) FROM q WHERE user_name IS NOT NULL GROUP BY user_name, url
UNION ALL SELECT 'bot_url', NULL, url, count(*) FROM q WHERE bot GROUP BY url
"""


def tokenize(df: DataFrame, col: str, pattern: str, lower: bool = False, name: str = "token") -> DataFrame:
    """One row per non-empty token of ``col`` split on ``pattern``."""
    text = F.lower(F.col(col)) if lower else F.col(col)
    return (df.select(F.explode(F.split(text, pattern)).alias(name))
              .filter(F.col(name) != ""))


def log_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies over all log messages (lower-cased, split on non-word ASCII)."""
    return word_count(load(spark, base, "server_logs"), "message", "[^a-z0-9_]+", lower=True)


LOG_WORD_COUNT_SQL = r"""
SELECT token, count(*) AS cnt FROM (SELECT unnest(regexp_split_to_array(lower(message), '[^a-z0-9_]+')) AS token FROM server_logs)
WHERE token <> '' GROUP BY token
"""


def log_most_frequent_tokens(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens after replacing characters outside printable ASCII
    with spaces; case kept, ties by token."""
    return top_tokens(load(spark, base, "server_logs"), "message", n).select("rank", "token", "cnt")


LOG_MOST_FREQUENT_TOKENS_SQL = r"""
WITH t AS (SELECT unnest(string_split(regexp_replace(message, '[^\x20-\x7E]', ' ', 'g'), ' ')) AS token FROM server_logs),
c AS (SELECT token, count(*) AS cnt FROM t WHERE token <> '' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, token) AS INTEGER) AS rank, token, cnt FROM c
ORDER BY cnt DESC, token LIMIT 20
"""


def extract_marked(logs: DataFrame, markers=("download_url=", "play_url=")) -> DataFrame:
    """For each message and marker it contains: the text after the marker's first
    occurrence up to the first white space."""
    d = logs.select("message", F.explode(F.array(*[F.lit(m) for m in markers])).alias("marker"))
    d = d.filter(F.instr("message", F.col("marker")) > 0)
    rest = F.expr("substr(message, instr(message, marker) + length(marker))")
    return d.select("marker", F.regexp_extract(rest, r"^(\S*)", 1).alias("link"))


def media_link_count(spark: SparkSession, base: str) -> DataFrame:
    """Counts per (marker, link) plus a grand-total row, in one grouping-sets pass."""
    links = extract_marked(load(spark, base, "server_logs"))
    return links.groupingSets([["marker", "link"], []], "marker", "link").agg(F.count(F.lit(1)).alias("cnt"))


MEDIA_LINK_COUNT_SQL = r"""
WITH m AS (SELECT message, unnest(['download_url=', 'play_url=']) AS marker FROM server_logs),
l AS (SELECT marker, regexp_extract(substr(message, instr(message, marker) + length(marker)), '^(\S*)', 1) AS link
      FROM m WHERE instr(message, marker) > 0)
SELECT marker, link, count(*) AS cnt FROM l GROUP BY GROUPING SETS ((marker, link), ())
"""


def log_path_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Each log source path split laterally into its non-empty pieces with their index."""
    logs = load(spark, base, "server_logs").select("source")
    return udtf_split_rows(logs, "source", "/").select("source", "pos", "piece")


LOG_PATH_PIECES_SQL = """
SELECT source, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS piece
FROM (SELECT source, list_filter(string_split(source, '/'), lambda x: x <> '') AS p FROM server_logs)
"""


def log_time_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Mixed date texts in logs normalised to one timestamp with validity and day bounds."""
    logs = load(spark, base, "server_logs").select("ts_text", "message")
    return normalize_timestamps(logs, [
        ("ts_text", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$", "yyyy-MM-dd'T'HH:mm:ss.SSSX", None),
        ("message", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}", "yyyy-MM-dd HH:mm:ss,SSS", 23),
        ("message", r"^\d{4}-\d{2}-\d{2}", "yyyy-MM-dd", 10),
    ]).select("ts_text", "message", "ts", "valid", "day_start", "day_end")


LOG_TIME_NORMALIZE_SQL = r"""
WITH c AS (SELECT ts_text, message,
  coalesce(CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                THEN TRY_STRPTIME(ts_text, '%Y-%m-%dT%H:%M:%S.%gZ') END,
           CASE WHEN regexp_matches(message, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}')
                THEN TRY_STRPTIME(substr(message, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END,
           CASE WHEN regexp_matches(message, '^\d{4}-\d{2}-\d{2}')
                THEN TRY_STRPTIME(substr(message, 1, 10), '%Y-%m-%d') END) AS ts FROM server_logs)
SELECT ts_text, message, ts, ts IS NOT NULL AS valid, date_trunc('day', ts) AS day_start,
       date_trunc('day', ts) + INTERVAL 86399 SECOND AS day_end FROM c
"""
