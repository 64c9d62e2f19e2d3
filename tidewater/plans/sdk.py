"""Jobs over raw app SDK messages: parsing, classification ETL, receive-time counts and
replay-stable stamping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import ms_to_ts
from tidewater.operators.transforms import app_event_etl, json_object
from tidewater.operators.windows import arrival_time_agg
from tidewater.plans.changes import article_state
from tidewater.plans.common import distinct_by
from tidewater.sources.tables import load

FIELDS = ["type", "ec", "ea", "el", "did", "ecp", "sid", "av", "os", "t"]
_M = "(SELECT * FROM sdk_messages QUALIFY row_number() OVER (PARTITION BY log_pos) = 1)"
_OBJ = f"(SELECT * FROM {_M} m WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')"


def parsed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages whose payload is a JSON object, with its fields as text."""
    m = distinct_by(load(spark, base, "sdk_messages"), "log_pos").withColumn("__p", json_object(F.col("payload")))
    m = m.filter(F.col("__p").isNotNull())
    return m.select("log_pos", "recv_ts", "payload", *[F.col("__p")[f].alias(f) for f in FIELDS])


def sdk_message_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed SDK records; malformed payloads and messages without a device are dropped."""
    m = parsed_messages(spark, base).filter(F.trim(F.coalesce("did", F.lit(""))) != "")
    event_time = F.when(F.col("t").rlike("^[0-9]+$"), ms_to_ts(F.col("t").try_cast("bigint")))
    return m.select("log_pos", "recv_ts", event_time.alias("event_time"), *FIELDS[:-1])


SDK_MESSAGE_PARSE_SQL = f"""
SELECT log_pos, recv_ts,
       CASE WHEN regexp_full_match(payload->>'t', '[0-9]+') THEN make_timestamp(CAST(payload->>'t' AS BIGINT) * 1000) END AS event_time,
       payload->>'type' AS type, payload->>'ec' AS ec, payload->>'ea' AS ea, payload->>'el' AS el, payload->>'did' AS did,
       payload->>'ecp' AS ecp, payload->>'sid' AS sid, payload->>'av' AS av, payload->>'os' AS os
FROM {_OBJ} o WHERE trim(coalesce(payload->>'did', '')) <> ''
"""


def app_sdk_event_etl(spark: SparkSession, base: str) -> DataFrame:
    """Classified SDK events with repeat-exposure flags and article titles, as flat JSON.

    The first exposure per (device, article, channel) is found with a grouped min and
    joined back on the unique ``log_pos``; the article title comes from the current
    article table built from the change log.
    """
    m = parsed_messages(spark, base).filter(F.trim(F.coalesce("did", F.lit(""))) != "")
    titles = article_state(spark, base).select("article_id", F.col("title").alias("article_title"))
    return app_event_etl(m, titles)


def receive_time_type_counts(spark: SparkSession, base: str, size_ms: int = 5_000) -> DataFrame:
    """Messages per type in tumbling windows of receive time."""
    m = parsed_messages(spark, base)
    return arrival_time_agg(m, ["type"], size_ms, [F.count(F.lit(1)).alias("cnt")], arrival="recv_ts")


RECEIVE_TIME_TYPE_COUNTS_SQL = f"""
SELECT payload->>'type' AS type, make_timestamp((epoch_ms(recv_ts) // 5000) * 5000 * 1000) AS window_start,
       make_timestamp(((epoch_ms(recv_ts) // 5000) * 5000 + 5000) * 1000) AS window_end, count(*) AS cnt
FROM {_OBJ} o GROUP BY ALL
"""


def record_id(log_pos: Column) -> Column:
    """A replay-stable id that is a one-to-one function of the source position."""
    return F.concat(F.lit("sdk-"), F.lpad(F.hex(log_pos), 16, "0"))


def stamp_records(df: DataFrame, position: str = "log_pos", payload: str = "payload") -> DataFrame:
    """Drop blank payloads; add a replay-stable record id and the ingest time."""
    d = df.filter(F.trim(F.col(payload)) != "")
    return d.select(position, payload, record_id(F.col(position)).alias("record_id"),
                    F.current_timestamp().alias("ingest_time"))


def sdk_record_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Raw messages with a replay-stable id and ingest time, one per log position."""
    m = distinct_by(load(spark, base, "sdk_messages"), "log_pos", ["payload"])
    return stamp_records(m)
