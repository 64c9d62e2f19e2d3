"""SDK event ETL, record stamping, the catalogue walk and the keyed upsert."""

import json
import os

from pyspark.sql import functions as F

from oracle import assert_same
from tidewater.operators.catalog import flatten_catalog
from tidewater.plans import sdk
from tidewater.sources.sinks import upsert_by_key

ETL_FIXED_COLUMNS_SQL = """
WITH m AS (SELECT log_pos, payload->>'type' AS type, payload->>'ec' AS ec, payload->>'ea' AS ea, payload->>'el' AS el,
                  payload->>'did' AS did, CASE WHEN json_valid(payload->>'ecp') THEN payload->>'ecp' END AS ecp,
                  TRY_CAST(payload->>'t' AS BIGINT) AS t
           FROM (SELECT * FROM sdk_messages QUALIFY row_number() OVER (PARTITION BY log_pos) = 1)
           WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND trim(coalesce(payload->>'did', '')) <> ''),
l AS (SELECT *, CASE WHEN type = 'show' AND ec = '01' AND ea = '01' AND json_extract_string(ecp, '$.sp') = '0' THEN 'exposure'
                     WHEN type = 'event' AND ec = 'home' AND ea = 'home_article_click' THEN 'detailclick'
                     WHEN type = 'event' AND ec = 'enhanced_ecommerce' AND ea = 'add_to_cart' THEN 'ecommerceclick' END AS label
      FROM m),
c AS (SELECT log_pos, did, label, t,
        CASE label WHEN 'exposure' THEN json_extract_string(ecp, '$.a') WHEN 'detailclick' THEN string_split(el, '_')[3]
             ELSE CASE WHEN starts_with(el, 'recdetail') THEN string_split(el, '_')[2] ELSE json_extract_string(ecp, '$."4"') END END AS article_id,
        CASE label WHEN 'exposure' THEN json_extract_string(ecp, '$.c') ELSE json_extract_string(ecp, '$."11"') END AS channel,
        CASE label WHEN 'exposure' THEN json_extract_string(ecp, '$.tv') ELSE json_extract_string(ecp, '$."13"') END AS experiment
      FROM l WHERE label IS NOT NULL),
r AS (SELECT *, CASE WHEN label = 'exposure' AND row_number() OVER (PARTITION BY did, article_id, channel, label = 'exposure'
                 ORDER BY t NULLS FIRST, log_pos) > 1 THEN 1 ELSE 0 END AS is_repeat FROM c)
SELECT log_pos, did, label, article_id, channel, experiment, CAST(is_repeat AS INTEGER) AS is_repeat FROM r
"""


def test_sdk_etl_fixed_columns(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = sdk.app_sdk_event_etl(spark, base)
    assert_same(df.select("log_pos", "did", "label", "article_id", "channel", "experiment", "is_repeat"),
                ETL_FIXED_COLUMNS_SQL, base)
    for r in df.limit(200).collect():
        rec = json.loads(r.record_json)
        assert rec["label"] == r.label and rec["did"] == r.did
        assert rec.get("article_title") == r.article_title


def test_record_stamp_is_replay_stable(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    a = {r.log_pos: r.record_id for r in sdk.sdk_record_stamp(spark, base).collect()}
    b = {r.log_pos: r.record_id for r in sdk.sdk_record_stamp(spark, base).collect()}
    assert a == b and len(set(a.values())) == len(a)


def test_catalogue_pages(spark):
    file = "struct<address: string, passwd: string, way_cn: string>"
    item = f"struct<name: string, size: string, files: array<{file}>>"
    schema = ("entry_id long, cnname string, enname string, info struct<area: string, channel_cn: string, year: array<int>, expire: string>, "
              f"seasons array<struct<season_cn: string, formats: array<struct<format: string, items: array<{item}>>>>>")
    rows = [(1, "Show", "A & <B>", ("fr", " ", [2019, 2020], "86400"),
             [("S1", [("HD", [("one", "1GB", [("u?a=1&b=2", "pw", "disk"), ("v", None, " ")]), ("two", None, None)]), ("SD", None)]), ("S2", None)]),
            (2, " ", None, (None, None, None, None), None), (3, "Only", "", None, [])]
    got = {r.entry_id: r for r in flatten_catalog(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].title, got[1].tags, str(got[1].date), got[1].files) == ("Show - A & <B>", ["fr", "2019", "2020"], "1970-01-02", 2)
    assert got[1].html == ('<section><h3>S1</h3><h4>HD</h4><ul><li>one, 1GB <a href="u?a=1&amp;b=2">disk</a> <code>pw</code> <a href="v">download</a></li>'
                           "<li>two</li></ul><h4>SD</h4><ul></ul></section><section><h3>S2</h3></section>")
    assert (got[2].title, got[2].tags, got[2].date, got[2].html, got[2].files) == ("", [], None, "", 0)
    assert (got[3].title, got[3].files) == ("Only", 0)


def test_upsert_last_write_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([("h1", "cpu", 5, 1.0), ("h2", "cpu", 9, 2.0)], "host string, name string, ts long, v double")
    batch = spark.createDataFrame([("h1", "cpu", 7, 3.0), ("h1", "cpu", 6, 4.0), ("h2", "cpu", 8, 5.0),
                                   ("h3", "mem", 1, 6.0)], "host string, name string, ts long, v double")
    once = upsert_by_key(target, batch, ["host", "name"], F.col("ts"))
    twice = upsert_by_key(once, batch, ["host", "name"], F.col("ts"))
    want = {("h1", "cpu", 7, 3.0), ("h2", "cpu", 9, 2.0), ("h3", "mem", 1, 6.0)}
    assert set(map(tuple, once.collect())) == want
    assert set(map(tuple, twice.collect())) == want


def test_only_whole_json_objects_are_read(spark):
    from tidewater.operators.transforms import json_object
    # deliberately damaged payloads
    texts = ['{"a":"1"}', ' {"a":"1"} ', '{"a":"1"} junk', '{"a":"1"},{"a":"2"}', "{'a':'1'}", '{"a":"1"', "[1]", "null", "", None, "text"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.o for r in rows.select("i", json_object(F.col("t")).alias("o")).collect()}
    assert got == {i: {"a": "1"} if i < 2 else None for i in range(len(texts))}
