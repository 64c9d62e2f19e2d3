"""Jobs over the database change log: row changes, column remapping, current tables,
the article wide table, tag sets, order timeouts, detail joins and region totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import ms_to_ts
from tidewater.operators.aggregates import keyed_sum, list_aggregate
from tidewater.operators.cdc import (
    apply_changes, explode_changes, load_column_mapping, maintain_tag_set, merge_wide_table, remap_changes,
)
from tidewater.operators.dates import code_hierarchy
from tidewater.operators.joins import denormalize
from tidewater.operators.stateful import transition_timeout
from tidewater.operators.windows import closed_on_arrival, watermark_before, with_windows
from tidewater.sources.tables import load

CONFIG_DIR = os.path.join(os.path.dirname(__file__), "config")
ORDER_COLS = ["create_time", "total_money", "status", "update_time", "province", "city"]
DETAIL_COLS = ["order_id", "category_id", "category_name", "sku", "money", "amount"]
ARTICLE_COLS = ["title", "channel_id", "author_id", "status", "category_code", "pub_time"]
STAT_COLS = ["views", "likes", "comments"]

# distinct envelopes and their row changes, as DuckDB text
_ENV = "(SELECT * FROM change_log QUALIFY row_number() OVER (PARTITION BY seq) = 1)"
_RC = f"""(SELECT seq, CAST(i - 1 AS INTEGER) AS pos, database, table_name, type AS op, es, data[i] AS row,
            CASE WHEN old IS NOT NULL AND len(old) >= i THEN old[i] END AS old_row
          FROM {_ENV} e, range(1, len(data) + 1) r(i)
          WHERE type IN ('INSERT', 'UPDATE', 'DELETE') AND data IS NOT NULL)"""


def row_changes(spark: SparkSession, base: str, tables=None, dedup: bool = True) -> DataFrame:
    return explode_changes(load(spark, base, "change_log"), tables=tables, dedup=dedup)


def binlog_row_changes(spark: SparkSession, base: str) -> DataFrame:
    """One typed row change per changed row, tagged with its operation."""
    return row_changes(spark, base)


BINLOG_ROW_CHANGES_SQL = f"""
SELECT seq, pos, database, table_name, op, make_timestamp(es * 1000) AS es, row, old_row FROM {_RC} rc
"""


def binlog_column_remap(spark: SparkSession, base: str, mapping_path: str | None = None) -> DataFrame:
    """Row changes with only the configured columns of the configured tables, renamed.
    The mapping is read from a JSON configuration file."""
    mapping = load_column_mapping(mapping_path or os.path.join(CONFIG_DIR, "binlog_columns.json"))
    return remap_changes(row_changes(spark, base), mapping)


BINLOG_COLUMN_REMAP_SQL = f"""
WITH m AS (SELECT * FROM (VALUES ('cms', 'article', 'id', 'article_id'), ('cms', 'article', 'title', 'title'),
             ('cms', 'article', 'channel_id', 'channel'), ('cms', 'article', 'status', 'status'),
             ('cms', 'article_stat', 'article_id', 'article_id'), ('cms', 'article_stat', 'views', 'views'),
             ('shop', 'orders', 'oid', 'order_id'), ('shop', 'orders', 'status', 'status'),
             ('shop', 'orders', 'total_money', 'amount')) t(db, tb, src, dst)),
rc AS (SELECT * FROM {_RC} x WHERE (database, table_name) IN (SELECT DISTINCT (db, tb) FROM m)),
e AS (SELECT seq, pos, database, table_name, unnest(map_entries(row)) AS e FROM rc),
x AS (SELECT e.seq, e.pos, map_from_entries(list({{'key': m.dst, 'value': (e.e).value}})) AS row
      FROM e JOIN m ON e.database = m.db AND e.table_name = m.tb AND (e.e).key = m.src GROUP BY e.seq, e.pos)
SELECT rc.seq, rc.pos, rc.database, rc.table_name, rc.op,
       coalesce(x.row, map(CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]))) AS row
FROM rc LEFT JOIN x USING (seq, pos)
"""


def order_changes(spark: SparkSession, base: str) -> DataFrame:
    """Row changes of shop.orders. Redelivered envelopes need no removal: applying a
    change twice gives the same state."""
    return row_changes(spark, base, tables=["shop.orders"], dedup=False)


def order_state(spark: SparkSession, base: str, snapshot: DataFrame | None = None) -> DataFrame:
    """Current orders: nulls never overwrite, a delete removes the row."""
    return apply_changes(order_changes(spark, base), "oid", ORDER_COLS, snapshot=snapshot)


def order_state_apply(spark: SparkSession, base: str) -> DataFrame:
    """The current order table from its row changes."""
    return order_state(spark, base)


def _state_sql(table: str, key: str, cols) -> str:
    vals = ",\n".join(
        f"arg_max(row['{c}'], seq * 100000 + pos) FILTER (WHERE op <> 'DELETE' AND row['{c}'] IS NOT NULL"
        f" AND (ld IS NULL OR seq * 100000 + pos > ld)) AS {c}" for c in cols)
    return f"""(WITH c AS (SELECT *, row['{key}'] AS k FROM {_RC} x WHERE database || '.' || table_name = '{table}'
                  AND row['{key}'] IS NOT NULL),
           d AS (SELECT *, max(CASE WHEN op = 'DELETE' THEN seq * 100000 + pos END) OVER (PARTITION BY k) AS ld FROM c)
      SELECT k AS {key}, {vals}
      FROM d GROUP BY k
      HAVING count(*) FILTER (WHERE ld IS NULL OR seq * 100000 + pos > ld) > 0)"""


ORDER_STATE_APPLY_SQL = f"SELECT * FROM {_state_sql('shop.orders', 'oid', ORDER_COLS)} s"


def article_state(spark: SparkSession, base: str) -> DataFrame:
    ch = row_changes(spark, base, tables=["cms.article"], dedup=False)
    return apply_changes(ch, "id", ARTICLE_COLS, key_name="article_id")


def article_code_levels(spark: SparkSession, base: str, lengths=(2, 4, 6)) -> DataFrame:
    """Each current article's classification code expanded into prefix levels."""
    a = article_state(spark, base).select("article_id", "category_code")
    return code_hierarchy(a, "category_code", lengths)


ARTICLE_CODE_LEVELS_SQL = f"""
SELECT id AS article_id, category_code,
       CASE WHEN length(category_code) >= 2 THEN substr(category_code, 1, 2) END AS level1,
       CASE WHEN length(category_code) >= 4 THEN substr(category_code, 1, 4) END AS level2,
       CASE WHEN length(category_code) >= 6 THEN substr(category_code, 1, 6) END AS level3
FROM {_state_sql('cms.article', 'id', ARTICLE_COLS)} s
"""


def tag_rows(spark: SparkSession, base: str, reset_on_delete: bool) -> DataFrame:
    ch = row_changes(spark, base, tables=["cms.article_tag"], dedup=False)
    return apply_changes(ch, "id", ["article_id", "tag_id"], reset_on_delete=reset_on_delete)


def article_tag_sets(spark: SparkSession, base: str) -> DataFrame:
    """The current tag set per article: a tag row is present while its last change is not
    a delete; its article and tag are the last non-null values seen for it."""
    ch = row_changes(spark, base, tables=["cms.article_tag"], dedup=False)
    s = maintain_tag_set(ch, "id", "article_id", "tag_id")
    return s.select("article_id", "tags", F.col("tags_count").alias("tag_count"))


ARTICLE_TAG_SETS_SQL = f"""
WITH c AS (SELECT *, row['id'] AS k FROM {_RC} x WHERE database = 'cms' AND table_name = 'article_tag' AND row['id'] IS NOT NULL),
s AS (SELECT k, arg_max(op, seq * 100000 + pos) AS last_op,
             arg_max(row['article_id'], seq * 100000 + pos) FILTER (WHERE row['article_id'] IS NOT NULL) AS article_id,
             arg_max(row['tag_id'], seq * 100000 + pos) FILTER (WHERE row['tag_id'] IS NOT NULL) AS tag_id
      FROM c GROUP BY k),
p AS (SELECT DISTINCT article_id, tag_id FROM s WHERE last_op <> 'DELETE' AND article_id IS NOT NULL AND tag_id IS NOT NULL)
SELECT article_id, string_agg(tag_id, ',' ORDER BY TRY_CAST(tag_id AS BIGINT), tag_id) AS tags, CAST(count(*) AS INTEGER) AS tag_count
FROM p GROUP BY article_id
"""


def article_wide_rows(spark: SparkSession, base: str) -> DataFrame:
    """One current wide row per article from article, statistics and tag changes."""
    ch = row_changes(spark, base, tables=["cms.article", "cms.article_stat"], dedup=False)
    wide = merge_wide_table(ch, [("cms.article", "id", ARTICLE_COLS, "id"),
                                 ("cms.article_stat", "article_id", STAT_COLS, "article_id")], "article_id")
    tags = tag_rows(spark, base, reset_on_delete=True).filter(
        F.col("article_id").isNotNull() & F.col("tag_id").isNotNull())
    tg = list_aggregate(tags, ["article_id"], "tag_id", name="tag_ids").drop("tag_ids_count")
    cols = ARTICLE_COLS + STAT_COLS + ["tag_ids"]
    return wide.join(tg, "article_id", "full").select("article_id", *cols)


ARTICLE_WIDE_ROWS_SQL = f"""
WITH a AS {_state_sql('cms.article', 'id', ARTICLE_COLS)},
s AS {_state_sql('cms.article_stat', 'article_id', STAT_COLS)},
t AS {_state_sql('cms.article_tag', 'id', ['article_id', 'tag_id'])},
tg AS (SELECT article_id, string_agg(tag_id, ',' ORDER BY TRY_CAST(tag_id AS BIGINT), tag_id) AS tag_ids FROM t
       WHERE article_id IS NOT NULL AND tag_id IS NOT NULL GROUP BY article_id),
ids AS (SELECT id AS article_id FROM a UNION SELECT article_id FROM s UNION SELECT article_id FROM tg)
SELECT ids.article_id, a.title, a.channel_id, a.author_id, a.status, a.category_code, a.pub_time,
       s.views, s.likes, s.comments, tg.tag_ids
FROM ids LEFT JOIN a ON a.id = ids.article_id LEFT JOIN s ON s.article_id = ids.article_id
LEFT JOIN tg ON tg.article_id = ids.article_id
WHERE coalesce(a.title, a.channel_id, a.author_id, a.status, a.category_code, a.pub_time, s.views, s.likes,
               s.comments, tg.tag_ids) IS NOT NULL
"""


def order_amount_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Total order value and order count by province and city from order creations."""
    ch = explode_changes(load(spark, base, "change_log"), ops=["INSERT"], tables=["shop.orders"], dedup=False)
    rows = ch.select("seq", "pos", F.col("row")["oid"].alias("oid"),
                     F.trim(F.col("row")["total_money"]).try_cast("decimal(18,2)").alias("money"),
                     F.col("row")["province"].alias("province"), F.col("row")["city"].alias("city"))
    rows = rows.filter(F.col("oid").isNotNull() & F.col("money").isNotNull()).distinct()
    out = keyed_sum(rows, ["province", "city"], F.col("money"))
    return out.select("province", "city", F.col("total").cast("decimal(20,2)").alias("total"),
                      F.col("rows").alias("orders"))


ORDER_AMOUNT_BY_REGION_SQL = f"""
SELECT row['province'] AS province, row['city'] AS city, CAST(sum(TRY_CAST(trim(row['total_money']) AS DECIMAL(18, 2))) AS DECIMAL(20, 2)) AS total,
       count(*) AS orders
FROM {_RC} x WHERE database = 'shop' AND table_name = 'orders' AND op = 'INSERT' AND row['oid'] IS NOT NULL
  AND TRY_CAST(trim(row['total_money']) AS DECIMAL(18, 2)) IS NOT NULL
GROUP BY ALL
"""


def order_pay_timeout(spark: SparkSession, base: str, timeout_ms: int = 120_000) -> DataFrame:
    """Each order classified on time, late, timed out or orphan pay, from its first
    creation and its first pay (an update to status 1)."""
    ch = order_changes(spark, base).filter(F.col("row")["oid"].isNotNull()).select(
        F.col("row")["oid"].alias("oid"), "op", F.col("row")["status"].alias("status"), "seq", "pos",
        F.unix_millis("es").alias("es_ms"))
    t = transition_timeout(ch, "oid", F.col("op") == "INSERT", (F.col("op") == "UPDATE") & (F.col("status") == "1"),
                           "es_ms", ["seq", "pos"], timeout_ms)
    return t.select("oid", ms_to_ts("start_ms").alias("create_time"), ms_to_ts("finish_ms").alias("pay_time"),
                    F.when(F.col("outcome") == "orphan", "orphan_pay").otherwise(F.col("outcome")).alias("outcome"))


ORDER_PAY_TIMEOUT_SQL = f"""
WITH c AS (SELECT row['oid'] AS oid, op, row['status'] AS st, es, seq * 100000 + pos AS o FROM {_RC} x
           WHERE database = 'shop' AND table_name = 'orders' AND row['oid'] IS NOT NULL),
g AS (SELECT oid, arg_min(es, o) FILTER (WHERE op = 'INSERT') AS ct, arg_min(es, o) FILTER (WHERE op = 'UPDATE' AND st = '1') AS pt
      FROM c GROUP BY oid)
SELECT oid, make_timestamp(ct * 1000) AS create_time, make_timestamp(pt * 1000) AS pay_time,
       CASE WHEN ct IS NOT NULL AND pt IS NOT NULL AND pt < ct + 120000 THEN 'on_time'
            WHEN ct IS NOT NULL AND pt IS NOT NULL THEN 'late' WHEN ct IS NOT NULL THEN 'timed_out' ELSE 'orphan_pay' END AS outcome
FROM g WHERE ct IS NOT NULL OR pt IS NOT NULL
"""


def order_detail_window_join(spark: SparkSession, base: str, size_ms: int = 5_000, delay_ms: int = 2_000) -> DataFrame:
    """Detail changes joined to order changes of the same order in the same tumbling
    window; late or unmatched details fall back to the current order table. Only details
    themselves move the time on that makes later ones late."""
    log = load(spark, base, "change_log").filter((F.col("database") == "shop") & (F.col("table_name") == "order_detail"))
    env = log.filter(F.col("type").isin("INSERT", "UPDATE") & (F.size("data") > 0)).select("seq", "es").distinct()
    wm = watermark_before(env, "seq", "es", delay_ms).select("seq", "watermark_ms")
    rc = row_changes(spark, base, tables=["shop.order_detail", "shop.orders"]).filter(F.col("op").isin("INSERT", "UPDATE"))
    rc = with_windows(rc, "es", size_ms)
    det = (rc.filter(F.col("table_name") == "order_detail").join(wm, "seq")
             .select(F.col("seq").alias("detail_seq"), F.col("pos").alias("detail_pos"),
                     F.col("row")["id"].alias("detail_id"), F.col("row")["order_id"].alias("order_id"),
                     F.col("row")["money"].alias("money"), F.col("row")["category_name"].alias("category_name"),
                     "window_start", closed_on_arrival(F.col("window_end"), F.col("watermark_ms")).alias("late")))
    orders = (rc.filter((F.col("table_name") == "orders") & F.col("row")["oid"].isNotNull())
                .select(F.col("row")["oid"].alias("order_id"), "window_start",
                        F.col("row")["province"].alias("province"), F.col("row")["city"].alias("city"),
                        F.col("row")["total_money"].alias("total_money")))
    on_time = det.filter(~F.col("late"))
    matched = on_time.join(orders, ["order_id", "window_start"]).withColumn("source", F.lit("window"))
    unmatched = on_time.join(orders.select("order_id", "window_start").distinct(), ["order_id", "window_start"], "left_anti")
    fallback = det.filter(F.col("late")).unionByName(unmatched)
    state = order_state(spark, base).select(F.col("oid").alias("order_id"), "province", "city", "total_money")
    looked = fallback.join(state, "order_id", "left").withColumn("source", F.lit("lookup"))
    cols = ["detail_seq", "detail_pos", "detail_id", "order_id", "money", "category_name", "province", "city",
            "total_money", "source"]
    return matched.select(*cols).unionByName(looked.select(*cols))


ORDER_DETAIL_WINDOW_JOIN_SQL = f"""
WITH env AS (SELECT seq, es, max(es) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
             FROM (SELECT DISTINCT seq, es FROM {_RC} x
                   WHERE database = 'shop' AND table_name = 'order_detail' AND op IN ('INSERT', 'UPDATE'))),
rc AS (SELECT x.*, (x.es // 5000) * 5000 AS ws FROM {_RC} x WHERE op IN ('INSERT', 'UPDATE')),
d AS (SELECT rc.seq AS detail_seq, rc.pos AS detail_pos, row['id'] AS detail_id, row['order_id'] AS order_id,
             row['money'] AS money, row['category_name'] AS category_name, ws,
             coalesce(ws + 5000 - 1 <= env.wm, false) AS late
      FROM rc JOIN env USING (seq) WHERE database = 'shop' AND table_name = 'order_detail'),
o AS (SELECT row['oid'] AS order_id, ws, row['province'] AS province, row['city'] AS city, row['total_money'] AS total_money
      FROM rc WHERE database = 'shop' AND table_name = 'orders' AND row['oid'] IS NOT NULL),
st AS {_state_sql('shop.orders', 'oid', ORDER_COLS)},
m AS (SELECT d.*, o.province, o.city, o.total_money FROM d JOIN o ON d.order_id = o.order_id AND d.ws = o.ws WHERE NOT d.late),
f AS (SELECT * FROM d WHERE late OR NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = d.order_id AND o.ws = d.ws))
SELECT detail_seq, detail_pos, detail_id, order_id, money, category_name, province, city, total_money, 'window' AS source FROM m
UNION ALL
SELECT f.detail_seq, f.detail_pos, f.detail_id, f.order_id, f.money, f.category_name, st.province, st.city, st.total_money, 'lookup'
FROM f LEFT JOIN st ON st.oid = f.order_id
"""


def order_detail_denormalized(spark: SparkSession, base: str) -> DataFrame:
    """Current order details with their current order fields, keyed (order_id, id)."""
    det = apply_changes(row_changes(spark, base, tables=["shop.order_detail"], dedup=False), "id", DETAIL_COLS)
    orders = order_state(spark, base)
    out = denormalize(det, [(orders, ["order_id"], ["oid"], None, ["province", "city", "status", "total_money"], "")])
    return out.select("order_id", "id", *DETAIL_COLS[1:], "province", "city", "status", "total_money")


ORDER_DETAIL_DENORMALIZED_SQL = f"""
WITH d AS {_state_sql('shop.order_detail', 'id', DETAIL_COLS)}, o AS {_state_sql('shop.orders', 'oid', ORDER_COLS)}
SELECT d.order_id, d.id, d.category_id, d.category_name, d.sku, d.money, d.amount, o.province, o.city, o.status, o.total_money
FROM d LEFT JOIN o ON o.oid = d.order_id
"""
