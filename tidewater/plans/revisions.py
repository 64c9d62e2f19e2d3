"""Jobs over the change log that keep history, set unusable changes aside and value what was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.cdc import explode_changes, row_versions, without_key
from tidewater.plans import changes
from tidewater.sources.tables import load


def article_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every article with the time in which it held."""
    rc = changes.row_changes(spark, base, tables=["cms.article"])
    return row_versions(rc, "id", changes.ARTICLE_COLS, "article_id")


_AC = changes.ARTICLE_COLS
ARTICLE_VERSIONS_SQL = f"""
WITH c AS (SELECT row['id'] AS id, seq * 100000 + pos AS o, es, op, row FROM {changes._RC} x
           WHERE database = 'cms' AND table_name = 'article' AND row['id'] IS NOT NULL),
l AS (SELECT *, count(*) FILTER (WHERE op = 'DELETE') OVER (PARTITION BY id ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS life FROM c),
s AS (SELECT id, o, es, op, life, {", ".join(f"last_value(CASE WHEN op <> 'DELETE' THEN row['{c}'] END IGNORE NULLS) OVER w AS {c}" for c in _AC)}
      FROM l WINDOW w AS (PARTITION BY id, coalesce(life, 0) ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
b AS (SELECT *, op <> 'DELETE' AND (lag(o) OVER w IS NULL OR lag(op) OVER w = 'DELETE'
             OR {" OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in _AC)}) AS begins FROM s WINDOW w AS (PARTITION BY id ORDER BY o)),
e AS (SELECT *, lead(es) OVER (PARTITION BY id ORDER BY o) AS until FROM b WHERE begins OR op = 'DELETE')
SELECT id AS article_id, row_number() OVER (PARTITION BY id ORDER BY o) AS version, make_timestamp(es * 1000) AS valid_from,
       make_timestamp(until * 1000) AS valid_to, {", ".join(_AC)} FROM e WHERE begins
"""


def rejected_row_changes(spark: SparkSession, base: str) -> DataFrame:
    """Row changes of all tables that can't be applied, as a part of their key is missing."""
    log = load(spark, base, "change_log")
    return without_key(explode_changes(log, keep=["pk_names"])).select("seq", "pos", "database", "table_name", "op", "missing", "row")


REJECTED_ROW_CHANGES_SQL = f"""
WITH c AS (SELECT x.*, coalesce(e.pk_names, []) AS pk FROM {changes._RC} x JOIN {changes._ENV} e USING (seq))
SELECT seq, pos, database, table_name, op, list_filter(pk, lambda k: row IS NULL OR row[k] IS NULL) AS missing, row
FROM c WHERE len(pk) = 0 OR len(list_filter(pk, lambda k: row IS NULL OR row[k] IS NULL)) > 0
"""


def category_paid_amount(spark: SparkSession, base: str) -> DataFrame:
    """Value of paid order details per product category: unit price times amount."""
    d = changes.order_detail_denormalized(spark, base).filter("status = '1'")
    amount = F.when(F.trim("amount").rlike("^[+-]?[0-9]+$"), F.trim("amount").try_cast("decimal(17,0)"))
    value = F.trim("money").try_cast("decimal(20,2)") * amount
    return d.withColumn("value", value).filter("value is not null").groupBy("category_id", "category_name").agg(
        F.sum("value").cast("decimal(38,2)").alias("paid_amount"), F.count("*").alias("details"), F.count_distinct("order_id").alias("orders"))


CATEGORY_PAID_AMOUNT_SQL = f"""
SELECT category_id, category_name, sum(TRY_CAST(trim(money) AS DECIMAL(18,2)) * TRY_CAST(trim(amount) AS DECIMAL(17,0))) AS paid_amount,
       count(*) AS details, count(DISTINCT order_id) AS orders
FROM ({changes.ORDER_DETAIL_DENORMALIZED_SQL}) d
WHERE status = '1' AND TRY_CAST(trim(money) AS DECIMAL(18,2)) IS NOT NULL AND regexp_full_match(trim(amount), '[+-]?[0-9]+') GROUP BY ALL
"""
