"""Functions registered for SQL users, and dimension chains with filtered joins."""

from pyspark.sql import functions as F

from tidewater.functions.sql_functions import register_path_pieces, register_sum_aggregate, register_zoned_label
from tidewater.operators.joins import denormalize


def test_zoned_label_from_sql(spark):
    register_zoned_label(spark)
    got = spark.sql("SELECT zoned_label(TIMESTAMP'2025-06-01 23:00:00', '+08:00', 'yyyy-MM-dd HH:mm:ss') AS s").first().s
    assert got == "2025-06-02 07:00:00"


def test_path_pieces_lateral(spark):
    register_path_pieces(spark)
    spark.createDataFrame([("/var/log//app.log",), ("",), (None,)], "src string").createOrReplaceTempView("paths")
    rows = spark.sql("SELECT p.pos, p.piece FROM paths, LATERAL path_pieces(src, '/') p ORDER BY p.pos").collect()
    assert [(r.pos, r.piece) for r in rows] == [(0, "var"), (1, "log"), (2, "app.log")]


def test_user_aggregate_from_sql(spark):
    register_sum_aggregate(spark)
    spark.createDataFrame([("a", 1.0), ("a", 2.5), ("b", 4.0)], "k string, v double").createOrReplaceTempView("vals")
    got = {r.k: r.s for r in spark.sql("SELECT k, pd_sum(v) AS s FROM vals GROUP BY k").collect()}
    assert got == {"a": 3.5, "b": 4.0}


def test_denormalize_with_filters_and_roles(spark):
    facts = spark.createDataFrame([(1, "x", "y"), (2, "y", "z"), (3, "q", None)], "id int, buyer string, seller string")
    # a made-up party dimension with a soft-deleted row
    parties = spark.createDataFrame([("x", "Xa", 0), ("y", "Ya", 0), ("z", "Za", 1)], "code string, name string, deleted int")
    out = denormalize(facts, [
        (parties, ["buyer"], ["code"], F.col("deleted") == 0, ["name"], "buyer_"),
        (parties, ["seller"], ["code"], F.col("deleted") == 0, ["name"], "seller_"),
    ])
    got = sorted((r.id, r.buyer_name, r.seller_name) for r in out.collect())
    assert got == [(1, "Xa", "Ya"), (2, "Ya", None), (3, None, None)]
