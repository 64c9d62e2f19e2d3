"""Jobs that follow people, vehicles and rows over time, on hand-worked rows and against
straightforward loops."""

import datetime
import json
import random

from pyspark.sql import functions as F

from tidewater.operators.cdc import row_versions, with_key, without_key
from tidewater.operators.funnels import steps_reached
from tidewater.operators.joins import area_lookup
from tidewater.plans import changes, visitors
from tidewater.sources.files import parse_json_records
from tidewater.sources.tables import SCHEMAS


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_steps_equal_a_loop_over_sorted_events(spark):
    rng = random.Random(3)
    events = [(rng.choice("abc"), rng.randrange(1, 5), rng.randrange(0, 40)) for _ in range(60)] + [("d", 2, 1), ("e", 1, 5), ("e", 2, 5), ("e", 3, 4)]
    df = spark.createDataFrame(events, "who string, step int, t long")
    want = {}
    for who in "abcde":
        at, reached = -1, 0
        while later := [t for w, s, t in events if w == who and s == reached + 1 and t >= at]:
            at, reached = min(later), reached + 1
        want[who] = reached
    for bucket in (1, 7, 1000):
        assert {r.who: r.reached for r in steps_reached(df, ["who"], "step", "t", 4, bucket).collect()} == want
    assert want["d"] == 0 and want["e"] == 2


def test_areas_equal_a_search_of_all(spark):
    rng = random.Random(5)
    areas = [(f"p{i}{j}", i * 0.7 - 1.4, (i + 1) * 0.7 - 1.4, j * 1.3 - 2.6, (j + 1) * 1.3 - 2.6) for i in range(5) for j in range(4) if (i, j) != (2, 2)]
    points = [(rng.uniform(-3, 3), rng.uniform(-4, 4)) for _ in range(300)] + [(a[k], a[m]) for a in areas for k in (1, 2) for m in (3, 4)]
    points += [(0.0, 0.0), (None, 1.0), (90.0, 180.0), (float("nan"), 0.0)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, lat double, lon double")
    grid = spark.createDataFrame(areas, "province string, lat_from double, lat_to double, lon_from double, lon_to double")
    got = area_lookup(df, "lat", "lon", grid, ["province"]).collect()
    assert len(got) == len(points)
    for r in got:
        fits = [a[0] for a in areas if r.lat is not None and a[1] <= r.lat < a[2] and a[3] <= r.lon < a[4]]
        assert [r.province] == (fits or [None])


def row_change(seq, op, row, pk=("id",)):
    return (seq, 0, "cms", "article", op, row, list(pk) if pk is not None else None)


CHANGES = "seq long, pos int, database string, table_name string, op string, row map<string,string>, pk_names array<string>"


def test_versions_by_hand(spark):
    rows = [row_change(1, "INSERT", {"id": "a", "t": "x", "u": None}), row_change(2, "UPDATE", {"id": "a", "t": None}),
            row_change(3, "UPDATE", {"id": "a", "u": "1"}), row_change(4, "DELETE", {"id": "a", "t": "x"}), row_change(5, "DELETE", {"id": "a"}),
            row_change(6, "UPDATE", {"id": "a", "t": None}), row_change(9000, "UPDATE", {"id": "a", "t": "x"}), row_change(7, "UPDATE", {"id": None})]
    df = spark.createDataFrame(rows, CHANGES).withColumn("es", F.timestamp_seconds("seq"))
    got = row_versions(df, "id", ["t", "u"]).withColumns({c: F.unix_seconds(c) for c in ("valid_from", "valid_to")}).orderBy("version").collect()
    assert [tuple(r) for r in got] == [("a", 1, 1, 3, "x", None), ("a", 2, 3, 4, "x", "1"), ("a", 3, 6, 9000, None, None), ("a", 4, 9000, None, "x", None)]


def test_changes_without_their_key_are_set_aside(spark):
    rows = [row_change(1, "INSERT", {"id": "a"}), row_change(2, "INSERT", {"id": ""}), row_change(3, "INSERT", {"ID": "a"}),
            row_change(4, "INSERT", {"id": "a"}, None), row_change(5, "INSERT", {"id": "a"}, ()), row_change(6, "INSERT", None),
            row_change(7, "INSERT", {"id": "a", "k": None}, ("k", "id", "z"))]
    df = spark.createDataFrame(rows, CHANGES)
    assert {r.seq: r.missing for r in without_key(df).collect()} == {3: ["id"], 4: [], 5: [], 6: ["id"], 7: ["k", "z"]}
    assert {r.seq for r in with_key(df).collect()} == {1, 2}


def test_only_details_make_details_late(spark, tmp_path):
    def change(seq, table, es, row):
        return (seq, "shop", table, "INSERT", es, ["id"], [row], None)

    save(spark, tmp_path, "change_log", [
        change(1, "orders", 1_000, {"oid": "1", "city": "old"}), change(2, "order_detail", 1_500, {"id": "a", "order_id": "1"}),
        change(3, "orders", 60_000, {"oid": "2"}),  # far ahead, but no detail
        change(4, "order_detail", 2_000, {"id": "b", "order_id": "1"}), change(5, "order_detail", 7_000, {"id": "c", "order_id": "2"}),
        change(6, "order_detail", 3_000, {"id": "d", "order_id": "1"})])
    got = {r.detail_id: (r.source, r.city) for r in changes.order_detail_window_join(spark, str(tmp_path)).collect()}
    assert got == {"a": ("window", "old"), "b": ("window", "old"), "c": ("lookup", None), "d": ("lookup", "old")}


def test_conversion_by_hand(spark, tmp_path):
    # invented app messages: reader r sees article 7 twice in group A and once in B, then clicks
    def shown(did, t, group, article="7"):
        return {"type": "show", "ec": "01", "ea": "01", "did": did, "t": t, "ecp": json.dumps({"a": article, "c": "home", "tv": group, "sp": "0"})}

    def clicked(did, t, article="7"):
        return {"type": "event", "ec": "home", "ea": "home_article_click", "el": f"x_y_{article}", "did": did, "t": t, "ecp": "{}"}

    sent = [shown("r", "100", "A"), shown("r", " 300 ", "A"), shown("r", "250", "B"), clicked("r", "200"), shown("s", "100", "A"), clicked("s", "99"),
            shown("u", "soon", "A"), {"type": "event", "ec": "enhanced_ecommerce", "ea": "add_to_cart", "el": "recdetail_7", "did": "s", "t": "100", "ecp": "{}"}]
    now = datetime.datetime(2025, 6, 2)
    save(spark, tmp_path, "sdk_messages", [(i, now, json.dumps(m)) for i, m in enumerate(sent + sent[:2])])
    save(spark, tmp_path, "change_log", [])
    got = {r.experiment: (r.exposed, r.clicked, r.carted) for r in visitors.experiment_conversion(spark, str(tmp_path)).collect()}
    assert got == {"A": (2, 1, 1), "B": (1, 0, 0)}


def test_text_after_a_record_makes_it_malformed(spark):
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": 2} x',), ('{"a": 3}{"a": 4}',), ("[1]",), (None,)], "j string")
    assert [r.a for r in parse_json_records(df, "j", "a long").collect()] == [1]
