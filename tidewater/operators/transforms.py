"""Row-level transforms: positional parsing, nested projection, routing and filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parse_events(lines: DataFrame, col: str, sep: str, schema: str) -> DataFrame:
    """Positional fields of delimited lines to typed columns (``schema`` in DDL order).

    Lines with fewer fields than the schema, or whose fields do not convert to their types,
    are dropped; fields are trimmed.
    """
    st = StructType.fromDDL(schema)
    parts = F.split(F.col(col), sep, -1)
    cols, ok = [], F.size(parts) >= len(st.fields)
    for i, f in enumerate(st.fields):
        raw = F.trim(F.get(parts, i))
        typed = raw.try_cast(f.dataType)
        ok = ok & typed.isNotNull()
        cols.append(typed.alias(f.name))
    return lines.select(*cols, F.coalesce(ok, F.lit(False)).alias("__ok")).filter("__ok").drop("__ok")


def project_nested(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Select nested fields by path (``{"name": "a.b.c"}``)."""
    return df.select(*[F.col(path).alias(name) for name, path in fields.items()])


def route_events(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str, name: str = "route") -> DataFrame:
    """Tag each row with the first matching rule's route (one output per row)."""
    expr = None
    for cond, route in rules:
        expr = F.when(cond, route) if expr is None else expr.when(cond, route)
    return df.withColumn(name, expr.otherwise(default) if expr is not None else F.lit(default))


def filter_events(df: DataFrame, equals: dict | None = None, ignore_case: dict | None = None,
                  prefix: dict | None = None, non_blank: Sequence[str] = ()) -> DataFrame:
    """Equality, case-insensitive, prefix and non-blank filters on columns."""
    for c, v in (equals or {}).items():
        df = df.filter(F.col(c) == v)
    for c, v in (ignore_case or {}).items():
        df = df.filter(F.upper(F.col(c)) == v.upper())
    for c, v in (prefix or {}).items():
        df = df.filter(F.col(c).startswith(v))
    for c in non_blank:
        df = df.filter(F.trim(F.col(c)) != "")
    return df


def json_object(text: Column, schema: str = "map<string,string>") -> Column:
    """A JSON object text read with ``schema``, by default as a string map; null unless the whole
    text is exactly one JSON object. It is read as the only element of an array, since the
    parser would ignore anything that follows a lone object."""
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(one) == 1, F.get(one, F.lit(0)))


def classify_app_events(m: DataFrame) -> DataFrame:
    """Label SDK messages (columns type, ec, ea, el, ecp) as exposure, detail click or
    commerce click and extract article, channel and experiment per label; other messages
    are dropped. ``ecp`` is JSON text; pieces of ``el`` are split on ``_`` from 0."""
    ecp = json_object(F.col("ecp"))
    el_parts = F.split(F.col("el"), "_", -1)
    is_exp = (F.col("type") == "show") & (F.col("ec") == "01") & (F.col("ea") == "01") & (ecp["sp"] == "0")
    is_det = (F.col("type") == "event") & (F.col("ec") == "home") & (F.col("ea") == "home_article_click")
    is_com = (F.col("type") == "event") & (F.col("ec") == "enhanced_ecommerce") & (F.col("ea") == "add_to_cart")
    label = (F.when(F.coalesce(is_exp, F.lit(False)), "exposure").when(F.coalesce(is_det, F.lit(False)), "detailclick")
              .when(F.coalesce(is_com, F.lit(False)), "ecommerceclick"))
    article = (F.when(label == "exposure", ecp["a"])
                .when(label == "detailclick", F.try_element_at(el_parts, F.lit(3)))
                .when(label == "ecommerceclick",
                      F.when(F.col("el").startswith("recdetail"), F.try_element_at(el_parts, F.lit(2))).otherwise(ecp["4"])))
    channel = F.when(label == "exposure", ecp["c"]).otherwise(ecp["11"])
    experiment = F.when(label == "exposure", ecp["tv"]).otherwise(ecp["13"])
    out = m.select("*", label.alias("label"), article.alias("article_id"), channel.alias("channel"),
                   experiment.alias("experiment"))
    return out.filter(F.col("label").isNotNull())


def app_event_etl(messages: DataFrame, titles: DataFrame, payload: str = "payload") -> DataFrame:
    """Classify parsed SDK messages (log_pos, did, t, payload and the fields), flag repeated
    exposures per (device, article, channel) in (t, log_pos) order, attach the article
    title (``titles``: article_id, article_title) and render the raw fields plus the derived
    ones as one flat JSON record."""
    from tidewater.operators.sequences import flag_repeats
    c = classify_app_events(messages).withColumn("t_num", F.col("t").try_cast("bigint"))
    exp = flag_repeats(c.filter(F.col("label") == "exposure"), ["did", "article_id", "channel"], ["t_num"], "log_pos")
    c = c.join(exp.select("log_pos", F.col("is_repeat").alias("__rep")), "log_pos", "left").withColumn(
        "is_repeat", F.coalesce("__rep", F.lit(0)))
    c = c.join(titles, "article_id", "left")
    derived = F.create_map(
        F.lit("label"), F.col("label"), F.lit("article_id"), F.col("article_id"), F.lit("channel"), F.col("channel"),
        F.lit("experiment"), F.col("experiment"), F.lit("is_repeat"), F.col("is_repeat").cast("string"),
        F.lit("article_title"), F.col("article_title"))
    raw = json_object(F.col(payload))
    record = F.to_json(F.map_concat(F.map_filter(raw, lambda k, v: ~F.array_contains(F.map_keys(derived), k)), derived))
    return c.select("log_pos", "did", "label", "article_id", "channel", "experiment", "is_repeat",
                    "article_title", record.alias("record_json"))
