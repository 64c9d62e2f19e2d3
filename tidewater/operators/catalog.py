"""Listing pages from a nested media catalogue, written with array functions so that each entry is
rendered inside its own row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escaped(text: Column) -> Column:
    """Text for HTML, also inside quotes; null is empty."""
    out = F.coalesce(text, F.lit(""))
    for mark, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(mark), F.lit(entity))
    return out


def filled(text: Column) -> Column:
    """The trimmed text, null if blank."""
    return F.when(F.trim(text) != "", F.trim(text))


def _each(items: Column, render: Callable[[Column], Column]) -> Column:
    """All items rendered one after the other; a null list is empty."""
    return F.coalesce(F.array_join(F.transform(items, render), ""), F.lit(""))


def _file(file: Column) -> Column:
    password = F.when(filled(file["passwd"]).isNotNull(), F.concat(F.lit(" <code>"), escaped(file["passwd"]), F.lit("</code>")))
    return F.concat(F.lit(' <a href="'), escaped(file["address"]), F.lit('">'), escaped(F.coalesce(filled(file["way_cn"]), F.lit("download"))),
                    F.lit("</a>"), F.coalesce(password, F.lit("")))


def _item(item: Column) -> Column:
    return F.concat(F.lit("<li>"), escaped(F.concat_ws(", ", filled(item["name"]), filled(item["size"]))), _each(item["files"], _file), F.lit("</li>"))


def _format(form: Column) -> Column:
    return F.concat(F.lit("<h4>"), escaped(form["format"]), F.lit("</h4><ul>"), _each(form["items"], _item), F.lit("</ul>"))


def _season(season: Column) -> Column:
    return F.concat(F.lit("<section><h3>"), escaped(season["season_cn"]), F.lit("</h3>"), _each(season["formats"], _format), F.lit("</section>"))


def flatten_catalog(entries: DataFrame) -> DataFrame:
    """One page per catalogue entry: ``entry_id``, ``title`` (its names, blank ones left out), ``tags``
    (channel, area and years), the UTC ``date`` on which the listing expires, ``html`` with all
    seasons, formats, items and files in their order, and the number of ``files``."""
    info = F.col("info")
    tags = F.concat(F.array(filled(info["channel_cn"]), filled(info["area"])), F.coalesce(info["year"].cast("array<string>"), F.array()))
    items = F.flatten(F.transform(F.coalesce(F.flatten(F.transform("seasons", lambda s: F.coalesce(s["formats"], F.array()))), F.array()),
                                  lambda f: F.coalesce(f["items"], F.array())))
    files = F.aggregate(items, F.lit(0), lambda n, item: n + F.size(F.coalesce(item["files"], F.array())))
    return entries.select("entry_id", F.concat_ws(" - ", filled(F.col("cnname")), filled(F.col("enname"))).alias("title"), F.array_compact(tags).alias("tags"),
                          F.to_date(F.timestamp_seconds(F.trim(info["expire"]).try_cast("bigint"))).alias("date"),
                          _each(F.col("seasons"), _season).alias("html"), files.alias("files"))
