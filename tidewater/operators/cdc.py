"""Change-data-capture operators over binlog envelopes.

An envelope carries ``data`` (row images after the change) and ``old`` (previous values)
as arrays of string maps. Row changes are ordered by (seq, pos): the envelope's log
sequence, then the element's index. Applying changes is written as one grouped
aggregate per key -- ``max`` over (order, value) structs -- which Spark aggregates
partially before the shuffle, so a key updated very often costs one row per partition,
and re-applying an envelope changes nothing.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import bucket_of, ordered_scan

OPS = ("INSERT", "UPDATE", "DELETE")


def explode_changes(envelopes: DataFrame, ops: Sequence[str] = OPS, tables: Sequence[str] | None = None,
                    dedup: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """One row change per element of ``data``: seq, pos, database, table_name, op, es
    (timestamp), row and old_row (the element of ``old`` at the same index, if any).

    ``ops`` keeps only some operations; ``tables`` only some ``database.table_name``.
    ``dedup`` drops redelivered envelopes (same seq). ``keep`` names further envelope columns
    to repeat on each row change.
    """
    e = envelopes.filter(F.col("type").isin(*ops) & F.col("data").isNotNull())
    if tables is not None:
        named = [t.split(".", 1) for t in tables]  # plain column comparisons reach the Parquet scan
        wanted = [(F.col("database") == database) & (F.col("table_name") == table) for database, table in named]
        e = e.filter(functools.reduce(Column.__or__, wanted, F.lit(False)))
    if dedup:
        e = e.dropDuplicates(["seq"])
    x = e.select("seq", "database", "table_name", F.col("type").alias("op"), "es", "old", *keep,
                 F.posexplode("data").alias("pos", "row"))
    old_row = F.when(F.col("old").isNotNull(), F.try_element_at("old", F.col("pos") + 1))
    return x.select("seq", F.col("pos").cast("int"), "database", "table_name", "op",
                    F.timestamp_millis("es").alias("es"), "row", old_row.alias("old_row"), *keep)


def load_column_mapping(path: str) -> dict[str, dict[str, str]]:
    """Read a ``{"db.table": {"source column": "output name or empty"}}`` mapping file."""
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)


def remap_changes(changes: DataFrame, mapping: dict[str, dict[str, str]]) -> DataFrame:
    """Keep and rename the listed columns of each listed table's row images.

    A pure projection: each table's mapping becomes literal maps used with
    ``map_filter`` and ``transform_keys``; unlisted tables are dropped. Null values of
    listed columns are kept.
    """
    qual = F.concat_ws(".", "database", "table_name")
    expr = None
    for table, cols in mapping.items():
        names = F.array(*[F.lit(c) for c in cols])
        rename = F.create_map(*[x for c, o in cols.items() for x in (F.lit(c), F.lit(o or c))])
        mapped = F.transform_keys(F.map_filter("row", lambda k, v: F.array_contains(names, k)),
                                  lambda k, v: F.element_at(rename, k))
        expr = F.when(qual == table, mapped) if expr is None else expr.when(qual == table, mapped)
    return (changes.filter(qual.isin(*mapping))
                   .select("seq", "pos", "database", "table_name", "op", expr.alias("row")))


def _missing_keys() -> Column:
    return F.filter(F.coalesce("pk_names", F.array().cast("array<string>")), lambda k: F.col("row").isNull() | F.element_at("row", k).isNull())


def without_key(changes: DataFrame) -> DataFrame:
    """Row changes (with ``pk_names``) that can't be applied, for a quarantine table: ``missing``
    lists the key columns that are absent or null; it is empty if the table names no key."""
    unusable = (F.size(F.coalesce("pk_names", F.array())) == 0) | (F.size("missing") > 0)
    return changes.withColumn("missing", _missing_keys()).filter(unusable)


def with_key(changes: DataFrame) -> DataFrame:
    """All other row changes."""
    return changes.filter((F.size(F.coalesce("pk_names", F.array())) > 0) & (F.size(_missing_keys()) == 0))


def row_versions(changes: DataFrame, key: str, cols: Sequence[str], key_name: str | None = None, width: int = 1 << 12) -> DataFrame:
    """Every version a row went through: ``version`` from 1, ``valid_from``, ``valid_to`` (null while
    it holds) and its columns.

    Null values never overwrite; a DELETE ends the row and forgets its values. A change begins a
    version if it alters the row, is its first or follows a DELETE. All running values come from
    scans over buckets of the log, so a row that changes all the time is spread over tasks.
    """
    key_name, at = key_name or key, ["seq", "pos"]
    c = changes.filter(F.col("row")[key].isNotNull()).select(F.col("row")[key].alias(key_name), *at, "es", "op", *[F.col("row")[x].alias(x) for x in cols])
    deleted = F.col("op") == "DELETE"
    running = {f"__{x}": ("max", F.when(~deleted & F.col(x).isNotNull(), F.struct(*at, F.col(x).alias("v")))) for x in cols}
    c = ordered_scan(c, [key_name], at, bucket_of("seq", width), {"__end": ("max", F.when(deleted, F.struct(*at))), **running}, inclusive=True, levels=1)
    alive = [F.when(F.col("__end").isNull() | (F.struct(F.col(f"__{x}.seq"), F.col(f"__{x}.pos")) > F.col("__end")), F.col(f"__{x}.v")).alias(x) for x in cols]
    c = c.select(key_name, *at, "es", "op", F.struct(*alive).alias("state"))
    c = ordered_scan(c, [key_name], at, bucket_of("seq", width), {"before": ("max", F.struct(*at, "op", "state"))}, levels=1)
    begins = ~deleted & (F.col("before").isNull() | (F.col("before.op") == "DELETE") | ~F.col("before.state").eqNullSafe(F.col("state")))
    c = c.withColumn("begins", begins).filter(F.col("begins") | deleted).drop("before")
    c = ordered_scan(c, [key_name], at, bucket_of("seq", width), {"version": ("count", F.when(F.col("begins"), 1))}, inclusive=True, levels=1)
    c = ordered_scan(c, [key_name], [F.desc(x) for x in at], -bucket_of("seq", width), {"next": ("min", F.struct(*at, "es"))}, levels=1)
    return c.filter("begins").select(key_name, F.col("version").cast("int").alias("version"), F.col("es").alias("valid_from"),
                                     F.col("next.es").alias("valid_to"), "state.*")


def _ord() -> Column:
    return F.struct(F.col("seq"), F.col("pos"))


def apply_changes(changes: DataFrame, key: str, cols: Sequence[str], snapshot: DataFrame | None = None,
                  reset_on_delete: bool = True, key_name: str | None = None) -> DataFrame:
    """Current state per key from row changes (op, row, seq, pos).

    INSERT and UPDATE set only the columns whose value is not null. With
    ``reset_on_delete`` a DELETE removes the row and earlier values are forgotten;
    otherwise columns keep the last non-null value seen in any change and the row exists
    while its last change is not a DELETE. ``snapshot`` (key plus columns, as text) is an
    earlier state applied first. Keyless changes are ignored (see ``without_key``).
    """
    key_name = key_name or key
    ch = changes.filter(F.col("row")[key].isNotNull()).select(
        F.col("row")[key].alias("__k"), "op", "seq", "pos", *[F.col("row")[c].alias(c) for c in cols])
    if snapshot is not None:
        ch = ch.unionByName(snapshot.select(F.col(key_name).cast("string").alias("__k"), F.lit("INSERT").alias("op"),
                                            F.lit(-1).cast("long").alias("seq"), F.lit(-1).cast("int").alias("pos"),
                                            *[F.col(c).cast("string") for c in cols]))
    is_del = F.col("op") == "DELETE"
    value_rows = ~is_del if reset_on_delete else F.lit(True)
    g = ch.groupBy("__k").agg(
        F.max(F.when(is_del, _ord())).alias("__del"),
        F.max(F.when(~is_del, _ord())).alias("__up"),
        F.max(_ord()).alias("__last"),
        *[F.max(F.when(value_rows & F.col(c).isNotNull(), F.struct(_ord().alias("o"), F.col(c).alias("v")))).alias(c)
          for c in cols])
    if reset_on_delete:
        alive = F.col("__up").isNotNull() & (F.col("__del").isNull() | (F.col("__up") > F.col("__del")))

        def value(c):
            return F.when(F.col("__del").isNull() | (F.col(f"{c}.o") > F.col("__del")), F.col(f"{c}.v"))
    else:
        alive = F.col("__del").isNull() | (F.col("__last") != F.col("__del"))

        def value(c):
            return F.col(f"{c}.v")
    return g.filter(alive).select(F.col("__k").alias(key_name), *[value(c).alias(c) for c in cols])


def maintain_tag_set(changes: DataFrame, row_key: str, owner: str, tag: str, name: str = "tags") -> DataFrame:
    """The current set of tags per owner from row changes of a link table: a link row is
    present while its last change is not a delete, with the last non-null owner and tag
    seen for it; the set is the distinct tags sorted as integers and comma-joined."""
    from tidewater.operators.aggregates import list_aggregate
    rows = apply_changes(changes, row_key, [owner, tag], reset_on_delete=False)
    rows = rows.filter(F.col(owner).isNotNull() & F.col(tag).isNotNull())
    return list_aggregate(rows, [owner], tag, distinct=True, name=name)


def merge_wide_table(changes: DataFrame, parts: Sequence[tuple], id_name: str) -> DataFrame:
    """Several source tables writing their columns into one row per shared id. Each part is
    (``database.table``, key column, value columns, id column): its row changes are applied
    (nulls never overwrite, a delete clears that table's columns) and the parts are joined on
    the id; rows with no value left are dropped."""
    out = None
    cols_all = []
    for table, key, cols, id_col in parts:
        tch = changes.filter(F.concat_ws(".", "database", "table_name") == table)
        extra = [id_col] if id_col != key and id_col not in cols else []
        st = apply_changes(tch, key, [*cols, *extra])
        st = st.select(F.col(id_col).alias(id_name), *cols)
        if id_col != key:
            st = st.filter(F.col(id_name).isNotNull())
        out = st if out is None else out.join(st, id_name, "full")
        cols_all += list(cols)
    return out.filter(F.coalesce(*[F.col(c) for c in cols_all]).isNotNull())
