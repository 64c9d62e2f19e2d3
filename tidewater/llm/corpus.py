"""Reading the corpus tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder ``base``, a path in any store Spark reads."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def row_version(text: Column) -> Column:
    """Tells apart rows that share a document id but hold different texts."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def with_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` with two join columns that identify a row by its id and text, nulls included,
    and the names of these columns, which no column of ``docs`` has."""
    prefix = "_" + "_" * max(map(len, docs.columns))
    names = [f"{prefix}id", f"{prefix}version"]
    return docs.withColumns(dict(zip(names, row_key(docs["doc_id"], row_version(docs["text"]))))), names


def row_key(doc_id: Column, version: Column) -> tuple[Column, Column]:
    """The join columns' values: a null id is the smallest long, with its own versions."""
    return (F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63))),
            F.when(doc_id.isNull(), F.bitwise_not(version)).otherwise(version))


def first_of_each(docs: DataFrame, keepers: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of the distinct ``keepers (doc_id, version)``."""
    keyed, names = with_row_key(docs)
    wanted = keepers.select(*(c.alias(n) for c, n in zip(row_key(F.col("doc_id"), F.col("version")), names)))
    order = Window.partitionBy(*names).orderBy(names[0])
    rank = f"{names[0]}_rank"
    return (keyed.join(wanted, names, "left_semi").withColumn(rank, F.row_number().over(order))
            .filter(F.col(rank) == 1).select(*docs.columns))


def with_computed(docs: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``docs`` with the columns of ``schema``, computed one Arrow batch at a time; columns of
    these names are replaced and all others pass through unchanged."""
    added = StructType.fromDDL(schema)
    kept = docs.drop(*added.names)
    replaced, names = set(added.names), [*kept.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [c for n, c in zip(batch.schema.names, batch.columns) if n not in replaced]
            yield pa.RecordBatch.from_arrays([*own, *compute(batch)], names=names)

    return docs.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))
