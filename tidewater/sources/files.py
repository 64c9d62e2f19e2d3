"""Text, CSV and JSON file readers, batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.transforms import json_object


def read_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """One row per line (column ``value``) across all the given files or folders."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True,
                   bad_rows: bool = False) -> DataFrame:
    """Typed CSV or TSV. The header is skipped; rows that fail to parse are dropped, or,
    with ``bad_rows=True``, returned instead (the raw line in ``_corrupt_record``), for a
    quarantine table."""
    df = (spark.read.schema(f"{schema}, _corrupt_record STRING").option("sep", sep).option("header", header)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record").csv(path))
    bad = F.col("_corrupt_record").isNotNull()
    if bad_rows:
        # the raw text with whatever fields did parse (Spark refuses queries that read
        # only the corrupt-record column of a raw file)
        return df.filter(bad)
    return df.filter(~bad).drop("_corrupt_record")


def parse_json_records(df: DataFrame, col: str, schema: str, required: Sequence[str] = ()) -> DataFrame:
    """JSON text payloads to typed rows; texts that aren't exactly one JSON object and rows with a
    blank required field are dropped."""
    p = df.select(json_object(F.col(col), f"struct<{schema}>").alias("__r"), json_object(F.col(col)).alias("__m"))
    p = p.filter(F.col("__m").isNotNull())
    for r in required:
        p = p.filter(F.trim(F.col(f"__r.{r}").cast("string")) != "")
    return p.select("__r.*")


def read_json_records(spark: SparkSession, path: str, schema: str, required: Sequence[str] = ()) -> DataFrame:
    """JSON-lines files to typed rows with a declared schema (no inference); malformed
    lines and blank required fields are dropped."""
    return parse_json_records(read_lines(spark, path), "value", schema, required)


def stream_files(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Follow a folder as a stream of new files. Progress lives in the query's
    checkpoint, so a restarted query resumes after the last committed file. Files must be
    rolled: appends to an existing file are not seen."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)
