"""Jobs over the media catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.catalog import flatten_catalog
from tidewater.sources.tables import load


def catalog_flatten(spark: SparkSession, base: str) -> DataFrame:
    """A listing page for every entry of the catalogue."""
    return flatten_catalog(load(spark, base, "media_catalog"))
