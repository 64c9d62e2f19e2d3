"""Functions registered for use from SQL.

The formatter is a SQL-bodied temporary function: Spark inlines its body, so it runs as
built-in expressions inside code generation rather than as Python.
"""


from pyspark.sql import SparkSession

ZONED_LABEL_DDL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION zoned_label(ts TIMESTAMP, zone STRING, fmt STRING) "
    "RETURNS STRING RETURN date_format(from_utc_timestamp(ts, zone), fmt)"
)


def register_zoned_label(spark: SparkSession) -> None:
    """``zoned_label(ts, zone, fmt)``: a timestamp rendered as wall-clock text in ``zone``."""
    spark.sql(ZONED_LABEL_DDL)


def register_path_pieces(spark: SparkSession) -> None:
    """``path_pieces(text, sep)``: a table function giving (pos, piece) for the non-empty
    pieces of a path, usable as ``LATERAL path_pieces(source, '/')``.

    Python table functions run per row; the batch job itself uses the built-in
    ``posexplode`` form and this registration is the extension point for SQL users.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="pos: int, piece: string")
    class PathPieces:
        def eval(self, text: str, sep: str):
            if text is None:
                return
            pos = 0
            for piece in text.split(sep):
                if piece:
                    yield pos, piece
                    pos += 1

    spark.udtf.register("path_pieces", PathPieces)


def register_sum_aggregate(spark: SparkSession, name: str = "pd_sum"):
    """A user aggregate registered for SQL (``pd_sum(x)``): a grouped-aggregate pandas
    function, vectorised over each group's values. Batch only; built-in ``sum`` is faster
    and is what the jobs use."""
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def pd_sum(v: pd.Series) -> float:
        return float(v.sum())

    spark.udf.register(name, pd_sum)
    return pd_sum


def udf_window_labels(df, ts: str, size_ms: int, keys, zone: str = "+08:00", fmt: str = "yyyy-MM-dd HH:mm:ss"):
    """Counts per key and tumbling window with the bounds rendered by the registered
    ``zoned_label`` function in ``zone``."""
    from pyspark.sql import functions as F

    from tidewater.operators.windows import window_aggregate
    register_zoned_label(df.sparkSession)
    out = window_aggregate(df, keys, ts, [F.count(F.lit(1)).alias("cnt")], size_ms)
    def label(c):
        return F.call_function("zoned_label", F.col(c), F.lit(zone), F.lit(fmt))

    return out.withColumn("start_label", label("window_start")).withColumn("end_label", label("window_end"))


def udaf_window_sum(df, keys, ts: str, size_ms: int, value: str, name: str = "total"):
    """A per-key tumbling-window sum computed through the registered user aggregate
    ``pd_sum`` (the extension point for custom aggregates; batch only)."""
    from pyspark.sql import functions as F

    from tidewater.operators.windows import window_aggregate
    register_sum_aggregate(df.sparkSession)
    return window_aggregate(df, keys, ts, [F.call_function("pd_sum", F.col(value).cast("double")).alias(name)],
                            size_ms)


def udtf_split_rows(df, col: str, sep: str, name: str = "piece"):
    """One row per non-empty piece of ``col`` split on the literal ``sep``, with its index
    among the non-empty pieces (the lateral form of the registered ``path_pieces``)."""
    import re

    from pyspark.sql import functions as F
    pieces = F.filter(F.split(F.col(col), re.escape(sep), -1), lambda p: p != "")
    return df.select("*", F.posexplode(pieces).alias("pos", name)).withColumn("pos", F.col("pos").cast("int"))


def udtf_split_columns(df, col: str, sep: str = " ", names=("first", "second")):
    """One text split laterally at the first ``sep`` into two columns; both null when the
    separator is absent."""
    from pyspark.sql import functions as F
    pos = F.instr(F.col(col), sep)
    first = F.when(pos > 0, F.expr(f"substr({col}, 1, instr({col}, '{sep}') - 1)"))
    second = F.when(pos > 0, F.expr(f"substr({col}, instr({col}, '{sep}') + {len(sep)})"))
    return df.select("*", first.alias(names[0]), second.alias(names[1]))
