"""Named jobs over the event tables.

Each job is a function ``(spark, base)`` -> DataFrame where ``base`` is the folder
holding the tables as ``<name>.parquet``. Jobs are lazy: they return the plan, and the
caller decides the sink. Where a job's result can be stated in SQL, the SQL sits beside
it as a module constant (``*_SQL``), written for DuckDB over the same tables, and the
tests compare the two.
"""
