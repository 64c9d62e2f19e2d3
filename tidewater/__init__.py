"""tidewater: event analytics jobs on Spark.

Batch and streaming jobs over app access logs, road camera readings, vehicle GPS
reports, host metrics, database change logs, SDK messages, shipped server logs and
live video gifts. Every job is a plain function from DataFrames to a DataFrame,
built from Spark SQL expressions so that Catalyst plans it and the work scales out
with the data.

Layout:
    sources    -- table, file, topic and JDBC readers and the sinks
    functions  -- reusable column expressions and SQL-registered functions
    operators  -- the generic operators (windows, scans, joins, CDC, ...)
    plans      -- the named jobs that bind operators to the event tables
    streaming  -- Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's own functions with the tasks that run them (pandas functions,
# per-partition writers), so executors need no separate install of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
