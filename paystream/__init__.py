"""paystream: batch and streaming jobs over payment transactions, written as Spark DataFrame plans.

The library ingests broker messages (JSON bodies in a binary envelope) and CSV landing lines,
validates them, routes and enriches them from lookup tables, aggregates them over tumbling,
sliding and session windows, and writes the results to files and partitioned tables.

Layout:

* ``sources``   - readers for the stored tables, the message stream and the CSV landing lines.
* ``functions`` - column expressions: strict JSON payload access, text rules, time formatting.
* ``operators`` - DataFrame -> DataFrame steps: validation, routing, enrichment, aggregation,
  windows, sessions, co-grouping and user hooks.
* ``sinks``     - batch writers: JSON-line text files, routed file sets, day/country table layout.
* ``streaming`` - Structured Streaming jobs, their sinks, checkpoints and end-of-replay flush.
* ``plans``     - the named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run in executors (Arrow batch hooks, executor-side
# printing) are shipped by value, so executors do not need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
