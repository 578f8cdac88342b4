"""taxilens: trip analytics on Spark DataFrames.

The library answers questions about taxi trips (tips, tolls, periods, peak
hours, routes, money per borough), scores recorded runs of a two-tank level
controller, and ingests a raw trip message feed with Structured Streaming.

Layout:

* ``sources``   readers for the trip Parquet folder, the zone dimension
  (CSV or table), the message feed, and the run tables.
* ``functions`` column expressions: calendar fields, buckets, ratios,
  exact means, direction-free zone pairs.
* ``operators`` reusable ``DataFrame -> DataFrame`` steps: zone lookups,
  top-n per group, arg-max with ties, windows, deduplication, validation,
  graph walks, least squares.
* ``plans``     the reports, each a function of DataFrames plus a ``run_*``
  job that reads the tables from a folder.
* ``streaming`` the message feed as a stream: parse, quarantine, drop
  redeliveries, windowed counts.

Every function builds a lazy plan; the caller runs the action.
"""

__version__ = "0.1.0"
