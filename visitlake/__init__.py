"""visitlake: a Spark-native pipeline for web visit and search logs.

The package lands JSON-lines feeds in a Parquet raw zone, cleans and types
them, keys them into a star schema and reports daily searches by the place of
each visitor's latest visit that day.  Every step is a DataFrame transform or
a Structured Streaming query, so the same code runs on a laptop and on a
cluster.

Subpackages:

* ``functions``: column expressions (ids, numbers, flags, times, file names).
* ``sources``: landing folders, JSON decoding, the raw zone and file sinks.
* ``operators``: cleaning, dimensions, latest visits, attribution, checks.
* ``plans``: whole jobs over a folder of tables, one per named query.
* ``streaming``: micro-batch ingestion and incrementally refreshed outputs.
"""

__version__ = "0.1.0"
