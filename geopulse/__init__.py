"""geopulse: location check-in and geotagged-post analytics on Spark DataFrames.

The library is a set of DataFrame -> DataFrame functions (``geopulse.operators``),
column expressions (``geopulse.functions``), readers and validators for delivered
files (``geopulse.sources``), writers (``geopulse.sinks``), Structured Streaming
jobs (``geopulse.streaming``) and named end-to-end jobs (``geopulse.plans``).

Everything runs as Spark plans: built-in column functions, joins, aggregations
and windows. The caller owns the SparkSession.
"""

__version__ = "0.1.0"
