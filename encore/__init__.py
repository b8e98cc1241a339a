"""encore: listening-history and chart-event analytics on Apache Spark.

The batch layer ranks artists, tracks and albums from a listen history.
The speed layer turns chart snapshots into events, decodes, validates and
enriches log records into a date-partitioned event table and a JSON
archive, and answers trending, latest-event, latency and throughput
questions, in batch and with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so batch and streaming code share one definition.
"""

__version__ = "0.1.0"
