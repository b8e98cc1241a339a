"""Named jobs over a folder of tables: each takes ``(spark, folder)`` and
returns the answer as a DataFrame. Jobs that write sinks do so under the
session's shared folder and return what they stored."""
