"""Landed chart responses: one JSON document per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = ("tracks STRUCT<track: ARRAY<STRUCT<name: STRING, artist: STRUCT<name: STRING>, "
                   "listeners: STRING, playcount: STRING, url: STRING>>>")


def read_chart_snapshots(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Chart responses landed as JSON files (each possibly spread over lines)
    as ``(snapshot_id, fetched_at, tracks)``. The fetch time is the file's
    modification time and the id a hash of its path, so a response landed
    twice under one name is one snapshot. A failed fetch (no ``tracks``)
    gives a null list, which yields no entries downstream."""
    reader = (spark.readStream if stream else spark.read).schema(RESPONSE_SCHEMA).option("multiLine", "true")
    raw = reader.json(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("snapshot_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "tracks")
