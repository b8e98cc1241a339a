"""The event archive: JSON objects, one per event, as a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.records import LONGEST_NUMBER, json_double, json_long, json_number, json_string
from encore.functions.times import parse_iso

_LAKE_FIELDS = ["event_id", "timestamp", "processed_at", "artist", "track", "album", "country",
                "event_type", "listeners", "playcount", "sent_time", "latency_ms"]
_LAKE_SCHEMA = ", ".join(f"`{k}` VARIANT" for k in _LAKE_FIELDS)

KEY_DATE = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"


def key_date(key: Column) -> Column:
    """The date in an object key, or null if there is no valid one."""
    text = F.concat_ws("-", *[F.regexp_extract(key, KEY_DATE, i) for i in (1, 2, 3)])
    return F.when(key.rlike(KEY_DATE), text.try_cast("date"))


def lake_events(objects: DataFrame, key_col: str = "object_key", body_col: str = "body") -> DataFrame:
    """Typed events from archived objects. Text fields are JSON strings
    as-is; counters are numbers or decimal strings truncated; latency is a
    number; absent keys give null. ``path_date`` is the date in the key."""
    # Parsed once per object: the optimizer copies no expression through the
    # one-element explode, so every field reads the same parsed value.
    objects = objects.select(F.col(key_col).alias("_key"), F.explode(F.array(
        F.from_json(F.col(body_col), _LAKE_SCHEMA, {"maxNumLen": LONGEST_NUMBER}))).alias("_body"))
    v, key = F.col("_body"), F.col("_key")
    ts = json_string(v["timestamp"])
    pa = json_string(v["processed_at"])
    return objects.select(
        key.alias("object_key"),
        key_date(key).alias("path_date"),
        json_string(v["event_id"]).alias("event_id"),
        ts.alias("timestamp"), parse_iso(ts).alias("event_time"),
        pa.alias("processed_at"), parse_iso(pa).alias("processed_time"),
        json_string(v["artist"]).alias("artist"), json_string(v["track"]).alias("track"),
        json_string(v["album"]).alias("album"),
        json_long(v["listeners"]).alias("listeners"), json_long(v["playcount"]).alias("playcount"),
        json_double(v["sent_time"]).alias("sent_time"),
        json_number(v["latency_ms"]).alias("latency_ms"),
        json_string(v["country"]).alias("country"), json_string(v["event_type"]).alias("event_type"))


def read_lake_files(spark: SparkSession, path: str, one_per_file: bool = True) -> DataFrame:
    """Archive files as events. With ``one_per_file`` each file is one
    (possibly indented) JSON object; otherwise files are JSON Lines."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=one_per_file)
    return lake_events(raw.select(F.input_file_name().alias("object_key"), F.col("value").alias("body")))


def lake_event_ids(objects: DataFrame, body_col: str = "body") -> DataFrame:
    """(event_id, processed_at) of each archived object, for reconciliation."""
    v = F.from_json(F.col(body_col), "event_id VARIANT, processed_at VARIANT")
    return objects.select(json_string(v["event_id"]).alias("event_id"),
                          json_string(v["processed_at"]).alias("processed_at"))
