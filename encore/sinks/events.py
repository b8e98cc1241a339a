"""The typed event table and the dated JSON archive of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.times import parse_iso, utc_date
from encore.functions.values import decimal_text_to_long, numeric_text_to_double
from encore.sources.tables import read_if_written

EVENT_TABLE_COLUMNS = ["event_id", "processed_at", "event_time", "artist", "track", "album",
                       "listeners", "playcount", "sent_time", "latency_ms", "country",
                       "event_type", "extra", "event_date"]
ITEM_FIELDS = ["event_id", "processed_at", "timestamp", "artist", "track", "album", "listeners",
               "playcount", "sent_time", "country", "event_type", "extra"]


def typed_items(items: DataFrame) -> DataFrame:
    """Scanned key-value items as typed events: instants parsed (null when
    empty or unparsable), counters and sent time as numbers, and the UTC
    date of processing (else of the event) as ``event_date``.

    ``effective_time`` is stored too: the instant trending uses (processing
    text if present, else the event text). Whenever it is set, its UTC date
    is ``event_date``, so time-window queries prune to a few partitions and
    push their bounds into the Parquet scan instead of parsing text."""
    processed = parse_iso(F.col("processed_at"))
    event_time = parse_iso(F.col("timestamp"))
    has_processed = F.col("processed_at").isNotNull() & (F.col("processed_at") != "")
    effective = F.when(has_processed, processed).otherwise(event_time)
    return items.select(
        "event_id", processed.alias("processed_at"), event_time.alias("event_time"),
        "artist", "track", "album", "listeners",
        decimal_text_to_long(F.col("playcount")).alias("playcount"),
        numeric_text_to_double(F.col("sent_time")).alias("sent_time"),
        "latency_ms", "country", "event_type", "extra", effective.alias("effective_time"),
        utc_date(F.coalesce(processed, event_time)).alias("event_date"))


def write_event_table(events: DataFrame, path: str, replace: str = "table",
                      max_records_per_file: int = 5_000_000) -> None:
    """Write events partitioned by ``event_date``.

    Rows are rebalanced by date first, so each date is written by a few
    tasks in files of the advisory size (adaptive execution splits a
    crowded date and merges sparse ones) instead of every task writing a
    small file into every date it holds.

    ``replace='table'`` overwrites the whole table, for full loads: a rerun
    replaces rows instead of adding them. ``replace='partitions'``
    overwrites only the dates being written, for incremental loads whose
    dates do not overlap earlier ones. ``replace='nothing'`` adds the events
    whose id the table does not hold yet on their date, so that several loads
    may share a date and a repeated one adds nothing.
    """
    if replace == "nothing":
        stored = read_if_written(events.sparkSession, path, events.schema).select("event_date", "event_id")
        events = events.join(stored, ["event_date", "event_id"], "left_anti").select(*events.columns)
    writer = (events.hint("rebalance", "event_date").write.mode("append" if replace == "nothing" else "overwrite").partitionBy("event_date")
              .option("maxRecordsPerFile", max_records_per_file))
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_event_table(spark: SparkSession, path: str, with_effective_time: bool = False) -> DataFrame:
    cols = EVENT_TABLE_COLUMNS + (["effective_time"] if with_effective_time else [])
    return spark.read.parquet(path).select(*cols)


def archive_docs(items: DataFrame) -> DataFrame:
    """Archive rows for items whose ``processed_at`` parses: the UTC
    year, month and day of processing, the object key and the JSON
    document of every non-null field, with a null latency kept as null."""
    processed = parse_iso(F.col("processed_at"))
    day = utc_date(processed).cast("string")
    fields = F.to_json(F.struct(*[F.col(c) for c in ITEM_FIELDS]), {"ignoreNullFields": "true"})
    latency = F.to_json(F.struct(F.col("latency_ms")), {"ignoreNullFields": "false"})
    doc = F.concat(F.expr("substring(_fields, 1, length(_fields) - 1)"), F.lit(","),
                   F.expr("substring(_latency, 2)"))
    staged = (items.where(processed.isNotNull())
              .withColumn("_day", day)
              .withColumn("_fields", fields)
              .withColumn("_latency", latency))
    return staged.select(
        "event_id",
        F.substring("_day", 1, 4).alias("year"), F.substring("_day", 6, 2).alias("month"),
        F.substring("_day", 9, 2).alias("day"),
        F.concat(F.lit("events/"), F.regexp_replace("_day", "-", "/"), F.lit("/"),
                 F.col("event_id"), F.lit(".json")).alias("object_key"),
        doc.alias("doc"))


def write_event_lake(docs: DataFrame, path: str, replace: str = "partitions") -> None:
    """JSON Lines files partitioned by year/month/day, many events per file,
    rebalanced by date as for the event table. Dates being written are
    replaced, so a rerun adds nothing. With ``replace='nothing'`` they keep
    what they have, and events whose id is there already are left out."""
    if replace == "nothing":
        stored = read_if_written(docs.sparkSession, path, "value STRING, year STRING, month STRING, day STRING", fmt="text")
        known = stored.select("year", "month", "day", F.get_json_object("value", "$.event_id").alias("event_id"))
        docs = docs.join(known, ["year", "month", "day", "event_id"], "left_anti")
    (docs.select("doc", "year", "month", "day").hint("rebalance", "year", "month", "day")
     .write.mode("append" if replace == "nothing" else "overwrite")
     .option("partitionOverwriteMode", "dynamic" if replace == "partitions" else "static")
     .partitionBy("year", "month", "day").text(path))


def read_event_lake_docs(spark: SparkSession, path: str) -> DataFrame:
    """Archived documents with their partition values kept as text."""
    raw = spark.read.schema("value STRING, year STRING, month STRING, day STRING").text(path)
    event_id = F.get_json_object(F.col("value"), "$.event_id")
    return raw.select(
        event_id.alias("event_id"), "year", "month", "day",
        F.concat(F.lit("events/"), F.col("year"), F.lit("/"), F.col("month"), F.lit("/"), F.col("day"),
                 F.lit("/"), event_id, F.lit(".json")).alias("object_key"),
        F.col("value").alias("doc"))
