"""Speed-layer ingest: unnest deliveries, decode and validate records, and
enrich accepted events with an id, a processing instant and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.records import (
    BASE64_TEXT, MISSING_DATA, STATUS_OK, certainly_object, decode_text, json_kind, latency_ms,
    record_status, stable_event_id, typed_events,
)

EVENT_FIELDS = ["event_time", "artist", "track", "listeners", "playcount", "sent_time", "_sent_exact",
                "album", "country", "event_type", "_timestamp_text"]
EVENT_COLUMNS = ["event_id", "shard", "seq", "event_time", "artist", "track", "listeners",
                 "playcount", "sent_time", "album", "country", "event_type", "payload",
                 "processed_at", "latency_ms"]


def delivery_position(event_id: Column) -> list[Column]:
    """``shard`` and ``seq`` of the log record that a delivered copy names."""
    return [F.regexp_extract(event_id, r"shardId-(\d+)", 1).try_cast("int").alias("shard"),
            F.regexp_extract(event_id, r":(\d+)$", 1).try_cast("bigint").alias("seq")]


def unnest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivered record, retries included; empty or null
    ``Records`` give none. Shard and sequence come from ``eventID``."""
    rec = deliveries.select("delivery_id", "received_at",
                            F.posexplode("Records").alias("pos", "r"))
    eid = F.col("r.eventID")
    arrival = F.col("r.kinesis.approximateArrivalTimestamp")
    return rec.select(
        "delivery_id", "received_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        eid.alias("event_source_id"),
        *delivery_position(eid),
        F.col("r.kinesis.partitionKey").alias("partition_key"),
        F.col("r.kinesis.data").alias("data"),
        F.timestamp_micros(F.round(arrival * 1_000_000).cast("bigint")).alias("arrival_time"))


def decode_records(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Adds ``text`` (decoded UTF-8, when valid) and ``status``: the first
    failing check of missing data, base64, UTF-8, JSON and object-ness, or
    'ok'. Any JSON object passes, even ``{}``."""
    data = F.col(data_col)
    # Decoded once per record: a one-element inline is an operator the
    # optimizer does not copy expressions through, so the later steps read
    # the columns it makes instead of decoding or parsing again.
    decoded = (records
               .select("*", F.inline(F.array(F.struct(
                   data.rlike(BASE64_TEXT).alias("_base64"), decode_text(data).alias("text")))))
               .select("*", F.inline(F.array(F.struct(
                   certainly_object(F.col("text")).alias("_certain"))))))
    kind = F.when(F.col("_certain"), F.lit("object")).otherwise(
        json_kind(F.when(~F.col("_certain"), F.col("text"))))
    status = record_status(data, F.col("text"), kind, F.col("_base64"))
    return decoded.withColumn("status", status).drop("_base64", "_certain")


def split_valid(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) by ``status``; rejected rows keep a ``reason``."""
    ok = F.col("status") == STATUS_OK
    return (decoded.where(ok),
            decoded.where(~ok).withColumn("reason", F.col("status")))


def extract_events(accepted: DataFrame) -> DataFrame:
    """Typed wire fields from each accepted record's JSON text; the text is
    kept whole as ``payload``, so unknown keys survive there only."""
    cols = [c for c in accepted.columns if c not in ("text", "status")]
    return typed_events(accepted, F.col("text")).select(
        *cols, *[c for c in EVENT_FIELDS], F.col("text").alias("payload"))


def enrich(events: DataFrame, processed_at: Column) -> DataFrame:
    """Event id from the log position, processing instant and latency
    against the sender's clock. These replace any same-named payload key,
    since payload keys are only ever read from ``payload``."""
    return (events.withColumn("processed_at", processed_at)
            .withColumn("event_id", stable_event_id(F.col("shard"), F.col("seq")))
            .withColumn("latency_ms", latency_ms(F.col("processed_at"), F.col("_sent_exact"))))


def accepted_events(records: DataFrame, processed_at: Column) -> DataFrame:
    """Decode, keep accepted records and enrich them to the event shape."""
    accepted, _ = split_valid(decode_records(records))
    return enrich(extract_events(accepted), processed_at).select(*EVENT_COLUMNS)


def ingest_report(deliveries: DataFrame) -> DataFrame:
    """Outcome counts: 'stored' for accepted records, each rejection reason,
    and 'empty_delivery' for deliveries with a null or empty ``Records``."""
    # A record without ``kinesis`` has no data and is rejected as missing.
    statuses = decode_records(unnest_deliveries(deliveries))
    outcome = F.when(F.col("status") == STATUS_OK, F.lit("stored")).otherwise(F.col("status"))
    per_record = statuses.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))
    empty = (deliveries.where(F.coalesce(F.size("Records"), F.lit(0)) <= 0)
             .agg(F.count(F.lit(1)).alias("records"))
             .select(F.lit("empty_delivery").alias("outcome"), "records")
             .where(F.col("records") > 0))
    return per_record.unionByName(empty)


__all__ = ["unnest_deliveries", "decode_records", "split_valid", "extract_events", "enrich",
           "accepted_events", "ingest_report", "EVENT_COLUMNS", "MISSING_DATA"]
