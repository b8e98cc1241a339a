"""Fixed schemas of the input tables, so streams and JSON reads never infer."""

from __future__ import annotations

LISTENS = ("listen_id BIGINT, Username STRING, Artist STRING, Track STRING, Album STRING, "
           "played_at TIMESTAMP")

CHART_SNAPSHOTS = ("snapshot_id BIGINT, fetched_at TIMESTAMP, tracks STRUCT<track: ARRAY<STRUCT<"
                   "name: STRING, artist: STRUCT<name: STRING>, listeners: STRING, "
                   "playcount: STRING, url: STRING>>>")

STREAM_LOG = "shard INT, seq BIGINT, arrival_time TIMESTAMP, key STRING, data STRING"

DELIVERIES = ("delivery_id BIGINT, received_at TIMESTAMP, Records ARRAY<STRUCT<eventID: STRING, "
              "kinesis: STRUCT<data: STRING, partitionKey: STRING, sequenceNumber: STRING, "
              "approximateArrivalTimestamp: DOUBLE>>>")

EVENT_ITEMS = ("event_id STRING, processed_at STRING, timestamp STRING, artist STRING, "
               "track STRING, album STRING, listeners BIGINT, playcount STRING, "
               "sent_time STRING, latency_ms DOUBLE, country STRING, event_type STRING, "
               "extra STRING")

LAKE_OBJECTS = "object_key STRING, last_modified TIMESTAMP, body STRING"

TABLE_SCHEMAS = {
    "listens": LISTENS,
    "chart_snapshots": CHART_SNAPSHOTS,
    "stream_log": STREAM_LOG,
    "deliveries": DELIVERIES,
    "event_items": EVENT_ITEMS,
    "lake_objects": LAKE_OBJECTS,
}
