"""Jobs over the sharded log and the delivery envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import audit as au
from encore.operators import ingest as ing
from encore.operators import log as lg
from encore.sources.tables import read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_log")


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def replay_log(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Every record from ``since`` (default: from the start)."""
    return lg.replay_log(_log(spark, folder), since).select(
        "shard", "seq", "arrival_time", "key", "data")


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    return ing.decode_records(_log(spark, folder)).select("shard", "seq", "status", "text")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every record the ingest rejects, with its reason."""
    _, rejected = ing.split_valid(ing.decode_records(_log(spark, folder)))
    return rejected.select("shard", "seq", "arrival_time", "key", "reason", "data")


def shard_heads(spark: SparkSession, folder: str, since=None) -> DataFrame:
    return lg.shard_heads(_log(spark, folder), since)


def latest_events(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return lg.latest_events(_log(spark, folder), k)


def latest_events_by_shard_heads(spark: SparkSession, folder: str, since=None, k: int = 20) -> DataFrame:
    return lg.latest_events_by_shard_heads(_log(spark, folder), since, k)


def enrich_events(spark: SparkSession, folder: str, received_at=None) -> DataFrame:
    """Accepted records enriched as if received at ``received_at``
    (default: the latest arrival in the log)."""
    log = _log(spark, folder)
    at = received_at if received_at is not None else log.agg(F.max("arrival_time")).scalar()
    if not isinstance(at, F.Column):
        at = F.lit(at).cast("timestamp")
    events = ing.accepted_events(log, at)
    return events.select("event_id", "shard", "seq", "artist", "track", "playcount",
                         "sent_time", "processed_at", "latency_ms")


def shard_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far arrival in the log trails the event timestamp, per shard and hour."""
    return lg.shard_lag(_log(spark, folder))


def shard_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of that delay, per shard and hour."""
    return lg.shard_lag_percentiles(_log(spark, folder))


def unnest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return ing.unnest_deliveries(_deliveries(spark, folder))


def undelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Log records that never reached the ingest intact, and why."""
    return au.undelivered_records(_log(spark, folder), _deliveries(spark, folder))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return ing.ingest_report(_deliveries(spark, folder))


# The same answers stated in SQL over the tables, for tests.
_ISO = r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?"


def parse_iso_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{_ISO}') THEN try_cast("
            f"regexp_extract({x}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || 'T' || "
            f"coalesce(nullif(regexp_extract({x}, '[T ](\\d{{2}}:\\d{{2}})', 1), ''), '00:00') || "
            f"coalesce(nullif(regexp_extract({x}, '[T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(?:\\.\\d{{1,6}})?)', 1), ''), ':00') || "
            f"CASE WHEN regexp_extract({x}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', 1) IN ('', 'Z') THEN '+00:00' "
            f"ELSE regexp_extract({x}, '([+-]\\d{{2}}:\\d{{2}})$', 1) END AS TIMESTAMPTZ) END")


def _json_long_sql(t: str, key: str) -> str:
    v = f"json_extract({t}, '$.{key}')"
    s = f"json_extract_string({t}, '$.{key}')"
    return (f"CASE WHEN json_type({v}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN try_cast(trunc(try_cast({s} AS DECIMAL(38,18))) AS BIGINT) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({s}, '[+-]?\\d+(\\.\\d+)?') "
            f"THEN try_cast(regexp_extract({s}, '^([+-]?\\d+)', 1) AS BIGINT) END")


def _json_str_sql(t: str, key: str) -> str:
    return (f"CASE WHEN json_type(json_extract({t}, '$.{key}')) = 'VARCHAR' "
            f"THEN json_extract_string({t}, '$.{key}') END")


_B64 = r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?"

_DECODED_SQL = f"""
SELECT *, CASE WHEN data IS NULL THEN 'missing_data'
               WHEN NOT regexp_full_match(data, '{_B64}') THEN 'bad_base64'
               WHEN text IS NULL THEN 'bad_utf8'
               WHEN NOT json_valid(text) THEN 'bad_json'
               WHEN json_type(text) <> 'OBJECT' THEN 'not_object'
               ELSE 'ok' END AS status
FROM (
  SELECT *, CASE WHEN regexp_full_match(data, '{_B64}')
                 THEN try(decode(from_base64(rpad(data, CAST(ceil(length(data) / 4) * 4 AS INTEGER), '='))))
            END AS text
  FROM stream_log
)
"""

DECODE_RECORDS_SQL = f"SELECT shard, seq, status, text FROM ({_DECODED_SQL})"

REJECTED_RECORDS_SQL = f"""
SELECT shard, seq, arrival_time, key, status AS reason, data FROM ({_DECODED_SQL}) WHERE status <> 'ok'
"""

REPLAY_LOG_SQL = "SELECT shard, seq, arrival_time, key, data FROM stream_log"

SHARD_HEADS_SQL = """
WITH b AS (SELECT max(arrival_time) - INTERVAL 5 MINUTE AS since FROM stream_log),
t AS (SELECT l.*, l.arrival_time >= b.since AS recent FROM stream_log l, b),
s AS (SELECT shard, bool_or(recent) AS has_recent FROM t GROUP BY shard),
c AS (SELECT t.* FROM t JOIN s USING (shard) WHERE t.recent = s.has_recent),
r AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY seq) AS position FROM c)
SELECT shard, CAST(position AS INTEGER) AS position, seq, arrival_time, key, data FROM r WHERE position <= 20
"""

_EVENTS_SQL = f"""
SELECT shard, seq, {parse_iso_sql(_json_str_sql('text', 'timestamp'))} AS event_time,
       {_json_str_sql('text', 'artist')} AS artist, {_json_str_sql('text', 'track')} AS track,
       {_json_long_sql('text', 'listeners')} AS listeners, {_json_long_sql('text', 'playcount')} AS playcount,
       coalesce({_json_str_sql('text', 'timestamp')}, '') AS ts_text
FROM ({_DECODED_SQL}) WHERE status = 'ok'
"""

LATEST_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, shard, seq) AS INTEGER) AS rank,
       shard, seq, event_time, artist, track, listeners, playcount
FROM ({_EVENTS_SQL}) ORDER BY rank LIMIT 20
"""

INGEST_REPORT_SQL = f"""
WITH r AS (
  SELECT rec.kinesis.data AS data FROM (SELECT unnest(Records) AS rec FROM deliveries)
), s AS (
  SELECT CASE WHEN data IS NULL THEN 'missing_data'
              WHEN NOT regexp_full_match(data, '{_B64}') THEN 'bad_base64'
              WHEN text IS NULL THEN 'bad_utf8'
              WHEN NOT json_valid(text) THEN 'bad_json'
              WHEN json_type(text) <> 'OBJECT' THEN 'not_object'
              ELSE 'stored' END AS outcome
  FROM (SELECT data, CASE WHEN regexp_full_match(data, '{_B64}')
               THEN try(decode(from_base64(rpad(data, CAST(ceil(length(data) / 4) * 4 AS INTEGER), '='))))
               END AS text FROM r)
)
SELECT outcome, count(*) AS records FROM s GROUP BY outcome
UNION ALL
SELECT 'empty_delivery', count(*) FROM deliveries WHERE coalesce(len(Records), 0) = 0
HAVING count(*) > 0
"""

UNNEST_DELIVERIES_SQL = """
SELECT delivery_id, received_at, CAST(pos AS INTEGER) AS position, rec.eventID AS event_source_id,
       CAST(regexp_extract(rec.eventID, 'shardId-(\\d+)', 1) AS INTEGER) AS shard,
       CAST(regexp_extract(rec.eventID, ':(\\d+)$', 1) AS BIGINT) AS seq,
       rec.kinesis.partitionKey AS partition_key, rec.kinesis.data AS data,
       make_timestamp(CAST(round(rec.kinesis.approximateArrivalTimestamp * 1000000) AS BIGINT)) AS arrival_time
FROM (SELECT delivery_id, received_at, unnest(Records) AS rec, generate_subscripts(Records, 1) AS pos
      FROM deliveries)
"""

UNDELIVERED_RECORDS_SQL = """
WITH r AS (SELECT unnest(Records) AS r FROM deliveries),
c AS (
  SELECT CAST(regexp_extract(r.eventID, 'shardId-(\\d+)', 1) AS INTEGER) AS shard,
         CAST(regexp_extract(r.eventID, ':(\\d+)$', 1) AS BIGINT) AS seq, r.kinesis AS payload, TRUE AS found
  FROM r WHERE regexp_matches(r.eventID, 'shardId-\\d+:\\d+$')
), l AS (SELECT *, row_number() OVER () AS n FROM stream_log)
SELECT l.shard, l.seq, l.arrival_time, l.key, l.data, count(found) AS copies,
       CASE WHEN count(found) = 0 THEN 'never_delivered' WHEN count(payload) = 0 THEN 'without_payload' ELSE 'altered' END AS reason
FROM l LEFT JOIN c ON c.shard = l.shard AND c.seq = l.seq
GROUP BY n, l.shard, l.seq, l.arrival_time, l.key, l.data
HAVING NOT coalesce(bool_or(payload IS NOT NULL AND payload.data IS NOT DISTINCT FROM l.data), FALSE)
"""


def _json_sent_sql(t: str, kind: str) -> str:
    v = f"json_extract({t}, '$.sent_time')"
    s = f"json_extract_string({t}, '$.sent_time')"
    numeric = "'[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?'"
    return (f"CASE WHEN json_type({v}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast({s} AS {kind}) "
            f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({s}, {numeric}) "
            f"THEN try_cast({s} AS {kind}) END")


ENRICH_EVENTS_SQL = f"""
WITH r AS (SELECT max(arrival_time) AS received_at FROM stream_log),
e AS (
  SELECT shard, seq, sha256('encore-event:' || shard || ':' || seq) AS h,
         {_json_str_sql('text', 'artist')} AS artist, {_json_str_sql('text', 'track')} AS track,
         {_json_long_sql('text', 'playcount')} AS playcount,
         {_json_sent_sql('text', 'DOUBLE')} AS sent_time,
         {_json_sent_sql('text', 'DECIMAL(38,9)')} AS sent_exact
  FROM ({_DECODED_SQL}) WHERE status = 'ok'
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' ||
       substr(h, 21, 12) AS event_id,
       shard, seq, artist, track, playcount, sent_time, r.received_at AS processed_at,
       CAST(round((CAST(epoch_us(r.received_at) AS DECIMAL(38,9)) - sent_exact * 1000000) * 0.001, 2) AS DOUBLE)
         AS latency_ms
FROM e, r
"""

LATEST_EVENTS_BY_SHARD_HEADS_SQL = f"""
WITH heads AS ({SHARD_HEADS_SQL}),
d AS (
  SELECT *, CASE WHEN data IS NULL THEN 'missing_data'
                 WHEN NOT regexp_full_match(data, '{_B64}') THEN 'bad_base64'
                 WHEN text IS NULL THEN 'bad_utf8'
                 WHEN NOT json_valid(text) THEN 'bad_json'
                 WHEN json_type(text) <> 'OBJECT' THEN 'not_object'
                 ELSE 'ok' END AS status
  FROM (SELECT *, CASE WHEN regexp_full_match(data, '{_B64}')
               THEN try(decode(from_base64(rpad(data, CAST(ceil(length(data) / 4) * 4 AS INTEGER), '='))))
               END AS text FROM heads)
), e AS (
  SELECT shard, seq, coalesce({_json_str_sql('text', 'timestamp')}, '') AS "timestamp",
         {_json_str_sql('text', 'artist')} AS artist, {_json_str_sql('text', 'track')} AS track,
         {_json_long_sql('text', 'listeners')} AS listeners, {_json_long_sql('text', 'playcount')} AS playcount
  FROM d WHERE status = 'ok'
)
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, shard, seq) AS INTEGER) AS rank,
       shard, seq, "timestamp", artist, track, listeners, playcount
FROM e ORDER BY rank LIMIT 20
"""

SHARD_LAG_SQL = f"""
WITH e AS (
  SELECT shard, arrival_time, {parse_iso_sql(_json_str_sql('text', 'timestamp'))} AS event_time
  FROM ({_DECODED_SQL}) WHERE status = 'ok'
), l AS (
  SELECT shard, time_bucket(INTERVAL 1 HOUR, arrival_time) AS hour,
         epoch_us(arrival_time) - epoch_us(event_time) AS lag_us
  FROM e WHERE event_time IS NOT NULL
)
SELECT shard, hour, count(*) AS records,
       CAST(round(CAST(avg(lag_us) AS DECIMAL(38,6)) * 0.000001, 3) AS DOUBLE) AS mean_lag_s,
       max(lag_us) / 1000000.0 AS max_lag_s
FROM l GROUP BY shard, hour
"""
