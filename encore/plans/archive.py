"""Jobs over the two sinks: the typed event table and the JSON archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import audit as au
from encore.operators.trending import trending_from_table
from encore.plans.log import parse_iso_sql
from encore.session import scratch_path
from encore.sinks import events as sk
from encore.sources.lake import lake_event_ids, lake_events
from encore.sources.tables import read_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_items")


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_objects")


def event_table_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Type the scanned items and write them partitioned by ``event_date``
    under ``out`` (default: a fresh folder in the shared space); returns
    the table as stored. Running it again over the same folder replaces
    the table."""
    path = out or scratch_path(spark, "event_table")
    sk.write_event_table(sk.typed_items(_items(spark, folder)), path)
    return sk.read_event_table(spark, path)


def trending_from_event_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the typed event table, then answer the trending chart from it
    with partition pruning on the window's dates."""
    path = out or scratch_path(spark, "event_table")
    sk.write_event_table(sk.typed_items(_items(spark, folder)), path)
    return trending_from_table(sk.read_event_table(spark, path, with_effective_time=True))


def event_lake_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive stored items as JSON Lines under year/month/day of their
    UTC processing date; returns the archive as stored."""
    path = out or scratch_path(spark, "event_lake")
    sk.write_event_lake(sk.archive_docs(_items(spark, folder)), path)
    return sk.read_event_lake_docs(spark, path)


def read_event_lake(spark: SparkSession, folder: str) -> DataFrame:
    return lake_events(_objects(spark, folder))


LAKE_VIEW = "lake_events"

LAKE_TOP_ARTISTS_QUERY = f"""
SELECT CAST(row_number() OVER (ORDER BY total_playcount DESC NULLS LAST, artist ASC NULLS LAST) AS INT) AS rank,
       artist, total_playcount
FROM (
  SELECT artist, CAST(sum(playcount) AS BIGINT) AS total_playcount
  FROM {LAKE_VIEW} GROUP BY artist
  ORDER BY total_playcount DESC NULLS LAST, artist ASC NULLS LAST
  LIMIT 10
)
"""


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name
    and run ``query``. Errors in the query raise; they never turn into an
    empty answer."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def lake_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over the archive exposed as the table ``lake_events``."""
    return run_sql(spark, LAKE_TOP_ARTISTS_QUERY, **{LAKE_VIEW: lake_events(_objects(spark, folder))})


EVENTS_BY_COUNTRY_QUERY = """
SELECT coalesce(t.country, 'Global') AS country, count(*) AS stored_events,
       count(DISTINCT t.artist) AS artists, sum(t.playcount) AS total_playcount,
       round(avg(t.latency_ms), 2) AS mean_latency_ms,
       count(l.event_id) AS archived_events
FROM music_events t LEFT JOIN (SELECT DISTINCT event_id FROM lake_events) l USING (event_id)
GROUP BY 1
ORDER BY stored_events DESC, country
"""


def sql_over_sinks(spark: SparkSession, folder: str, query: str = EVENTS_BY_COUNTRY_QUERY) -> DataFrame:
    """User SQL over the stored events (``music_events``, typed) and the
    archive (``lake_events``). The default query counts stored and
    archived events per country."""
    return run_sql(spark, query, music_events=sk.typed_items(_items(spark, folder)),
                   lake_events=lake_events(_objects(spark, folder)))


def sink_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    items = _items(spark, folder).select("event_id", "processed_at")
    return au.sink_reconcile(items, lake_event_ids(_objects(spark, folder)))


_NUM = "CASE WHEN json_type(json_extract(body, '$.{k}')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(trunc(try_cast(json_extract_string(body, '$.{k}') AS DECIMAL(38,18))) AS BIGINT) WHEN json_type(json_extract(body, '$.{k}')) = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.{k}'), '[+-]?\\d+(\\.\\d+)?') THEN try_cast(regexp_extract(json_extract_string(body, '$.{k}'), '^([+-]?\\d+)', 1) AS BIGINT) END"
_STR = "CASE WHEN json_type(json_extract(body, '$.{k}')) = 'VARCHAR' THEN json_extract_string(body, '$.{k}') END"

LAKE_TOP_ARTISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_playcount DESC NULLS LAST, artist ASC NULLS LAST) AS INTEGER) AS rank,
       artist, total_playcount
FROM (SELECT {_STR.format(k='artist')} AS artist, CAST(sum({_NUM.format(k='playcount')}) AS BIGINT) AS total_playcount
      FROM lake_objects GROUP BY 1)
ORDER BY rank LIMIT 10
"""

SINK_RECONCILE_SQL = f"""
WITH t AS (SELECT event_id, processed_at FROM event_items),
l AS (SELECT {_STR.format(k='event_id')} AS event_id, max({_STR.format(k='processed_at')}) AS processed_at
      FROM lake_objects GROUP BY 1)
SELECT coalesce(t.event_id, l.event_id) AS event_id, t.event_id IS NOT NULL AS in_table,
       l.event_id IS NOT NULL AS in_lake, coalesce(t.processed_at, l.processed_at) AS processed_at
FROM t FULL OUTER JOIN l ON t.event_id = l.event_id
WHERE t.event_id IS NULL OR l.event_id IS NULL
"""

_DBL = ("CASE WHEN json_type(json_extract(body, '$.{k}')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        "THEN try_cast(json_extract_string(body, '$.{k}') AS DOUBLE) "
        "WHEN json_type(json_extract(body, '$.{k}')) = 'VARCHAR' AND regexp_full_match("
        "json_extract_string(body, '$.{k}'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
        "THEN try_cast(json_extract_string(body, '$.{k}') AS DOUBLE) END")
_NUMBER = ("CASE WHEN json_type(json_extract(body, '$.{k}')) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
           "THEN try_cast(json_extract_string(body, '$.{k}') AS DOUBLE) END")


def _lake_sql() -> str:
    key = "(\\d{4})/(\\d{2})/(\\d{2})/[^/]*$"
    ts, pa = _STR.format(k="timestamp"), _STR.format(k="processed_at")
    return f"""
SELECT object_key,
       try_cast(regexp_extract(object_key, '{key}', 1) || '-' || regexp_extract(object_key, '{key}', 2) || '-' ||
                regexp_extract(object_key, '{key}', 3) AS DATE) AS path_date,
       {_STR.format(k='event_id')} AS event_id, {ts} AS "timestamp", {parse_iso_sql(ts)} AS event_time,
       {pa} AS processed_at, {parse_iso_sql(pa)} AS processed_time,
       {_STR.format(k='artist')} AS artist, {_STR.format(k='track')} AS track, {_STR.format(k='album')} AS album,
       {_NUM.format(k='listeners')} AS listeners, {_NUM.format(k='playcount')} AS playcount,
       {_DBL.format(k='sent_time')} AS sent_time, {_NUMBER.format(k='latency_ms')} AS latency_ms,
       {_STR.format(k='country')} AS country, {_STR.format(k='event_type')} AS event_type
FROM lake_objects
"""


READ_EVENT_LAKE_SQL = _lake_sql()


def _table_load_sql() -> str:
    pa, ts = parse_iso_sql("processed_at"), parse_iso_sql('"timestamp"')
    decimal = ("CASE WHEN regexp_full_match(playcount, '[+-]?\\d+(\\.\\d+)?') "
               "THEN try_cast(regexp_extract(playcount, '^([+-]?\\d+)', 1) AS BIGINT) END")
    numeric = ("CASE WHEN regexp_full_match(sent_time, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
               "THEN try_cast(sent_time AS DOUBLE) END")
    return f"""
SELECT event_id, {pa} AS processed_at, {ts} AS event_time, artist, track, album, listeners,
       {decimal} AS playcount, {numeric} AS sent_time, latency_ms, country, event_type, extra,
       CAST(timezone('UTC', coalesce({pa}, {ts})) AS DATE) AS event_date
FROM event_items
"""


EVENT_TABLE_LOAD_SQL = _table_load_sql()
