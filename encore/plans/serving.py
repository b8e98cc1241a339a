"""Serving jobs: the dashboard snapshot and the reads behind its panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import audit as au
from encore.operators import serving as sv
from encore.plans import stored_events as se
from encore.sources.listens import listens_table
from encore.sources.tables import read_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_items")


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return sv.dashboard_snapshot(listens_table(spark, folder), _items(spark, folder))


def top_artists_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return sv.top_artists_with_fallback(_items(spark, folder), listens_table(spark, folder))


def serving_artist_merge(spark: SparkSession, folder: str) -> DataFrame:
    return sv.serving_artist_merge(listens_table(spark, folder), _items(spark, folder))


def event_feed(spark: SparkSession, folder: str) -> DataFrame:
    return sv.event_feed(_items(spark, folder))


def redelivered_items(spark: SparkSession, folder: str) -> DataFrame:
    return au.redelivered_items(_items(spark, folder))


_PLAYCOUNT_SQL = ("CASE WHEN regexp_full_match(playcount, '[+-]?\\d+(\\.\\d+)?') "
                  "THEN try_cast(regexp_extract(playcount, '^([+-]?\\d+)', 1) AS BIGINT) END")

SERVING_ARTIST_MERGE_SQL = f"""
WITH l AS (SELECT Artist AS artist, count(*) AS n FROM listens WHERE Artist IS NOT NULL GROUP BY 1),
e AS (SELECT artist, sum({_PLAYCOUNT_SQL}) AS p FROM event_items WHERE artist IS NOT NULL GROUP BY 1)
SELECT coalesce(l.artist, e.artist) AS artist, coalesce(l.n, 0) AS listen_count,
       CAST(coalesce(e.p, 0) AS BIGINT) AS total_playcount
FROM l FULL OUTER JOIN e ON l.artist = e.artist
"""

TOP_ARTISTS_WITH_FALLBACK_SQL = f"""
SELECT rank, artist, coalesce(total_playcount, 0) AS count, 'events' AS source
FROM ({se.ARTIST_PLAYCOUNTS_SQL}) WHERE rank <= 10
"""

REDELIVERED_ITEMS_SQL = f"""
SELECT "timestamp", artist, track, listeners, playcount, sent_time, count(*) AS copies,
       arg_min(event_id, (processed_at IS NULL, processed_at, event_id)) AS first_event_id,
       CAST((count(*) - 1) * coalesce({_PLAYCOUNT_SQL}, 0) AS BIGINT) AS extra_playcount
FROM event_items WHERE sent_time IS NOT NULL
GROUP BY "timestamp", artist, track, listeners, playcount, sent_time HAVING count(*) >= 2
"""


EVENT_FEED_SQL = r"""
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
      '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?')
    THEN try_cast(
      regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})', 1) || 'T' ||
      coalesce(nullif(regexp_extract("timestamp", '[T ](\d{2}:\d{2})', 1), ''), '00:00') ||
      coalesce(nullif(regexp_extract("timestamp", '[T ]\d{2}:\d{2}(:\d{2}(?:\.\d{1,6})?)', 1), ''), ':00') ||
      CASE WHEN regexp_extract("timestamp", '(Z|[+-]\d{2}:\d{2})$', 1) IN ('', 'Z') THEN '+00:00'
           ELSE regexp_extract("timestamp", '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END AS t
  FROM event_items
), d AS (
  SELECT *, coalesce(nullif(event_type, ''), 'Stream Play') AS et FROM p
)
SELECT event_id, coalesce(strftime(timezone('Europe/Dublin', t), '%H:%M:%S'), '--:--:--') AS local_time,
       artist, track, coalesce(nullif(country, ''), 'Global') AS country, et AS event_type,
       CASE WHEN contains(et, 'Skip') THEN 'skip' WHEN contains(et, 'Like') THEN 'like'
            WHEN contains(et, 'Playlist') THEN 'playlist' WHEN contains(et, 'Purchase') THEN 'purchase'
            ELSE 'play' END AS event_class
FROM d
"""


def event_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events per feed type and country, behind the live feed's filters."""
    return sv.event_type_breakdown(_items(spark, folder))


EVENT_TYPE_BREAKDOWN_SQL = f"""
SELECT coalesce(nullif(event_type, ''), 'Stream Play') AS event_type,
       coalesce(nullif(country, ''), 'Global') AS country, count(*) AS events,
       CAST(sum(coalesce({_PLAYCOUNT_SQL}, 0)) AS BIGINT) AS total_playcount,
       count(DISTINCT artist) AS artists
FROM event_items GROUP BY 1, 2
"""
