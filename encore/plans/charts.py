"""Jobs over the landed chart snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import charts as ch
from encore.sources.tables import read_table


def chart_entries(spark: SparkSession, folder: str) -> DataFrame:
    return ch.chart_entries(read_table(spark, folder, "chart_snapshots"))


def chart_events(spark: SparkSession, folder: str) -> DataFrame:
    return ch.chart_events(read_table(spark, folder, "chart_snapshots"))


_ENTRIES_SQL = """
SELECT DISTINCT snapshot_id, fetched_at, CAST(pos AS INTEGER) AS rank, e.name AS track, e.artist.name AS artist,
       CASE WHEN regexp_full_match(e.listeners, '[0-9]+') THEN try_cast(e.listeners AS BIGINT) END AS listeners,
       CASE WHEN regexp_full_match(e.playcount, '[0-9]+') THEN try_cast(e.playcount AS BIGINT) END AS playcount,
       e.url AS url
FROM (SELECT snapshot_id, fetched_at, unnest(tracks.track[1:10]) AS e,
             generate_subscripts(tracks.track[1:10], 1) AS pos FROM chart_snapshots)
"""

CHART_ENTRIES_SQL = _ENTRIES_SQL

CHART_EVENTS_SQL = f"""
SELECT snapshot_id, rank, fetched_at AS event_time,
       strftime(timezone('Europe/Dublin', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') ||
       CASE WHEN timezone('Europe/Dublin', fetched_at) - timezone('UTC', fetched_at) = INTERVAL 1 HOUR
            THEN '+01:00' ELSE '+00:00' END AS "timestamp",
       track, artist, listeners, playcount
FROM ({_ENTRIES_SQL})
"""
