"""Jobs for latency, throughput and headline counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import telemetry as tm
from encore.plans import stored_events as se
from encore.sources.listens import listens_table
from encore.sources.tables import read_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_items")


def latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tm.latency_summary(_items(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return tm.latency_percentiles(_items(spark, folder))


def telemetry_series(spark: SparkSession, folder: str) -> DataFrame:
    return tm.telemetry_series(_items(spark, folder))


def recent_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return tm.recent_points(tm.telemetry_series(_items(spark, folder)))


def throughput_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tm.throughput_summary(tm.telemetry_series(_items(spark, folder)))


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return tm.kpis(_items(spark, folder), listens_table(spark, folder))


def approx_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return tm.approx_kpis(listens_table(spark, folder), _items(spark, folder))


def telemetry_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose throughput or latency is far from normal for their time of day."""
    return tm.telemetry_outliers(tm.hourly_metrics(_items(spark, folder)))


LATENCY_SUMMARY_SQL = """
SELECT coalesce(CAST(round(CAST(avg(coalesce(latency_ms, 0)) AS DECIMAL(38,6)), 2) AS DOUBLE), 0.0)
       AS average_latency_ms, count(*) AS samples
FROM event_items
"""

_TIMED_SQL = f"""
SELECT t.*, i.latency_ms FROM ({se.EFFECTIVE_TIMES_SQL}) t JOIN event_items i USING (event_id)
"""

TELEMETRY_SERIES_SQL = f"""
SELECT time_bucket(INTERVAL 60 SECOND, effective_time) AS bucket_start, count(*) AS events,
       count(*) / 60.0 AS events_per_second, avg(latency_ms) AS mean_latency_ms
FROM ({_TIMED_SQL}) GROUP BY 1
"""

RECENT_TELEMETRY_SQL = f"SELECT * FROM ({TELEMETRY_SERIES_SQL}) ORDER BY bucket_start DESC LIMIT 15"

THROUGHPUT_SUMMARY_SQL = f"""
SELECT max(events_per_second) AS peak, CAST(round(avg(events_per_second)) AS BIGINT) AS mean,
       count(*) AS points FROM ({TELEMETRY_SERIES_SQL}) HAVING count(*) > 0
"""

KPIS_SQL = f"""
WITH t AS ({se.CLEAN_TIMED_SQL}), a AS (SELECT max(effective_time) AS as_of FROM t)
SELECT (SELECT count(*) FROM event_items) AS total_events,
       (SELECT count(DISTINCT (artist, track)) FROM t, a
        WHERE effective_time BETWEEN as_of - INTERVAL 15 MINUTE AND as_of) AS trending_songs,
       (SELECT count(DISTINCT Artist) FROM listens) AS unique_artists,
       (SELECT count(DISTINCT Track) FROM listens) AS unique_tracks
"""


def artist_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest latency per artist, with the count of late events."""
    return tm.artist_latency(_items(spark, folder))


def event_type_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly stored events per feed event type and country."""
    return tm.event_type_trends(_items(spark, folder))


ARTIST_LATENCY_SQL = """
SELECT artist, count(latency_ms) AS samples,
       CAST(round(CAST(avg(latency_ms) AS DECIMAL(38,6)), 2) AS DOUBLE) AS mean_latency_ms,
       max(latency_ms) AS max_latency_ms, count(*) FILTER (WHERE latency_ms > 60000) AS late_events
FROM event_items WHERE artist IS NOT NULL GROUP BY artist
"""

EVENT_TYPE_TRENDS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, t.effective_time) AS hour,
       coalesce(nullif(i.event_type, ''), 'Stream Play') AS event_type,
       coalesce(nullif(i.country, ''), 'Global') AS country, count(*) AS events,
       CAST(sum(c.playcount) AS BIGINT) AS total_playcount
FROM ({se.EFFECTIVE_TIMES_SQL}) t JOIN event_items i USING (event_id)
JOIN ({se.CLEAN_EVENT_FIELDS_SQL}) c USING (event_id)
GROUP BY 1, 2, 3
"""


def artist_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of ingest latency per artist."""
    return tm.artist_latency_percentiles(_items(spark, folder))

TELEMETRY_OUTLIERS_SQL = f"""
WITH e AS (
  SELECT date_trunc('hour', timezone('UTC', t.effective_time)) AS h, count(*) AS events, median(i.latency_ms) AS latency
  FROM ({se.EFFECTIVE_TIMES_SQL}) AS t JOIN event_items AS i USING (event_id) GROUP BY 1
), a AS (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM e
), v AS (
  SELECT 'events' AS metric, h, CAST(coalesce(events, 0) AS DOUBLE) AS value FROM a LEFT JOIN e USING (h)
  UNION ALL SELECT 'latency', h, latency FROM e WHERE latency IS NOT NULL
), b AS (
  SELECT *, median(value) OVER (PARTITION BY metric, hour(h)) AS baseline FROM v
), s AS (
  SELECT metric, coalesce(nullif(median(abs(value - baseline)), 0), avg(abs(value - baseline))) AS spread FROM b GROUP BY metric
)
SELECT metric, timezone('UTC', h) AS hour_start, value, baseline, spread FROM b JOIN s USING (metric)
WHERE abs(value - baseline) > 6 * spread
"""
