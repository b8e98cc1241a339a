"""Jobs over the stored event items: trending, playcounts and event audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import trending as tr
from encore.sources.tables import read_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_items")


def trending_now(spark: SparkSession, folder: str, as_of=None, window: str = "15 minutes", k: int = 5) -> DataFrame:
    """Top ``k`` (artist, track) by summed playcount in the trailing
    ``window`` before ``as_of`` (default: the latest effective time)."""
    return tr.trending_now(_items(spark, folder), as_of, window, k)


def trending_now_24_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The same chart over a trailing day, which holds enough rows to test
    the top-5 cut on sparse data."""
    return tr.trending_now(_items(spark, folder), window="24 hours")


def trending_labels(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trending_labels(tr.trending_now(_items(spark, folder)))


def trending_history(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trending_history(_items(spark, folder))


def effective_times(spark: SparkSession, folder: str) -> DataFrame:
    return tr.effective_times(_items(spark, folder))


def events_in_window(spark: SparkSession, folder: str, as_of=None, window: str = "15 minutes") -> DataFrame:
    return tr.events_in_window(_items(spark, folder), as_of, window)


def clean_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    return tr.clean_event_fields(_items(spark, folder))


def track_playcounts(spark: SparkSession, folder: str) -> DataFrame:
    return tr.track_playcounts(_items(spark, folder))


def artist_playcounts(spark: SparkSession, folder: str) -> DataFrame:
    return tr.artist_playcounts(_items(spark, folder))


# The same answers stated in SQL over the tables, for tests. Views carry the table
# names; times are compared in UTC.
_EFFECTIVE_SQL = r"""
WITH chosen AS (
  SELECT *, CASE WHEN processed_at IS NOT NULL AND processed_at <> '' THEN processed_at
                 ELSE nullif("timestamp", '') END AS txt,
            CASE WHEN processed_at IS NOT NULL AND processed_at <> '' THEN 'processed_at'
                 WHEN "timestamp" IS NOT NULL AND "timestamp" <> '' THEN 'timestamp' END AS source
  FROM event_items
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(txt,
      '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?')
    THEN try_cast(
      regexp_extract(txt, '^(\d{4}-\d{2}-\d{2})', 1) || 'T' ||
      coalesce(nullif(regexp_extract(txt, '[T ](\d{2}:\d{2})', 1), ''), '00:00') ||
      coalesce(nullif(regexp_extract(txt, '[T ]\d{2}:\d{2}(:\d{2}(?:\.\d{1,6})?)', 1), ''), ':00') ||
      CASE WHEN regexp_extract(txt, '(Z|[+-]\d{2}:\d{2})$', 1) IN ('', 'Z') THEN '+00:00'
           ELSE regexp_extract(txt, '([+-]\d{2}:\d{2})$', 1) END
      AS TIMESTAMPTZ) END AS effective_time
  FROM chosen
)
SELECT * FROM parsed WHERE effective_time IS NOT NULL
"""

EFFECTIVE_TIMES_SQL = f"""
SELECT event_id, effective_time, source FROM ({_EFFECTIVE_SQL})
"""

CLEAN_EVENT_FIELDS_SQL = r"""
SELECT event_id, coalesce(artist, 'Unknown') AS artist, coalesce(track, 'Unknown') AS track,
       coalesce(CASE WHEN regexp_full_match(playcount, '[+-]?\d+(\.\d+)?')
                     THEN try_cast(regexp_extract(playcount, '^([+-]?\d+)', 1) AS BIGINT) END, 0) AS playcount
FROM event_items
"""

CLEAN_TIMED_SQL = f"""
SELECT e.event_id, e.effective_time, c.artist, c.track, c.playcount
FROM ({_EFFECTIVE_SQL}) e JOIN ({CLEAN_EVENT_FIELDS_SQL}) c USING (event_id)
"""

EVENTS_IN_WINDOW_SQL = f"""
WITH t AS ({_EFFECTIVE_SQL}), a AS (SELECT max(effective_time) AS as_of FROM t)
SELECT event_id, effective_time FROM t, a
WHERE effective_time BETWEEN as_of - INTERVAL 15 MINUTE AND as_of
"""

def _trending_sql(interval: str, label: str) -> str:
    return f"""
WITH t AS ({CLEAN_TIMED_SQL}), a AS (SELECT max(effective_time) AS as_of FROM t),
s AS (
  SELECT artist, track, CAST(sum(playcount) AS BIGINT) AS play_count
  FROM t, a WHERE effective_time BETWEEN as_of - INTERVAL {interval} AND as_of
  GROUP BY artist, track
)
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, artist, track) AS INTEGER) AS rank,
       artist, track, play_count, '{label}' AS "window",
       strftime(timezone('Europe/Dublin', (SELECT as_of FROM a)), '%Y-%m-%dT%H:%M:%S.%f') ||
       CASE WHEN timezone('Europe/Dublin', (SELECT as_of FROM a)) - timezone('UTC', (SELECT as_of FROM a))
                 = INTERVAL 1 HOUR THEN '+01:00' ELSE '+00:00' END AS updated_at
FROM s ORDER BY rank LIMIT 5
"""


TRENDING_NOW_SQL = _trending_sql("15 MINUTE", "15_minutes")
TRENDING_NOW_24_HOURS_SQL = _trending_sql("24 HOUR", "24_hours")

TRENDING_LABELS_SQL = f"""
SELECT rank, track || ' (' || artist || ')' AS label, artist, track, play_count
FROM ({TRENDING_NOW_SQL})
"""

TRACK_PLAYCOUNTS_SQL = f"""
SELECT artist, track, CAST(sum(playcount) AS BIGINT) AS play_count
FROM ({CLEAN_EVENT_FIELDS_SQL}) GROUP BY artist, track
"""

ARTIST_PLAYCOUNTS_SQL = r"""
WITH s AS (
  SELECT artist, CAST(sum(CASE WHEN regexp_full_match(playcount, '[+-]?\d+(\.\d+)?')
         THEN try_cast(regexp_extract(playcount, '^([+-]?\d+)', 1) AS BIGINT) END) AS BIGINT) AS total_playcount
  FROM event_items GROUP BY artist
)
SELECT CAST(row_number() OVER (ORDER BY total_playcount DESC NULLS LAST, artist ASC NULLS LAST) AS INTEGER) AS rank,
       artist, total_playcount FROM s
"""

TRENDING_HISTORY_SQL = f"""
WITH t AS ({CLEAN_TIMED_SQL}),
b AS (SELECT min(effective_time) AS lo, max(effective_time) AS hi FROM t),
m AS (
  SELECT unnest(generate_series(date_trunc('minute', lo) +
           CASE WHEN date_trunc('minute', lo) = lo THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END,
         date_trunc('minute', hi), INTERVAL 1 MINUTE)) AS as_of FROM b
),
s AS (
  SELECT m.as_of, t.artist, t.track, CAST(sum(t.playcount) AS BIGINT) AS play_count
  FROM m JOIN t ON t.effective_time BETWEEN m.as_of - INTERVAL 15 MINUTE AND m.as_of
  GROUP BY m.as_of, t.artist, t.track
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY play_count DESC, artist, track) AS INTEGER) AS rank FROM s
)
SELECT as_of, rank, artist, track, play_count FROM r WHERE rank <= 5
"""
