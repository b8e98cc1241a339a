"""Streaming jobs run once over the tables (``availableNow``), writing their
sinks under a fresh folder in the shared space and returning what they
stored. The same functions with ``available_now=False`` run continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import stored_events as se
from encore.plans import telemetry as tm
from encore.session import scratch_path
from encore.streaming import ingest as si
from encore.streaming import moves as mv
from encore.streaming import producer as pr
from encore.streaming import refresh as rf
from encore.streaming import summaries as sm
from encore.streaming import windows as wn


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def log_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest straight from the sharded log into the event table, the
    archive and the quarantine; returns the event table."""
    sinks = si.IngestSinks.under(root or scratch_path(spark, "log_ingest"))
    _finish(si.run_ingest(si.log_records_stream(spark, folder), sinks))
    return si.read_ingested(spark, sinks)


def stream_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest delivery envelopes, storing each log position once in each
    sink; returns the event table."""
    sinks = si.IngestSinks.under(root or scratch_path(spark, "stream_ingest"))
    _finish(si.run_ingest(si.delivery_records_stream(spark, folder), sinks))
    return si.read_ingested(spark, sinks)


def trending_windows_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "trending_windows")
    _finish(wn.run_trending_windows(spark, folder, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").select(
        "window_start", "window_end", "rank", "artist", "track", "play_count")


def telemetry_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "telemetry_stream")
    _finish(wn.run_telemetry(spark, folder, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(
        "bucket_start TIMESTAMP, events BIGINT, events_per_second DOUBLE, mean_latency_ms DOUBLE"
    ).parquet(f"{root}/out")


def chart_poll_publish(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "chart_publish")
    _finish(pr.run_publisher(pr.published_stream(spark, folder), f"{root}/log", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/log").select(*pr.PUBLISHED_COLUMNS)


def chart_moves_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Songs that enter, leave, climb or fall from one poll to the next."""
    root = root or scratch_path(spark, "chart_moves")
    _finish(mv.run_moves(spark, folder, root))
    return mv.read_moves(spark, root)


def busiest_songs_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Songs with the most events of each UTC day, from hourly summaries of a
    fixed size that the stream saves for every hour it has closed."""
    root = root or scratch_path(spark, "busiest_songs")
    _finish(sm.run_song_summaries(spark, folder, f"{root}/summaries", f"{root}/checkpoint"))
    return sm.busiest_songs(spark.read.parquet(f"{root}/summaries"))


def refresh_views(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One refresh pass over the log as it stands; returns the refresh
    record: each view's row count and the instant it reflects, per batch."""
    root = root or scratch_path(spark, "refresh_views")
    _finish(rf.run_refresh(spark, folder, f"{root}/out", f"{root}/checkpoint", available_now=True))
    return spark.read.parquet(f"{root}/out/refreshes").select(
        "batch_id", "view", "rows", "as_of").orderBy("batch_id", F.col("view"))


# The same answers stated in SQL, for tests: the windows a stream
# holds once the watermark (latest effective time - 10 minutes) closes them.
def _closed_window_sql():
    telemetry = f"""
WITH s AS ({tm.TELEMETRY_SERIES_SQL}), m AS (SELECT max(effective_time) AS hi FROM ({se.EFFECTIVE_TIMES_SQL}))
SELECT s.* FROM s, m WHERE s.bucket_start + INTERVAL 60 SECOND <= m.hi - INTERVAL 10 MINUTE
"""
    trending = f"""
WITH t AS ({se.CLEAN_TIMED_SQL}),
m AS (SELECT max(effective_time) AS hi FROM t),
w AS (
  SELECT date_trunc('minute', effective_time) - (INTERVAL 1 MINUTE) * k AS window_start, artist, track, playcount
  FROM t, range(0, 15) AS r(k)
), s AS (
  SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, artist, track,
         CAST(sum(playcount) AS BIGINT) AS play_count
  FROM w GROUP BY window_start, artist, track
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY play_count DESC, artist, track) AS INTEGER) AS rank
  FROM s, m WHERE window_end <= m.hi - INTERVAL 10 MINUTE
)
SELECT window_start, window_end, rank, artist, track, play_count FROM r WHERE rank <= 5
"""
    return telemetry, trending


TELEMETRY_STREAM_SQL, TRENDING_WINDOWS_STREAM_SQL = _closed_window_sql()

CHART_MOVES_SQL = """
WITH e AS (
  SELECT DISTINCT snapshot_id, fetched_at, unnest(tracks.track[1:10]) AS e, generate_subscripts(tracks.track[1:10], 1) AS position
  FROM chart_snapshots
), s AS (
  SELECT snapshot_id, fetched_at, e.artist.name AS artist, e.name AS track, CAST(min(position) AS INTEGER) AS rank
  FROM e WHERE e IS NOT NULL GROUP BY ALL
), p AS (
  SELECT snapshot_id, fetched_at, row_number() OVER (ORDER BY fetched_at, snapshot_id) AS n
  FROM (SELECT DISTINCT snapshot_id, fetched_at FROM s)
), o AS (
  SELECT n, artist, track, rank FROM s JOIN p USING (snapshot_id)
), d AS (
  SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.artist, b.artist) AS artist, coalesce(a.track, b.track) AS track,
         CASE WHEN b.n IS NULL THEN 'new' WHEN a.n IS NULL THEN 'out' WHEN a.rank < b.rank THEN 'up' ELSE 'down' END AS move,
         a.rank, b.rank AS previous_rank
  FROM o AS a FULL JOIN o AS b ON a.n = b.n + 1 AND a.artist IS NOT DISTINCT FROM b.artist AND a.track IS NOT DISTINCT FROM b.track
  WHERE a.rank IS DISTINCT FROM b.rank
)
SELECT snapshot_id, fetched_at, artist, track, move, rank, previous_rank FROM d JOIN p USING (n) WHERE n > 1
"""
