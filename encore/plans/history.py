"""Jobs over the listen history and the polled chart that look back in time:
sessions, weekly charts, a cleaned history and the record of each song."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import charts as ch
from encore.operators import history as hs
from encore.operators import presence as pr
from encore.operators import spelling as sp
from encore.session import scratch_path
from encore.sources.listens import listens_table
from encore.sources.tables import read_table


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each listener, parted by pauses of over 30 minutes."""
    return hs.listening_sessions(listens_table(spark, folder))


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 songs of each week with last week's rank, peak and weeks listed."""
    return hs.weekly_song_chart(listens_table(spark, folder))


def clean_listens(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The history with each play once and one spelling per artist, written
    to ``out`` (default: a fresh folder in the shared space) for later jobs."""
    out = out or scratch_path(spark, "clean_listens")
    hs.clean_listens(listens_table(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def song_chart_history(spark: SparkSession, folder: str) -> DataFrame:
    """How often, how high and how long each song was on the polled chart."""
    return ch.song_chart_history(read_table(spark, folder, "chart_snapshots"))


def daily_song_gains(spark: SparkSession, folder: str) -> DataFrame:
    """The ten songs that gained the most plays each day, by the polled totals."""
    return ch.daily_song_gains(read_table(spark, folder, "chart_snapshots"))


def listener_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's year in review, from the cleaned history, which is
    written once and then read for days and for songs."""
    return hs.listener_recap(clean_listens(spark, folder))


def chart_rank_at_play(spark: SparkSession, folder: str) -> DataFrame:
    """Each play with the rank of its song on the chart as last polled."""
    return ch.chart_rank_at_play(listens_table(spark, folder), read_table(spark, folder, "chart_snapshots"))


def peak_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Most listeners present at one instant of each hour, and when."""
    return pr.peak_listeners(hs.listening_sessions(listens_table(spark, folder)))


def active_listeners(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct listeners per day, week and month, from the daily summaries
    that it saves in ``out`` (default: a fresh folder in the shared space)."""
    out = out or scratch_path(spark, "active_listeners")
    pr.daily_sketches(listens_table(spark, folder)).write.parquet(out)
    return pr.active_listeners(spark.read.parquet(out))


def misspelled_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artist names one typing error apart, with the likelier spelling."""
    return sp.misspelled_artists(hs.clean_listens(listens_table(spark, folder)))


# The same answers stated in SQL over the tables, for tests.
LISTENING_SESSIONS_SQL = """
WITH p AS (
  SELECT DISTINCT listen_id, Username AS username, Artist AS artist, played_at FROM listens
  WHERE Username IS NOT NULL AND played_at IS NOT NULL
), m AS (
  SELECT *, epoch_us(played_at) - lag(epoch_us(played_at)) OVER (PARTITION BY username ORDER BY played_at, listen_id) AS pause
  FROM p
), s AS (
  SELECT *, sum(CASE WHEN pause <= 1800000000 THEN 0 ELSE 1 END)
            OVER (PARTITION BY username ORDER BY played_at, listen_id) AS session
  FROM m
)
SELECT username, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS plays,
       count(DISTINCT artist) AS artists
FROM s GROUP BY username, session
"""

WEEKLY_SONG_CHART_SQL = """
WITH c AS (
  SELECT date_trunc('week', timezone('UTC', played_at)) AS week, Artist AS artist, Track AS track,
         count(DISTINCT listen_id) AS plays
  FROM listens WHERE Artist IS NOT NULL AND Track IS NOT NULL AND played_at IS NOT NULL GROUP BY 1, 2, 3
), t AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, artist, track) AS INTEGER) AS rank
  FROM c QUALIFY rank <= 10
)
SELECT timezone('UTC', t.week) AS week_start, t.rank, t.artist, t.track, t.plays, b.rank AS last_rank,
       min(t.rank) OVER w AS peak_rank, count(*) OVER w AS weeks_on_chart
FROM t LEFT JOIN t AS b ON b.artist = t.artist AND b.track = t.track AND b.week = t.week - INTERVAL 7 DAY
WINDOW w AS (PARTITION BY t.artist, t.track ORDER BY t.week)
"""

CLEAN_LISTENS_SQL = """
WITH p AS (
  SELECT DISTINCT listen_id, Username AS username, nullif(trim(Artist, ' '), '') AS spelling, Track AS track,
         Album AS album, played_at
  FROM listens
), b AS (
  SELECT lower(spelling) AS name, spelling AS artist FROM p WHERE spelling IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) = 1
)
SELECT listen_id, username, artist, track, album, played_at FROM p LEFT JOIN b ON lower(spelling) = name
"""

SONG_CHART_HISTORY_SQL = """
WITH e AS (
  SELECT snapshot_id, fetched_at, unnest(tracks.track) AS e, generate_subscripts(tracks.track, 1) AS position
  FROM chart_snapshots
), s AS (
  SELECT *, CASE WHEN regexp_full_match(e.playcount, '[0-9]+') THEN try_cast(e.playcount AS BIGINT) END AS playcount
  FROM e WHERE e IS NOT NULL
)
SELECT e.artist.name AS artist, e.name AS track, count(DISTINCT snapshot_id) AS polls,
       CAST(min(position) AS INTEGER) AS best_rank, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       max(playcount) - min(playcount) AS plays_gained
FROM s GROUP BY 1, 2
"""

DAILY_SONG_GAINS_SQL = """
WITH e AS (SELECT fetched_at, unnest(tracks.track) AS e FROM chart_snapshots),
p AS (
  SELECT fetched_at, CAST(timezone('UTC', fetched_at) AS DATE) AS day, e.artist.name AS artist, e.name AS track,
         CASE WHEN regexp_full_match(e.playcount, '[0-9]+') THEN try_cast(e.playcount AS BIGINT) END AS total
  FROM e WHERE e IS NOT NULL
), d AS (SELECT DISTINCT day, artist, track FROM p),
g AS (
  SELECT d.day, d.artist, d.track,
         max(total) - coalesce(max(total) FILTER (p.day < d.day), arg_min(total, (fetched_at, total))) AS plays_gained
  FROM d JOIN p ON p.artist IS NOT DISTINCT FROM d.artist AND p.track IS NOT DISTINCT FROM d.track AND p.day <= d.day
  WHERE total IS NOT NULL GROUP BY d.day, d.artist, d.track
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY plays_gained DESC, artist NULLS LAST, track NULLS LAST) AS INTEGER) AS rank,
       artist, track, plays_gained
FROM g WHERE plays_gained > 0 QUALIFY rank <= 10
"""

LISTENER_RECAP_SQL = f"""
WITH p AS (
  SELECT *, CAST(timezone('UTC', played_at) AS DATE) AS day, CAST(year(timezone('UTC', played_at)) AS INTEGER) AS year
  FROM ({CLEAN_LISTENS_SQL}) WHERE username IS NOT NULL AND played_at IS NOT NULL
), a AS (
  SELECT username, year, artist, count(*) AS plays FROM p WHERE artist IS NOT NULL GROUP BY ALL
), s AS (
  SELECT username, year, artist, track, count(*) AS plays FROM p WHERE artist IS NOT NULL AND track IS NOT NULL GROUP BY ALL
), m AS (
  SELECT username, year, month(day) AS month, count(*) AS plays FROM p GROUP BY ALL
), r AS (
  SELECT username, year, count(*) AS days
  FROM (SELECT DISTINCT username, year, day, dense_rank() OVER (PARTITION BY username, year ORDER BY day) AS n FROM p)
  GROUP BY username, year, day - CAST(n AS INTEGER)
), ta AS (
  SELECT username, year, count(*) AS artists, list({{'artist': artist, 'plays': plays}} ORDER BY plays DESC, artist)[1:5] AS top FROM a GROUP BY ALL
), ts AS (
  SELECT username, year, list({{'artist': artist, 'track': track, 'plays': plays}} ORDER BY plays DESC, artist, track)[1:5] AS top FROM s GROUP BY ALL
), tm AS (
  SELECT username, year, CAST(sum(plays) AS BIGINT) AS plays, CAST(arg_min(month, (-plays, month)) AS INTEGER) AS busiest FROM m GROUP BY ALL
), tr AS (SELECT username, year, CAST(max(days) AS INTEGER) AS streak FROM r GROUP BY ALL)
SELECT username, year, tm.plays, coalesce(ta.artists, 0) AS artists, coalesce(ta.top, []) AS top_artists,
       coalesce(ts.top, []) AS top_songs, busiest AS busiest_month, streak AS longest_streak
FROM tm JOIN tr USING (username, year) LEFT JOIN ta USING (username, year) LEFT JOIN ts USING (username, year)
"""

CHART_RANK_AT_PLAY_SQL = """
WITH e AS (
  SELECT DISTINCT snapshot_id, fetched_at, unnest(tracks.track[1:10]) AS e, generate_subscripts(tracks.track[1:10], 1) AS position
  FROM chart_snapshots
), s AS (
  SELECT snapshot_id, fetched_at, e.artist.name AS artist, e.name AS track, CAST(min(position) AS INTEGER) AS chart_rank
  FROM e WHERE e IS NOT NULL GROUP BY ALL
), p AS (
  SELECT fetched_at, max(snapshot_id) AS snapshot_id FROM s GROUP BY fetched_at
), l AS (
  SELECT DISTINCT listen_id, Artist AS artist, Track AS track, played_at FROM listens
)
SELECT l.listen_id, l.artist, l.track, l.played_at, p.snapshot_id, s.chart_rank
FROM l ASOF LEFT JOIN p ON l.played_at >= p.fetched_at
LEFT JOIN s ON s.snapshot_id = p.snapshot_id AND s.artist = l.artist AND s.track = l.track
"""

PEAK_LISTENERS_SQL = f"""
WITH s AS (
  SELECT session_start AS a, session_end AS b FROM ({LISTENING_SESSIONS_SQL})
), h AS (
  SELECT a, b, unnest(generate_series(date_trunc('hour', timezone('UTC', a)), date_trunc('hour', timezone('UTC', b)), INTERVAL 1 HOUR)) AS h FROM s
), t AS (
  SELECT DISTINCT h, greatest(a, timezone('UTC', h)) AS t FROM h
), n AS (
  SELECT t.h, t.t, count(*) AS listeners FROM t JOIN h ON h.h = t.h AND h.a <= t.t AND h.b >= t.t GROUP BY ALL
)
SELECT timezone('UTC', h) AS hour_start, max(listeners) AS listeners, arg_min(t, (-listeners, t)) AS peak_at FROM n GROUP BY h
"""

MISSPELLED_ARTISTS_SQL = f"""
WITH n AS (
  SELECT artist, lower(artist) AS name, count(*) AS plays FROM ({CLEAN_LISTENS_SQL}) WHERE artist IS NOT NULL GROUP BY artist
), d AS (
  SELECT *, unnest(generate_series(1, length(name))) AS i FROM n
), k AS (
  SELECT name, i, substring(name, 1, i - 1) || substring(name, i + 1) AS rest FROM d
), m AS (
  SELECT a.name AS x, b.name AS y FROM k AS a JOIN k AS b ON a.i = b.i AND a.rest = b.rest AND a.name < b.name
  UNION SELECT n.name, k.name FROM n JOIN k ON n.name = k.rest
)
SELECT e.artist, l.artist AS likely_artist, e.plays, l.plays AS likely_plays
FROM (SELECT x, y FROM m UNION SELECT y, x FROM m) JOIN n AS e ON e.name = x JOIN n AS l ON l.name = y
WHERE (-e.plays, e.name) > (-l.plays, l.name)
"""
