"""Jobs over the listen history: the batch leaderboards and their reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import leaderboards as lb
from encore.session import ensure_checkpoint_dir, scratch_path
from encore.sinks.results import write_boards
from encore.sources.listens import to_listens
from encore.sources.tables import read_table


def read_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listen rows with lower-case names; the column check runs on
    the schema before any job."""
    return to_listens(read_table(spark, folder, "listens")).select(
        "listen_id", "username", "artist", "track", "album", "played_at")


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    return lb.top_artists(read_listens(spark, folder))


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return lb.top_tracks(read_listens(spark, folder))


def top_albums(spark: SparkSession, folder: str) -> DataFrame:
    return lb.top_albums(read_listens(spark, folder))


def leaderboard_display(spark: SparkSession, folder: str) -> DataFrame:
    return lb.leaderboard_display(read_listens(spark, folder))


def shared_titles(spark: SparkSession, folder: str) -> DataFrame:
    return lb.shared_titles(read_listens(spark, folder))


def approx_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    return lb.heavy_hitters(read_listens(spark, folder), "artist")


def batch_leaderboards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count, rank and save the three complete boards as header CSV
    folders under ``out`` (default: a fresh folder in the shared space).
    Returns the ranked boards as saved."""
    ensure_checkpoint_dir(spark)
    boards = lb.batch_leaderboards(read_listens(spark, folder))
    write_boards(boards, out or scratch_path(spark, "leaderboards"))
    return boards


# The same answers stated in SQL over the tables, for tests.
def _top_sql(col: str, key: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY listen_count DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank,
       {key}, listen_count
FROM (SELECT "{col}" AS {key}, count(*) AS listen_count FROM listens GROUP BY 1)
ORDER BY rank LIMIT 10
"""


TOP_ARTISTS_SQL = _top_sql("Artist", "artist")
TOP_TRACKS_SQL = _top_sql("Track", "track")
TOP_ALBUMS_SQL = _top_sql("Album", "album")

READ_LISTENS_SQL = """
SELECT listen_id, Username AS username, Artist AS artist, Track AS track, Album AS album, played_at
FROM listens
"""

BATCH_LEADERBOARDS_SQL = """
WITH k AS (
  SELECT 'artist' AS board, Artist AS name FROM listens
  UNION ALL SELECT 'track', Track FROM listens
  UNION ALL SELECT 'album', Album FROM listens
), c AS (SELECT board, name, count(*) AS listen_count FROM k GROUP BY board, name)
SELECT board, name, listen_count,
       CAST(row_number() OVER (PARTITION BY board ORDER BY listen_count DESC, name ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

SHARED_TITLES_SQL = """
SELECT Track AS track, count(DISTINCT Artist) AS artists, count(*) AS listen_count
FROM listens WHERE Track IS NOT NULL GROUP BY Track HAVING count(DISTINCT Artist) >= 2
"""

LEADERBOARD_DISPLAY_SQL = """
WITH t AS (
  SELECT 'track' AS board, rank, track AS name, listen_count,
         CASE WHEN length(split_part(track, ' (', 1)) > 15 THEN substr(split_part(track, ' (', 1), 1, 13) || '...'
              ELSE split_part(track, ' (', 1) END AS label
  FROM (""" + TOP_TRACKS_SQL + """)
), a AS (
  SELECT 'album' AS board, rank, album AS name, listen_count,
         CASE WHEN length(split_part(album, ' (', 1)) > 18 THEN substr(split_part(album, ' (', 1), 1, 15) || '...'
              ELSE split_part(album, ' (', 1) END AS label
  FROM (""" + TOP_ALBUMS_SQL + """) WHERE rank <= 7
)
SELECT board, CAST(rank AS INTEGER) AS rank, name, label, listen_count, format('{:,}', listen_count) AS count_text
FROM (SELECT * FROM t UNION ALL SELECT * FROM a)
"""


def listens_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily listening volume: listens, listeners and artists per UTC day."""
    return lb.listens_per_day(read_listens(spark, folder))


LISTENS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', played_at) AS DATE) AS day, count(*) AS listens,
       count(DISTINCT Username) AS listeners, count(DISTINCT Artist) AS artists
FROM listens WHERE played_at IS NOT NULL GROUP BY 1
"""

APPROX_TOP_ARTISTS_SQL = """
WITH c AS (SELECT Artist AS artist, count(*) AS est_count FROM listens GROUP BY 1),
n AS (SELECT count(*) AS total FROM listens)
SELECT CAST(row_number() OVER (ORDER BY est_count DESC, artist ASC NULLS LAST) AS INTEGER) AS rank,
       artist, est_count
FROM c, n WHERE est_count > 0.005 * total
"""
