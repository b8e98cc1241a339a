"""Jobs over the listen history about which artists go together."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from encore.operators import similarity as sm
from encore.sources.listens import listens_table


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """For each artist, the ten whose listeners overlap most with its own."""
    return sm.similar_artists(listens_table(spark, folder))


def artist_recommendations(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    """Ten artists for each listener that they hadn't played before ``cutoff``
    (default: 30 days before the latest play), learned from earlier plays."""
    return sm.artist_recommendations(listens_table(spark, folder), cutoff)


def recommendation_hits(spark: SparkSession, folder: str, cutoff: datetime | None = None) -> DataFrame:
    """How many listeners later played a recommended artist, beside a list of
    the most played artists."""
    return sm.recommendation_hits(listens_table(spark, folder), cutoff)


# The same answer stated in SQL over the tables, for tests.
SIMILAR_ARTISTS_SQL = """
WITH p AS (
  SELECT DISTINCT Username AS username, Artist AS artist FROM listens WHERE Username IS NOT NULL AND Artist IS NOT NULL
), n AS (
  SELECT artist, count(*) AS listeners FROM p GROUP BY artist
), s AS (
  SELECT a.artist, b.artist AS similar_artist, count(*) AS shared_listeners
  FROM p AS a JOIN p AS b ON a.username = b.username AND a.artist <> b.artist GROUP BY 1, 2
), j AS (
  SELECT s.*, shared_listeners / (n.listeners + m.listeners - shared_listeners) AS similarity
  FROM s JOIN n ON n.artist = s.artist JOIN n AS m ON m.artist = s.similar_artist
)
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, shared_listeners DESC, similar_artist) AS INTEGER) AS rank,
       similar_artist, shared_listeners, similarity
FROM j QUALIFY rank <= 10
"""
