"""Batch layer: listen counts per artist, track title and album title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.values import short_label, with_commas
from encore.functions.times import utc_date
from encore.operators.ranking import complete_rank, top_k

BOARDS = [("artist", "artist"), ("track", "track"), ("album", "album")]


def _board_order(key: str):
    return [F.col("listen_count").desc(), F.col(key).asc_nulls_last()]


def listen_counts(listens: DataFrame, key: str) -> DataFrame:
    """Rows per exact value of ``key``; null is one group. Partial counts
    per task absorb hot keys before the shuffle."""
    return listens.groupBy(key).agg(F.count(F.lit(1)).alias("listen_count"))


def top_listened(listens: DataFrame, key: str, k: int = 10) -> DataFrame:
    """First ``k`` values of ``key`` by listens, ties by value (nulls last)."""
    return top_k(listen_counts(listens, key), _board_order(key), k).select(
        "rank", key, "listen_count")


def top_artists(listens: DataFrame, k: int = 10) -> DataFrame:
    return top_listened(listens, "artist", k)


def top_tracks(listens: DataFrame, k: int = 10) -> DataFrame:
    """By title alone: one title by several artists is one row."""
    return top_listened(listens, "track", k)


def top_albums(listens: DataFrame, k: int = 10) -> DataFrame:
    return top_listened(listens, "album", k)


def board_counts(listens: DataFrame) -> DataFrame:
    """(board, name, listen_count) for all three boards from one scan and
    one shuffle: each row is expanded into its three (board, name) keys."""
    keyed = listens.select(F.explode(F.array(*[
        F.struct(F.lit(board).alias("board"), F.col(col).alias("name")) for board, col in BOARDS
    ])).alias("k")).select("k.board", "k.name")
    return keyed.groupBy("board", "name").agg(F.count(F.lit(1)).alias("listen_count"))


def batch_leaderboards(listens: DataFrame) -> DataFrame:
    """Complete, ranked boards: rank 1..n per board by listen_count
    descending, then name ascending with null last."""
    counts = board_counts(listens)
    ranked = complete_rank(counts, [F.col("listen_count").desc(), F.col("name").asc_nulls_last()],
                           within="board")
    return ranked.select("board", "name", "listen_count", "rank")


def leaderboard_display(listens: DataFrame, tracks: int = 10, albums: int = 7) -> DataFrame:
    """Chart rows: short labels and comma-separated counts for the track
    and album boards."""
    t = top_tracks(listens, tracks).select(
        F.lit("track").alias("board"), "rank", F.col("track").alias("name"),
        short_label(F.col("track"), 15, 13).alias("label"), "listen_count")
    a = top_albums(listens, albums).select(
        F.lit("album").alias("board"), "rank", F.col("album").alias("name"),
        short_label(F.col("album"), 18, 15).alias("label"), "listen_count")
    return t.unionByName(a).withColumn("count_text", with_commas(F.col("listen_count")))


def shared_titles(listens: DataFrame) -> DataFrame:
    """Track titles with two or more distinct non-null artists.

    ``listen_count`` covers every row with the title, including rows whose
    artist is null. The distinct count is planned as a two-level
    aggregate, so a hot title is pre-deduplicated per task.
    """
    return (listens.where(F.col("track").isNotNull())
            .groupBy("track")
            .agg(F.count_distinct("artist").alias("artists"),
                 F.count(F.lit(1)).alias("listen_count"))
            .where(F.col("artists") >= 2))


def heavy_hitters(listens: DataFrame, key: str = "artist", support: float = 0.005) -> DataFrame:
    """Values of ``key`` holding more than ``support`` of all rows, with
    their counts, for inputs too large to count every value.

    Spark's frequent-items sketch makes one pass with at most
    ``1 / support`` counters per task and returns a candidate set that
    holds every value above ``support`` (and maybe some below). Only those
    candidates, a list bounded by ``1 / support``, are broadcast; a second
    pass over the one column keeps their rows through a null-safe semi-join
    and counts them exactly, dropping the false candidates. So the counts
    are exact, every value above ``support`` is reported and none below.
    """
    candidates = (listens.freqItems([key], support)
                  .select(F.explode(F.col(f"{key}_freqItems")).alias("_candidate")))
    kept = listens.join(F.broadcast(candidates), F.col(key).eqNullSafe(F.col("_candidate")), "left_semi")
    counts = kept.groupBy(key).agg(F.count(F.lit(1)).alias("est_count"))
    total = listens.agg(F.count(F.lit(1))).scalar()
    reported = counts.where(F.col("est_count") > total * F.lit(support))
    ranked = top_k(reported, [F.col("est_count").desc(), F.col(key).asc_nulls_last()], int(1 / support) + 1)
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, "est_count")


def listens_per_day(listens: DataFrame) -> DataFrame:
    """Listens, distinct listeners and distinct artists per UTC day of
    ``played_at``; rows without a play time are left out. The distinct
    counts are two-level aggregates, so a busy day is pre-deduplicated per
    task rather than in one."""
    day = utc_date(F.col("played_at"))
    return (listens.where(F.col("played_at").isNotNull())
            .groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("listens"),
                 F.count_distinct("username").alias("listeners"),
                 F.count_distinct("artist").alias("artists")))
