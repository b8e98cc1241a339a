"""Reports over the listen history that count each play once: sessions,
weekly charts and a cleaned history. Rows with the same ``listen_id`` are
copies of one play."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.times import MICROS_PER_SECOND, utc_date
from encore.operators.ranking import top_k_per_group

WEEK_SECONDS = 7 * 86_400
FIRST_MONDAY_SECONDS = 4 * 86_400  # 5 January 1970, the first Monday of the epoch


def listening_sessions(listens: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions of each listener: a play more than ``gap`` after the one
    before it starts a new one.

    Plays are first grouped within each listener's UTC days, so a listener
    with a large share of all plays is spread over as many tasks as days.
    Only the resulting pieces are then ordered per listener, to join those
    that continue past midnight.
    """
    plays = (listens.where(F.col("username").isNotNull() & F.col("played_at").isNotNull())
             .select("username", "artist", "played_at", "listen_id", utc_date(F.col("played_at")).alias("day"))
             .repartition("username", "day").dropDuplicates(["username", "day", "listen_id"]))
    in_day = Window.partitionBy("username", "day").orderBy("played_at")
    pieces = (plays.withColumn("piece", _run_start(F.col("played_at"), F.lag("played_at").over(in_day), gap))
              .withColumn("piece", F.last("piece", ignorenulls=True).over(in_day))
              .groupBy("username", "day", "piece", "artist")
              .agg(F.max("played_at").alias("last"), F.count(F.lit(1)).alias("plays")))
    in_order = Window.partitionBy("username").orderBy("piece")
    starts = (pieces.groupBy("username", "day", "piece").agg(F.max("last").alias("last"))
              .withColumn("session_start", _run_start(F.col("piece"), F.lag("last").over(in_order), gap))
              .select("username", "piece", F.last("session_start", ignorenulls=True).over(in_order).alias("session_start")))
    return (pieces.join(starts, ["username", "piece"])
            .groupBy("username", "session_start", "artist").agg(F.max("last").alias("last"), F.sum("plays").alias("plays"))
            .groupBy("username", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("plays").alias("plays"), F.count("artist").alias("artists")))


def _run_start(time: Column, before: Column, gap: timedelta) -> Column:
    """``time`` where a new run starts, null where it continues."""
    apart = F.unix_micros(time) - F.unix_micros(before)
    return F.when(before.isNull() | (apart > gap // timedelta(microseconds=1)), time)


def week_start(time: Column) -> Column:
    """Monday 00:00 UTC of the week that holds ``time``."""
    seconds = F.floor(F.unix_micros(time) / MICROS_PER_SECOND)
    return F.timestamp_seconds(seconds - F.pmod(seconds - FIRST_MONDAY_SECONDS, F.lit(WEEK_SECONDS)))


def weekly_song_chart(listens: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs with the most plays in each week, with their rank in
    the week before, best rank so far and number of charts so far.

    Everything after the top ``k`` works on ``k`` rows a week.
    """
    songs = listens.where(F.col("artist").isNotNull() & F.col("track").isNotNull() & F.col("played_at").isNotNull())
    plays = (songs.groupBy(week_start(F.col("played_at")).alias("week_start"), "artist", "track")
             .agg(F.count_distinct("listen_id").alias("plays")))
    chart = top_k_per_group(plays, ["week_start"], [F.desc("plays"), F.asc("artist"), F.asc("track")], k)
    so_far = Window.partitionBy("artist", "track").orderBy("week_start")
    week_before = F.unix_seconds("week_start") - F.unix_seconds(F.lag("week_start").over(so_far)) == WEEK_SECONDS
    return chart.select(
        "week_start", F.col("rank").cast("int").alias("rank"), "artist", "track", "plays",
        F.when(week_before, F.lag("rank").over(so_far)).cast("int").alias("last_rank"),
        F.min("rank").over(so_far).cast("int").alias("peak_rank"),
        F.row_number().over(so_far).cast("bigint").alias("weeks_on_chart"))


def clean_listens(listens: DataFrame) -> DataFrame:
    """Each play once, with the most frequent spelling of its artist.

    Spellings name the same artist if they differ only in case and in spaces
    at the ends. An artist without any other character becomes null. Plays
    are counted by spelling, within tasks first, and only spellings that
    change are matched with the plays.
    """
    spelling = F.nullif(F.trim("artist"), F.lit(""))
    plays = listens.dropDuplicates(["listen_id"]).select(
        "listen_id", "username", spelling.alias("artist"), "track", "album", "played_at")
    counts = plays.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    order = Window.partitionBy(F.lower("artist")).orderBy(F.desc("plays"), F.asc("artist"))
    better = (counts.select(F.col("artist").alias("_from"), F.first("artist").over(order).alias("_to"))
              .where(F.col("_from") != F.col("_to")))
    return plays.join(better, F.col("artist") == F.col("_from"), "left").select(
        "listen_id", "username", F.coalesce("_to", "artist").alias("artist"), "track", "album", "played_at")


def listener_recap(plays: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's year (UTC): plays, distinct artists, the ``k`` artists and
    songs played most, the busiest month and the longest run of days with music.

    ``plays`` is a history that holds each play once, as ``clean_listens`` gives
    it. Plays are counted by day and by song within tasks first. What is then
    ordered per listener is a row per day, at most 366 a year, and the best
    ``k`` rows of each task.
    """
    listener = ["username", "year"]
    known = (plays.where(F.col("username").isNotNull() & F.col("played_at").isNotNull())
             .withColumn("day", utc_date(F.col("played_at"))).withColumn("year", F.year("day")))

    days = known.groupBy(*listener, "day").agg(F.count(F.lit(1)).alias("plays"))
    # Days in a row, less their position, all give the same date.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*listener).orderBy("day")))
    days = days.withColumn("run", run).withColumn("month", F.month("day"))
    in_run = F.count(F.lit(1)).over(Window.partitionBy(*listener, "run"))
    in_month = F.sum("plays").over(Window.partitionBy(*listener, "month"))
    summary = (days.withColumn("streak", in_run).withColumn("in_month", in_month).groupBy(*listener)
               .agg(F.sum("plays").alias("plays"), F.max(F.struct("in_month", (-F.col("month")).alias("sooner"))).alias("busiest"),
                    F.max("streak").cast("int").alias("longest_streak")))

    songs = known.where(F.col("artist").isNotNull()).groupBy(*listener, "artist", "track").agg(F.count(F.lit(1)).alias("plays"))
    artists = songs.groupBy(*listener, "artist").agg(F.sum("plays").alias("plays"))

    def favourites(counts: DataFrame, names: list[str], name: str) -> DataFrame:
        best = top_k_per_group(counts, listener, [F.desc("plays"), *map(F.asc, names)], k)
        ranked = F.sort_array(F.collect_list(F.struct("rank", F.struct(*names, "plays").alias("entry"))))
        return best.groupBy(*listener).agg(F.transform(ranked, lambda r: r["entry"]).alias(name))

    found = (summary.join(artists.groupBy(*listener).agg(F.count(F.lit(1)).alias("artists")), listener, "left")
             .join(favourites(artists, ["artist"], "top_artists"), listener, "left")
             .join(favourites(songs.where(F.col("track").isNotNull()), ["artist", "track"], "top_songs"), listener, "left"))
    return found.select(
        *listener, "plays", F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
        F.coalesce("top_artists", F.array().cast("array<struct<artist:string,plays:bigint>>")).alias("top_artists"),
        F.coalesce("top_songs", F.array().cast("array<struct<artist:string,track:string,plays:bigint>>")).alias("top_songs"),
        (-F.col("busiest.sooner")).alias("busiest_month"), "longest_streak")
