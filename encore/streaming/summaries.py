"""Charts of a stream in bounded memory, from summaries that can be merged.

An exact count per song needs state for every song heard. Here the state is one
summary per hour that follows a fixed number of songs, however many there are,
and any span of hours is answered from the saved summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ranking import top_k_per_group
from encore.streaming.windows import start_stream, timed_items

SONGS_TRACKED = 3_072
SONG_SCHEMA = "artist STRING, track STRING"


def song_summaries(events: DataFrame, span: str = "1 hour", tracked: int = SONGS_TRACKED) -> DataFrame:
    """``(start, events, summary)`` per ``span`` of effective time. Tasks merge
    their own summaries first, so a busy song or hour is no single task's work."""
    song = F.to_json(F.struct("artist", "track"))
    return (events.withColumn("song", song).groupBy(F.window("effective_time", span).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.expr(f"approx_top_k_accumulate(song, {tracked})").alias("summary"))
            .select(F.col("w.start").alias("start"), "events", "summary"))


def busiest_songs(summaries: DataFrame, period: str = "1 day", k: int = 5, tracked: int = SONGS_TRACKED) -> DataFrame:
    """The ``k`` songs with the most events in each ``period``, from its summaries.

    ``events`` is off by ``most_off`` at most, which is 2.625 / ``tracked`` of
    the period's events, and exact while a period has no more than ``tracked``
    songs. Songs with at most twice that many events may be missing, so a
    period with few others can have fewer than ``k`` rows.
    """
    merged = summaries.groupBy(F.window("start", period).alias("w")).agg(
        F.sum("events").alias("total"), F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"))
    songs = merged.select(F.col("w.start").alias("period_start"), F.floor(F.col("total") * 2.625 / tracked).alias("most_off"),
                          F.expr(f"inline(approx_top_k_estimate(summary, {tracked}))").alias("song", "events"))
    named = songs.withColumn("song", F.from_json("song", SONG_SCHEMA)).select("period_start", "song.*", "events", "most_off")
    best = top_k_per_group(named, ["period_start"], [F.desc("events"), F.asc("artist"), F.asc("track")], k)
    return best.select("period_start", F.col("rank").cast("int").alias("rank"), "artist", "track", "events", "most_off")


def run_song_summaries(spark: SparkSession, folder: str, out: str, checkpoint: str, span: str = "1 hour",
                       watermark: str = "10 minutes", available_now: bool = True, interval: str = "1 minute"):
    """Start the stream that saves the summary of each ``span`` once the
    watermark has passed its end. The file sink commits each batch once."""
    summaries = song_summaries(timed_items(spark, folder, watermark), span)
    return start_stream(summaries, checkpoint, available_now, interval, outputMode="append", format="parquet", option=("path", out))
