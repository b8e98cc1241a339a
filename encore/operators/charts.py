"""Chart snapshots: ranked entries, chart events and published records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.times import DUBLIN, bucket_start, epoch_seconds, local_iso, utc_date
from encore.functions.values import digits_to_long
from encore.operators.ranking import top_k_per_group

WIRE_KEYS = ["timestamp", "track", "artist", "listeners", "playcount", "sent_time"]


def chart_entries(snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """One row per (snapshot_id, rank) for array positions 1..limit.

    ``rank`` is the array position, not a sort. A null or empty list gives
    no rows. Copies of a response share its ``snapshot_id`` and are equal,
    so entries are deduplicated on (snapshot_id, rank) after the cut: the
    shuffle moves at most ``limit`` narrow rows per response instead of
    whole responses.
    """
    entries = snapshots.select(
        "snapshot_id", "fetched_at",
        F.posexplode(F.slice(F.col("tracks.track"), 1, limit)).alias("pos", "e"))
    flat = entries.select(
        "snapshot_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.name").alias("track"), F.col("e.artist.name").alias("artist"),
        digits_to_long(F.col("e.listeners")).alias("listeners"),
        digits_to_long(F.col("e.playcount")).alias("playcount"),
        F.col("e.url").alias("url"))
    return flat.dropDuplicates(["snapshot_id", "rank"])


def chart_events(snapshots: DataFrame, limit: int = 10, zone: str = DUBLIN) -> DataFrame:
    """Chart entries as producer events stamped with the poll time, as
    ``zone`` ISO text with its offset; the URL is dropped."""
    e = chart_entries(snapshots, limit)
    return e.select("snapshot_id", "rank", F.col("fetched_at").alias("event_time"),
                    local_iso(F.col("fetched_at"), zone).alias("timestamp"),
                    "track", "artist", "listeners", "playcount")


def song_chart_history(snapshots: DataFrame) -> DataFrame:
    """Each song's record over all polls and chart positions. Playcounts are
    running totals, so the plays gained are the largest less the smallest."""
    entries = snapshots.select("snapshot_id", "fetched_at", F.posexplode("tracks.track").alias("pos", "e"))
    plays = digits_to_long(F.col("e.playcount"))
    return (entries.where(F.col("e").isNotNull())
            .groupBy(F.col("e.artist.name").alias("artist"), F.col("e.name").alias("track"))
            .agg(F.count_distinct("snapshot_id").alias("polls"), (F.min("pos") + 1).cast("int").alias("best_rank"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 (F.max(plays) - F.min(plays)).alias("plays_gained")))


def daily_song_gains(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs that gained the most plays on each UTC day, over all
    chart positions.

    Playcounts are running totals, so a day's gain is the largest total so far
    less the largest before that day, or less the song's first total if it had
    none. Polls are reduced to a row per song and day before days are compared,
    and a poll that repeats or lags behind changes nothing.
    """
    entries = snapshots.select("fetched_at", F.explode("tracks.track").alias("e")).where(F.col("e").isNotNull())
    totals = entries.select("fetched_at", utc_date(F.col("fetched_at")).alias("day"), F.col("e.artist.name").alias("artist"),
                            F.col("e.name").alias("track"), digits_to_long(F.col("e.playcount")).alias("total"))
    days = (totals.where(F.col("total").isNotNull()).groupBy("day", "artist", "track")
            .agg(F.max("total").alias("most"), F.min(F.struct("fetched_at", "total")).alias("first")))
    earlier = Window.partitionBy("artist", "track").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.max("most").over(earlier), F.col("first.total"))
    gains = days.select("day", "artist", "track", (F.col("most") - start).alias("plays_gained")).where("plays_gained > 0")
    order = [F.desc("plays_gained"), F.asc_nulls_last("artist"), F.asc_nulls_last("track")]
    return top_k_per_group(gains, ["day"], order, k).select("day", F.col("rank").cast("int").alias("rank"), "artist", "track", "plays_gained")


def encode_event(*cols: Column) -> Column:
    """JSON object text of the given columns, keeping null fields."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def publish_records(events: DataFrame, sent_at: Column) -> DataFrame:
    """Published records keyed by artist: ``sent_time`` is the publish
    instant in epoch seconds (never before the poll) and ``data`` the JSON
    of the wire event."""
    stamped = events.withColumn(
        "sent_time", epoch_seconds(F.greatest(sent_at, F.col("event_time"))))
    return stamped.select(
        "snapshot_id", "rank", F.col("artist").alias("key"), "timestamp", "track", "artist",
        "listeners", "playcount", "sent_time",
        encode_event(*[F.col(k) for k in WIRE_KEYS]).alias("data"))


def poll_songs(snapshots: DataFrame, limit: int = 10) -> DataFrame:
    """``(snapshot_id, fetched_at, songs)`` per poll that lists a song:
    (artist, track, rank) of each among the first ``limit`` positions. A song
    listed twice has its better rank; a null entry only takes up a place."""
    entries = snapshots.select("snapshot_id", "fetched_at", F.posexplode(F.slice("tracks.track", 1, limit)).alias("pos", "e"))
    return (entries.where(F.col("e").isNotNull())
            .groupBy("snapshot_id", "fetched_at", F.col("e.artist.name").alias("artist"), F.col("e.name").alias("track"))
            .agg((F.min("pos") + 1).cast("int").alias("rank"))
            .groupBy("snapshot_id", "fetched_at").agg(F.collect_list(F.struct("artist", "track", "rank")).alias("songs")))


def with_previous(polls: DataFrame) -> DataFrame:
    """``polls`` with ``previous``, the whole row before each by ``fetched_at``,
    then ``snapshot_id``. Polls are ordered within their UTC days; only the
    last one of each day is then matched with the next day."""
    row, order = F.struct(*polls.columns), ["fetched_at", "snapshot_id"]
    dated = polls.select("*", row.alias("_row"), utc_date(F.col("fetched_at")).alias("_day"))
    last = dated.groupBy("_day").agg(F.max_by("_row", F.struct(*order)).alias("_last"))
    before = last.select("_day", F.lag("_last").over(Window.orderBy("_day")).alias("_before"))  # a row per day
    return (dated.withColumn("_previous", F.lag("_row").over(Window.partitionBy("_day").orderBy(*order)))
            .join(before, "_day").select(*polls.columns, F.coalesce("_previous", "_before").alias("previous")))


def song_moves(songs: Column, before: Column) -> Column:
    """The songs whose rank differs between two lists, as an array of
    (artist, track, move, rank, previous_rank)."""
    same = lambda a, b: a["artist"].eqNullSafe(b["artist"]) & a["track"].eqNullSafe(b["track"])
    rank_in = lambda songs_, s: F.filter(songs_, lambda o: same(o, s))
    none = F.lit(None).cast("int")

    def moved(s: Column) -> Column:
        old = F.get(rank_in(before, s), F.lit(0))["rank"]
        move = F.when(old.isNull(), "new").when(s["rank"] < old, "up").when(s["rank"] > old, "down")
        return F.struct(s["artist"].alias("artist"), s["track"].alias("track"), move.alias("move"),
                        s["rank"].alias("rank"), old.alias("previous_rank"))

    def left(s: Column) -> Column:
        return F.struct(s["artist"].alias("artist"), s["track"].alias("track"), F.lit("out").alias("move"),
                        none.alias("rank"), s["rank"].alias("previous_rank"))

    gone = F.filter(before, lambda s: F.size(rank_in(songs, s)) == 0)
    return F.concat(F.filter(F.transform(songs, moved), lambda m: m["move"].isNotNull()), F.transform(gone, left))


def chart_rank_at_play(listens: DataFrame, snapshots: DataFrame, span_seconds: int = 600) -> DataFrame:
    """Each play with the latest poll that had been made by then, and the rank
    of its song in it.

    Time is cut into spans. A span knows its own polls, in order, and the last
    one before it, so each play is matched with one row by equality and never
    with a range of polls. The order of spans is found over one row per span.
    """
    plays = (listens.dropDuplicates(["listen_id"]).select("listen_id", "artist", "track", "played_at")
             .withColumn("span", bucket_start(F.col("played_at"), span_seconds)))
    poll = F.struct("fetched_at", "snapshot_id", "songs")
    polls = (poll_songs(snapshots).groupBy(bucket_start(F.col("fetched_at"), span_seconds).alias("span"))
             .agg(F.sort_array(F.collect_list(poll)).alias("own")))
    spans = plays.select("span").where(F.col("span").isNotNull()).unionByName(polls.select("span")).distinct()
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    known = (spans.join(polls, "span", "left")
             .select("span", "own", F.last(F.get("own", F.size("own") - 1), ignorenulls=True).over(earlier).alias("before")))
    made = F.filter(F.coalesce("own", F.array()), lambda p: p["fetched_at"] <= F.col("played_at"))
    latest = F.coalesce(F.get(made, F.size(made) - 1), F.col("before"))
    song = F.filter("poll.songs", lambda s: (s["artist"] == F.col("artist")) & (s["track"] == F.col("track")))
    timed = plays.where(F.col("span").isNotNull()).join(known, "span").select("listen_id", "artist", "track", "played_at", latest.alias("poll"))
    untimed = plays.where(F.col("span").isNull()).select(
        "listen_id", "artist", "track", "played_at", F.lit(None).cast("bigint").alias("snapshot_id"), F.lit(None).cast("int").alias("chart_rank"))
    return timed.select("listen_id", "artist", "track", "played_at", "poll.snapshot_id", F.get(song, F.lit(0))["rank"].alias("chart_rank")).unionByName(untimed)
