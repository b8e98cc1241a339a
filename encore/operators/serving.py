"""Serving: the dashboard snapshot, the artist board with fallback, the
batch/speed merge per artist and the live event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.times import DUBLIN, local_iso, local_time, parse_iso
from encore.functions.records import decimal_playcount
from encore.functions.values import decimal_text_to_long, event_class, or_default
from encore.operators import leaderboards as lb
from encore.operators import telemetry as tm
from encore.operators import trending as tr
from encore.operators.ranking import top_k_per_group


def dashboard_snapshot(listens: DataFrame, items: DataFrame, as_of=None, k: int = 10,
                       trending_k: int = 5, zone: str = DUBLIN) -> DataFrame:
    """One row: the three batch top-``k`` boards, trending, mean latency and
    the update time. The boards come from one scan of the listens, with a
    per-board group limit that runs before the shuffle; each other section
    is a bounded query (top-k or a global aggregate), read as a scalar
    subquery into the single row."""
    counts = lb.board_counts(listens)
    top = top_k_per_group(counts, ["board"], [F.col("listen_count").desc(), F.col("name").asc_nulls_last()], k)
    entry = F.struct(F.col("rank").cast("int").alias("rank"), "name", "listen_count")
    boards = top.agg(F.struct(*[
        F.sort_array(F.collect_list(F.when(F.col("board") == board, entry))).alias(f"top_{board}s")
        for board, _ in lb.BOARDS])).scalar()
    trending = tr.trending_now(items, as_of, k=trending_k, zone=zone).agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), "artist",
                                             "track", "play_count")))).scalar()
    latency = tm.latency_summary(items).select(F.struct("average_latency_ms", "samples")).scalar()
    bound = tr.resolve_as_of(tr.with_effective_time(items), as_of)
    row = tm.one_row(items.sparkSession, {"_boards": boards, "trending": trending, "_latency": latency,
                                          "_as_of": bound})
    return row.select(F.col("_boards.top_artists").alias("top_artists"),
                      F.col("_boards.top_tracks").alias("top_tracks"),
                      F.col("_boards.top_albums").alias("top_albums"), "trending",
                      F.col("_latency.average_latency_ms").alias("average_latency_ms"),
                      F.col("_latency.samples").alias("samples"),
                      local_iso(F.col("_as_of"), zone).alias("updated_at"))


def top_artists_with_fallback(items: DataFrame, listens: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` artists by summed stored playcount (null as 0), or by
    listens when there are no stored events. The emptiness check reads at
    most one row, and only the chosen source is computed."""
    if not items.isEmpty():
        top = tr.top_artist_playcounts(items, k)
        return top.select("rank", "artist",
                          F.coalesce(F.col("total_playcount"), F.lit(0)).cast("bigint").alias("count"),
                          F.lit("events").alias("source"))
    top = lb.top_artists(listens, k)
    return top.select(F.col("rank").cast("int").alias("rank"), "artist",
                      F.col("listen_count").alias("count"), F.lit("listens").alias("source"))


def serving_artist_merge(listens: DataFrame, items: DataFrame) -> DataFrame:
    """Listens beside summed stored playcount for every non-null artist of
    either side. Both sides become (artist, listens, playcount) rows, are
    unioned and summed in one shuffle with partial aggregation, which is a
    full outer join without its skew on hot artists."""
    a = listens.where(F.col("artist").isNotNull()).select(
        "artist", F.lit(1).cast("bigint").alias("l"), F.lit(None).cast("bigint").alias("p"))
    b = items.where(F.col("artist").isNotNull()).select(
        "artist", F.lit(0).cast("bigint").alias("l"), decimal_text_to_long(F.col("playcount")).alias("p"))
    return (a.unionByName(b).groupBy("artist")
            .agg(F.sum("l").cast("bigint").alias("listen_count"),
                 F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("total_playcount")))


def event_feed(items: DataFrame, zone: str = DUBLIN) -> DataFrame:
    """Feed rows: local time of the event timestamp (or ``--:--:--``),
    artist, track, country (default 'Global'), type (default 'Stream Play')
    and its display class."""
    etype = or_default(F.col("event_type"), "Stream Play")
    t = parse_iso(F.col("timestamp"))
    return items.select(
        "event_id", F.coalesce(local_time(t, zone), F.lit("--:--:--")).alias("local_time"),
        "artist", "track", or_default(F.col("country"), "Global").alias("country"),
        etype.alias("event_type"), event_class(etype).alias("event_class"))


def event_type_breakdown(items: DataFrame) -> DataFrame:
    """Stored events per feed type and country (with the feed's defaults):
    events, summed playcount with trending's coercion, and distinct
    non-null artists."""
    return (items.groupBy(or_default(F.col("event_type"), "Stream Play").alias("event_type"),
                          or_default(F.col("country"), "Global").alias("country"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(decimal_playcount(F.col("playcount"))).cast("bigint").alias("total_playcount"),
                 F.count_distinct("artist").alias("artists")))
