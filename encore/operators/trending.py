"""Stored events: effective time, trending's defaults, playcount sums and the
trailing-window trending chart."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.records import decimal_playcount
from encore.functions.times import DUBLIN, instant, local_iso, minute_ceiling, parse_iso, utc_date
from encore.functions.values import decimal_text_to_long, track_label
from encore.operators.ranking import complete_rank, top_k, top_k_per_group

UNKNOWN = "Unknown"


def trending_order() -> list[Column]:
    """Play count descending, then artist and track ascending by code point."""
    return [F.col("play_count").desc(), F.col("artist").asc(), F.col("track").asc()]


def _interval(window: str | timedelta) -> Column:
    if isinstance(window, timedelta):
        return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window.total_seconds()))
    return F.expr(f"INTERVAL {window}")


def window_label(window: str | timedelta) -> str:
    """'15 minutes' -> '15_minutes'."""
    if isinstance(window, timedelta):
        return f"{int(window.total_seconds() // 60)}_minutes"
    return str(window).strip().replace(" ", "_")


def with_effective_time(items: DataFrame) -> DataFrame:
    """Adds ``effective_time`` and ``source`` and drops rows it cannot parse.

    The chosen text is ``processed_at`` unless null or empty, else
    ``timestamp``. A chosen ``processed_at`` that does not parse drops the
    row: there is no fallback after the choice.
    """
    has_processed = F.col("processed_at").isNotNull() & (F.col("processed_at") != "")
    chosen = F.when(has_processed, F.col("processed_at")).otherwise(F.nullif(F.col("timestamp"), F.lit("")))
    source = (F.when(has_processed, F.lit("processed_at"))
              .when(F.col("timestamp").isNotNull() & (F.col("timestamp") != ""), F.lit("timestamp")))
    # Parsed once per row: the one-element inline keeps the optimizer from
    # copying the parse into each filter and projection that reads the time.
    timed = items.select("*", F.inline(F.array(F.struct(
        parse_iso(chosen).alias("effective_time"), source.alias("source")))))
    return timed.where(F.col("effective_time").isNotNull())


def effective_times(items: DataFrame) -> DataFrame:
    return with_effective_time(items).select("event_id", "effective_time", "source")


def clean_fields(items: DataFrame) -> DataFrame:
    """Trending's defaults: null artist or track becomes 'Unknown' ('' and
    padded names stay), playcount text becomes an integer with 0 for junk."""
    return (items.withColumn("artist", F.coalesce(F.col("artist"), F.lit(UNKNOWN)))
            .withColumn("track", F.coalesce(F.col("track"), F.lit(UNKNOWN)))
            .withColumn("playcount", decimal_playcount(F.col("playcount"))))


def clean_event_fields(items: DataFrame) -> DataFrame:
    return clean_fields(items).select("event_id", "artist", "track", "playcount")


def latest_effective_time(timed: DataFrame) -> Column:
    """Largest effective time as a scalar subquery (null on empty input)."""
    return timed.agg(F.max("effective_time")).scalar()


def resolve_as_of(timed: DataFrame, as_of: datetime | str | Column | None) -> Column:
    if as_of is None:
        return latest_effective_time(timed)
    return instant(as_of)


def in_trailing_window(timed: DataFrame, as_of: Column, window: str | timedelta = "15 minutes",
                       time_col: str = "effective_time") -> DataFrame:
    """Rows with ``as_of - window <= time <= as_of``; both ends included."""
    t = F.col(time_col)
    return timed.where(t.between(as_of - _interval(window), as_of))


def events_in_window(items: DataFrame, as_of=None, window="15 minutes") -> DataFrame:
    timed = with_effective_time(items)
    bound = resolve_as_of(timed, as_of)
    return in_trailing_window(timed, bound, window).select("event_id", "effective_time")


def track_playcounts(items: DataFrame) -> DataFrame:
    """All-time summed playcount per exact (artist, track), with defaults."""
    return (clean_fields(items).groupBy("artist", "track")
            .agg(F.sum("playcount").cast("bigint").alias("play_count")))


def artist_playcounts(items: DataFrame) -> DataFrame:
    """All-time summed playcount per exact artist, completely ranked.

    Playcount is decimal text truncated, else null, and nulls add nothing;
    a group of only nulls has a null total and ranks last.
    """
    totals = (items.select("artist", decimal_text_to_long(F.col("playcount")).alias("pc"))
              .groupBy("artist").agg(F.sum("pc").cast("bigint").alias("total_playcount")))
    order = [F.col("total_playcount").desc_nulls_last(), F.col("artist").asc_nulls_last()]
    return complete_rank(totals, order).select("rank", "artist", "total_playcount")


def top_artist_playcounts(items: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` rows of ``artist_playcounts`` without ranking all artists."""
    totals = (items.select("artist", decimal_text_to_long(F.col("playcount")).alias("pc"))
              .groupBy("artist").agg(F.sum("pc").cast("bigint").alias("total_playcount")))
    order = [F.col("total_playcount").desc_nulls_last(), F.col("artist").asc_nulls_last()]
    return top_k(totals, order, k).select("rank", "artist", "total_playcount")


def trending_core(items: DataFrame, as_of=None, window="15 minutes", k: int = 5):
    """(top-k rows with rank, as_of column) for the trailing window."""
    timed = with_effective_time(items)
    bound = resolve_as_of(timed, as_of)
    recent = clean_fields(in_trailing_window(timed, bound, window))
    sums = recent.groupBy("artist", "track").agg(F.sum("playcount").cast("bigint").alias("play_count"))
    return top_k(sums, trending_order(), k), bound


def trending_now(items: DataFrame, as_of=None, window: str | timedelta = "15 minutes",
                 k: int = 5, zone: str = DUBLIN) -> DataFrame:
    """The ``k`` (artist, track) pairs with the most summed playcount among
    events whose effective time lies in the trailing window ending at
    ``as_of`` (default: the latest effective time in the table)."""
    ranked, bound = trending_core(items, as_of, window, k)
    return (ranked.withColumn("_as_of", bound)
            .select(F.col("rank").cast("int").alias("rank"), "artist", "track", "play_count",
                    F.lit(window_label(window)).alias("window"),
                    local_iso(F.col("_as_of"), zone).alias("updated_at")))


def trending_labels(trending: DataFrame) -> DataFrame:
    return trending.select("rank", track_label(F.col("track"), F.col("artist")).alias("label"),
                           "artist", "track", "play_count")


def trending_history(items: DataFrame, window_minutes: int = 15, k: int = 5) -> DataFrame:
    """Trending top ``k`` at every whole UTC minute of the data.

    An event at ``t`` lies in the closed window of every minute ``m`` with
    ``t <= m <= t + window``. Events are first summed per (first such
    minute, whether ``t`` is on a minute, artist, track), which bounds the
    rows by the distinct pairs per minute, and only those sums are spread
    over their 15 or 16 minutes. The top ``k`` per minute then uses a
    group limit that also runs before the shuffle.
    """
    timed = clean_fields(with_effective_time(items))
    last_minute = F.timestamp_micros(
        F.unix_micros(latest_effective_time(timed)) - F.pmod(F.unix_micros(latest_effective_time(timed)), F.lit(60_000_000)))
    first = minute_ceiling(F.col("effective_time"))
    on_minute = first == F.col("effective_time")
    partial = (timed.groupBy(first.alias("first_minute"), on_minute.alias("on_minute"), "artist", "track")
               .agg(F.sum("playcount").alias("pc")))
    span = F.when(F.col("on_minute"), F.lit(window_minutes)).otherwise(F.lit(window_minutes - 1))
    spread = partial.select(
        F.explode(F.sequence(F.lit(0), span)).alias("step"), "first_minute", "artist", "track", "pc")
    spread = spread.select(
        (F.col("first_minute") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("step"))).alias("as_of"),
        "artist", "track", "pc").where(F.col("as_of") <= last_minute)
    sums = spread.groupBy("as_of", "artist", "track").agg(F.sum("pc").cast("bigint").alias("play_count"))
    ranked = top_k_per_group(sums, ["as_of"], trending_order(), k)
    return ranked.select("as_of", F.col("rank").cast("int").alias("rank"), "artist", "track", "play_count")


def trending_from_table(table: DataFrame, as_of=None, window: str | timedelta = "15 minutes",
                        k: int = 5, zone: str = DUBLIN) -> DataFrame:
    """``trending_now`` over the typed event table, which stores
    ``effective_time`` and is partitioned by its UTC date (``event_date``).

    The default ``as_of`` is the largest effective time within the latest
    date partition that has any. The window then keeps only the dates it overlaps
    (partition pruning, also with the default ``as_of``, which Spark
    evaluates before listing partitions) and pushes its time bounds into
    the Parquet scan, so the cost follows the window, not the history.
    """
    if as_of is None:
        last_day = table.where(F.col("effective_time").isNotNull()).agg(F.max("event_date")).scalar()
        bound = table.where(F.col("event_date") == last_day).agg(F.max("effective_time")).scalar()
    else:
        bound = resolve_as_of(table, as_of)
    start = bound - _interval(window)
    recent = (table.where(F.col("event_date").between(utc_date(start), utc_date(bound)))
              .where(F.col("effective_time").between(start, bound)))
    cleaned = recent.select(F.coalesce(F.col("artist"), F.lit(UNKNOWN)).alias("artist"),
                            F.coalesce(F.col("track"), F.lit(UNKNOWN)).alias("track"),
                            F.coalesce(F.col("playcount"), F.lit(0)).cast("bigint").alias("playcount"))
    sums = cleaned.groupBy("artist", "track").agg(F.sum("playcount").cast("bigint").alias("play_count"))
    return (top_k(sums, trending_order(), k).withColumn("_as_of", bound)
            .select(F.col("rank").cast("int").alias("rank"), "artist", "track", "play_count",
                    F.lit(window_label(window)).alias("window"),
                    local_iso(F.col("_as_of"), zone).alias("updated_at")))
