"""Direct reads of the sharded event log: replay, per-shard heads and the
latest events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.records import typed_events
from encore.functions.times import bucket_start, instant
from encore.operators.ingest import decode_records, split_valid
from encore.operators.ranking import top_k, top_k_per_group


def replay_log(log: DataFrame, since=None) -> DataFrame:
    """Every record with ``arrival_time >= since`` (all when ``since`` is
    None), all shards together, producer retries kept. A literal bound is
    pushed into the Parquet scan."""
    if since is None:
        return log
    return log.where(F.col("arrival_time") >= instant(since))


def default_since(log: DataFrame, minutes: int = 5) -> Column:
    """Latest arrival minus ``minutes``, as a scalar subquery."""
    return log.agg(F.max("arrival_time")).scalar() - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(minutes))


def shard_heads(log: DataFrame, since=None, n: int = 20) -> DataFrame:
    """First ``n`` records by ``seq`` of each shard from ``since``, or its
    first ``n`` overall when it has none since then.

    Each shard keeps at most ``n`` recent and ``n`` older candidates via a
    group limit that also runs before the shuffle, so a busy shard never
    moves more than ``2n`` rows per task; the choice between the two sets
    is then made on those few rows.
    """
    bound = default_since(log) if since is None else instant(since)
    tagged = log.withColumn("_recent", F.col("arrival_time") >= bound)
    heads = top_k_per_group(tagged, ["shard", "_recent"], [F.col("seq").asc()], n, "position")
    has_recent = F.max(F.col("_recent").cast("int")).over(Window.partitionBy("shard"))
    chosen = heads.withColumn("_use", has_recent).where(
        F.col("_recent").cast("int") == F.col("_use"))
    return chosen.select("shard", F.col("position").cast("int").alias("position"), "seq",
                         "arrival_time", "key", "data")


def decoded_events(records: DataFrame) -> DataFrame:
    """Accepted records with their wire fields, as read from the log."""
    accepted, _ = split_valid(decode_records(records))
    return typed_events(accepted, F.col("text"))


def latest_events(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest accepted records by parsed event time (missing
    last), then shard and seq. Each task keeps only its own ``k`` best."""
    events = decoded_events(log)
    order = [F.col("event_time").desc_nulls_last(), F.col("shard").asc(), F.col("seq").asc()]
    return top_k(events, order, k).select(
        F.col("rank").cast("int").alias("rank"), "shard", "seq", "event_time", "artist", "track",
        "listeners", "playcount")


def latest_events_by_shard_heads(log: DataFrame, since=None, k: int = 20) -> DataFrame:
    """Per-shard heads, decoded, then the ``k`` greatest timestamp texts
    (absent or null as ''), compared as text rather than as instants."""
    heads = shard_heads(log, since)
    events = decoded_events(heads).withColumn(
        "timestamp", F.coalesce(F.col("_timestamp_text"), F.lit("")))
    order = [F.col("timestamp").desc(), F.col("shard").asc(), F.col("seq").asc()]
    return top_k(events, order, k).select(
        F.col("rank").cast("int").alias("rank"), "shard", "seq", "timestamp", "artist", "track",
        "listeners", "playcount")


def shard_lag(log: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per shard and hour of arrival: accepted records with a parsed event
    time, and the mean (rounded half up to milliseconds) and largest delay
    in seconds between the event timestamp and its arrival in the log, to
    spot shards whose producers fall behind."""
    events = decoded_events(log).where(F.col("event_time").isNotNull())
    lag_us = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    lag_s = lag_us.cast("decimal(38,6)") / 1_000_000
    return (events.groupBy("shard", bucket_start(F.col("arrival_time"), bucket_seconds).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.round(F.avg(lag_s), 3).cast("double").alias("mean_lag_s"),
                 (F.max(lag_us) / 1_000_000).alias("max_lag_s")))


def shard_lag_percentiles(log: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per shard and hour of arrival: accepted records with a parsed event
    time, and the median and 95th percentile of their delay in milliseconds.

    Both are delays that occur. Each task sends a summary per group, which
    keeps their ranks within 1/10,000 of the group's records, so groups of
    fewer records are exact.
    """
    events = decoded_events(log).where(F.col("event_time").isNotNull())
    lag = ((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / 1000).alias("lag_ms")
    hour = bucket_start(F.col("arrival_time"), bucket_seconds).alias("hour_start")
    found = events.select("shard", hour, lag).groupBy("shard", "hour_start").agg(
        F.count(F.lit(1)).alias("records"), F.percentile_approx("lag_ms", [0.5, 0.95], 10_000).alias("p"))
    return found.select("shard", "hour_start", "records", F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p95_ms"))
