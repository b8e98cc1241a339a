"""Latency, throughput and headline counts over stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.times import bucket_start
from encore.functions.records import decimal_playcount
from encore.functions.values import or_default
from encore.operators import trending as tr


def latency_summary(items: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Mean latency rounded half up to 2 places and the number of samples.

    A missing latency counts as 0 unless ``skip_missing``, which leaves it
    out of both numbers. No rows give (0.0, 0). The mean is taken over
    decimals, so a mean that ends in 5 at the third place rounds up rather
    than by its binary approximation.
    """
    lat = F.col("latency_ms")
    exact = lat.cast("decimal(38,6)")
    if skip_missing:
        mean, samples = F.avg(exact), F.count(lat)
    else:
        mean, samples = F.avg(F.coalesce(exact, F.lit(0).cast("decimal(38,6)"))), F.count(F.lit(1))
    return items.agg(
        F.coalesce(F.round(mean, 2), F.lit(0.0)).cast("double").alias("average_latency_ms"),
        samples.cast("bigint").alias("samples"))


def latency_percentiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of non-null latency (rank error at most
    ``1/accuracy`` of the samples) and the exact sample count. Each task
    builds a mergeable quantile summary, so nothing is sorted globally."""
    lat = F.col("latency_ms")
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return items.agg(q.alias("q"), F.count(lat).alias("samples")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
        F.col("samples").cast("bigint").alias("samples"))


def telemetry_series(items: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Events per second and mean latency per epoch-aligned time bucket of
    effective time; buckets without events are absent."""
    timed = tr.with_effective_time(items)
    return (timed.groupBy(bucket_start(F.col("effective_time"), bucket_seconds).alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("latency_ms").alias("mean_latency_ms"))
            .select("bucket_start", "events",
                    (F.col("events") / F.lit(float(bucket_seconds))).alias("events_per_second"),
                    "mean_latency_ms"))


def recent_points(series: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` points with the greatest ``bucket_start``."""
    return series.orderBy(F.col("bucket_start").desc()).limit(n)


def throughput_summary(series: DataFrame) -> DataFrame:
    """Peak and mean (rounded half up) of ``events_per_second`` and the
    number of points; no row for an empty series."""
    eps = F.col("events_per_second")
    return (series.agg(F.max(eps).alias("peak"),
                       F.round(F.avg(eps), 0).cast("bigint").alias("mean"),
                       F.count(F.lit(1)).alias("points"))
            .where(F.col("points") > 0))


def one_row(spark, values: dict) -> DataFrame:
    """One row whose columns are scalar subqueries (each a global
    aggregate of its own input), evaluated once before the row is made."""
    return spark.range(1).select(*[value.alias(name) for name, value in values.items()])


def kpis(items: DataFrame, listens: DataFrame, as_of=None, window="15 minutes") -> DataFrame:
    """Total stored events, distinct trending pairs in the window, and
    distinct non-null artists and track titles in the listen history.
    Each count is a global aggregate of its own input."""
    timed = tr.with_effective_time(items)
    bound = tr.resolve_as_of(timed, as_of)
    recent = tr.clean_fields(tr.in_trailing_window(timed, bound, window))
    counts = {
        "total_events": items.agg(F.count(F.lit(1))),
        "trending_songs": recent.agg(F.count_distinct("artist", "track")),
        "unique_artists": listens.agg(F.count_distinct("artist")),
        "unique_tracks": listens.agg(F.count_distinct("track")),
    }
    return one_row(items.sparkSession, {name: agg.scalar().cast("bigint") for name, agg in counts.items()})


def approx_kpis(listens: DataFrame, items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct artists and tracks in the listen
    history and in stored events (relative standard deviation ``rsd``).
    Sketches merge per task, so the shuffle is a few kilobytes per task."""
    a = listens.agg(F.struct(F.approx_count_distinct("artist", rsd).alias("artists"),
                             F.approx_count_distinct("track", rsd).alias("tracks"))).scalar()
    b = items.agg(F.struct(F.approx_count_distinct("artist", rsd).alias("artists"),
                           F.approx_count_distinct("track", rsd).alias("tracks"))).scalar()
    return one_row(items.sparkSession, {
        "listen_artists": a["artists"].cast("bigint"), "listen_tracks": a["tracks"].cast("bigint"),
        "event_artists": b["artists"].cast("bigint"), "event_tracks": b["tracks"].cast("bigint")})


def artist_latency(items: DataFrame, late_ms: float = 60_000.0) -> DataFrame:
    """Per non-null artist: latency samples, mean and largest latency, and
    how many events arrived more than ``late_ms`` after they were sent,
    to find producers whose records arrive late."""
    lat = F.col("latency_ms")
    return (items.where(F.col("artist").isNotNull())
            .groupBy("artist")
            .agg(F.count(lat).alias("samples"),
                 F.round(F.avg(lat.cast("decimal(38,6)")), 2).cast("double").alias("mean_latency_ms"),
                 F.max(lat).alias("max_latency_ms"),
                 F.count(F.when(lat > late_ms, True)).alias("late_events")))


def event_type_trends(items: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Stored events and summed playcount per hour of effective time, feed
    event type and country: how the mix of plays, likes and skips moves."""
    timed = tr.with_effective_time(items)
    return (timed.groupBy(bucket_start(F.col("effective_time"), bucket_seconds).alias("hour"),
                          or_default(F.col("event_type"), "Stream Play").alias("event_type"),
                          or_default(F.col("country"), "Global").alias("country"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(decimal_playcount(F.col("playcount"))).cast("bigint").alias("total_playcount")))


def artist_latency_percentiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 of non-null latency per non-null artist,
    with the exact sample count. Each task keeps a mergeable quantile
    summary per artist, so a hot artist is summarised in parallel rather
    than sorted in one task; the rank error is at most ``1/accuracy`` of
    the artist's samples."""
    lat = F.col("latency_ms")
    q = F.percentile_approx(lat, [0.5, 0.95], accuracy)
    return (items.where(F.col("artist").isNotNull() & lat.isNotNull())
            .groupBy("artist")
            .agg(q.alias("q"), F.count(lat).alias("samples"))
            .select("artist", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "samples"))


def hourly_metrics(items: DataFrame) -> DataFrame:
    """``(metric, hour_start, value)`` for every UTC hour from the earliest
    effective time to the latest: 'events', 0 in an empty hour, and 'latency',
    the median of those known."""
    hours = (tr.with_effective_time(items).groupBy(bucket_start(F.col("effective_time"), 3600).alias("hour_start"))
             .agg(F.count(F.lit(1)).cast("double").alias("events"), F.median("latency_ms").alias("latency")))
    span = hours.agg(F.min("hour_start").alias("low"), F.max("hour_start").alias("high")).where(F.col("low").isNotNull())
    every = span.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    value = F.array(F.struct(F.lit("events").alias("metric"), F.coalesce("events", F.lit(0.0)).alias("value")),
                    F.struct(F.lit("latency").alias("metric"), F.col("latency").alias("value")))
    return every.join(hours, "hour_start", "left").select("hour_start", F.inline(value)).where(F.col("value").isNotNull())


def telemetry_outliers(metrics: DataFrame, k: float = 6.0) -> DataFrame:
    """Hours whose value is more than ``k`` spreads from the baseline, the
    median of all hours at the same time of day.

    The spread is the median distance from the baseline, or the mean one if
    most hours equal theirs. Medians keep an outage from shifting what is
    normal. Both are found over one row per hour.
    """
    seconds = F.pmod(F.unix_seconds("hour_start"), F.lit(86_400))
    timed = metrics.withColumn("_time", seconds)
    usual = timed.groupBy("metric", "_time").agg(F.median("value").alias("baseline"))
    apart = timed.join(usual, ["metric", "_time"]).withColumn("_apart", F.abs(F.col("value") - F.col("baseline")))
    spread = apart.groupBy("metric").agg(F.coalesce(F.nullif(F.median("_apart"), F.lit(0.0)), F.avg("_apart")).alias("spread"))
    return (apart.join(spread, "metric").where(F.col("_apart") > k * F.col("spread"))
            .select("metric", "hour_start", "value", "baseline", "spread"))
