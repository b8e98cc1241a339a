"""Windowed aggregates kept up incrementally over stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import trending as tr
from encore.sources.tables import read_table_stream


def timed_items(spark: SparkSession, folder: str, watermark: str) -> DataFrame:
    items = read_table_stream(spark, folder, "event_items")
    return tr.clean_fields(tr.with_effective_time(items)).withWatermark("effective_time", watermark)


def start_stream(df: DataFrame, checkpoint: str, available_now: bool, interval: str, **kw):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for k, v in kw.items():
        writer = getattr(writer, k)(v) if not isinstance(v, tuple) else getattr(writer, k)(*v)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def trending_windows(events: DataFrame, window: str = "15 minutes", slide: str = "1 minute") -> DataFrame:
    """Summed playcount per sliding window and (artist, track).

    Events are first summed per ``slide``-long bucket; the buckets then
    feed the sliding windows through their event time. Every event in a
    bucket belongs to the same windows as the bucket, so the sums are the
    same, but a hot pair costs one window update per bucket instead of one
    per event. With a watermark on ``effective_time`` and append output,
    each window is emitted once, when the watermark passes its end.
    """
    per_bucket = (events.groupBy(F.window("effective_time", slide).alias("b"), "artist", "track")
                  .agg(F.sum("playcount").alias("pc")))
    w = F.window(F.window_time("b"), window, slide)
    return (per_bucket.groupBy(w.alias("w"), "artist", "track")
            .agg(F.sum("pc").cast("bigint").alias("play_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "artist", "track", "play_count"))


def rank_windows(closed: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` per closed window, ties by artist then track."""
    order = Window.partitionBy("window_start").orderBy(*tr.trending_order())
    return (closed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                    "artist", "track", "play_count"))


def run_trending_windows(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         window: str = "15 minutes", slide: str = "1 minute",
                         watermark: str = "10 minutes", k: int = 5,
                         available_now: bool = True, interval: str = "1 minute"):
    """Start the sliding-window trending stream. Append mode delivers each
    window whole, exactly once, so ranking inside ``foreachBatch`` is
    final; each batch overwrites its own folder, so a replay adds nothing."""
    sums = trending_windows(timed_items(spark, folder, watermark), window, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        (rank_windows(batch, k).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    return start_stream(sums, checkpoint, available_now, interval, outputMode="append",
                  foreachBatch=write)


def telemetry_buckets(events: DataFrame, bucket: str = "60 seconds") -> DataFrame:
    seconds = _seconds(bucket)
    w = F.window("effective_time", bucket)
    return (events.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("latency_ms").alias("mean_latency_ms"))
            .select(F.col("w.start").alias("bucket_start"), "events",
                    (F.col("events") / F.lit(float(seconds))).alias("events_per_second"),
                    "mean_latency_ms"))


def _seconds(text: str) -> int:
    n, unit = text.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600,
                     "hours": 3600}[unit]


def run_telemetry(spark: SparkSession, folder: str, out: str, checkpoint: str,
                  bucket: str = "60 seconds", watermark: str = "10 minutes",
                  available_now: bool = True, interval: str = "1 minute"):
    """Start the telemetry stream into a Parquet folder. The file sink
    commits each batch once through its log, and append mode emits each
    bucket once, when closed."""
    buckets = telemetry_buckets(timed_items(spark, folder, watermark), bucket)
    return start_stream(buckets, checkpoint, available_now, interval, outputMode="append",
                  format="parquet", option=("path", out))
