"""Chart producer: each new snapshot becomes published records keyed by artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.times import DUBLIN, local_iso
from encore.functions.values import digits_to_long
from encore.operators.charts import publish_records
from encore.sources.tables import read_table_stream

PUBLISHED_COLUMNS = ["snapshot_id", "rank", "key", "timestamp", "track", "artist", "listeners",
                     "playcount", "sent_time", "data"]


def snapshot_events(snapshots: DataFrame, limit: int = 10, zone: str = DUBLIN) -> DataFrame:
    """Entries among the first ``limit`` positions as chart events."""
    entries = snapshots.select(
        "snapshot_id", "fetched_at",
        F.posexplode(F.slice(F.col("tracks.track"), 1, limit)).alias("pos", "e"))
    return entries.select(
        "snapshot_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("fetched_at").alias("event_time"), local_iso(F.col("fetched_at"), zone).alias("timestamp"),
        F.col("e.name").alias("track"), F.col("e.artist.name").alias("artist"),
        digits_to_long(F.col("e.listeners")).alias("listeners"),
        digits_to_long(F.col("e.playcount")).alias("playcount"))


def published_stream(spark: SparkSession, folder: str, limit: int = 10,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New snapshots as published records. A response landed twice (same
    ``snapshot_id``) is published once, however late either copy arrives.
    The state for that is one number per poll, about a million a year at a
    poll every 30 seconds."""
    snapshots = (read_table_stream(spark, folder, "chart_snapshots", max_files_per_trigger)
                 .dropDuplicates(["snapshot_id"]))
    return publish_records(snapshot_events(snapshots, limit), F.current_timestamp())


def run_publisher(records: DataFrame, out: str, checkpoint: str, shards: int = 4,
                  available_now: bool = True, interval: str = "30 seconds"):
    """Write each batch as a log partitioned by shard, where the shard is a
    hash of the key, so all records of one artist land in one shard; a
    crowded shard is written as several files. Each
    batch overwrites its own folder, so a replay republishes nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        shard = F.pmod(F.hash(F.col("key")), F.lit(shards)).alias("shard")
        (batch.select(*PUBLISHED_COLUMNS, shard, F.lit(batch_id).cast("bigint").alias("batch_id"))
         .hint("rebalance", "shard")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "shard").parquet(out))

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
