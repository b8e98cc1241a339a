"""Chart moves kept up to date while polls arrive, in any order.

Each micro-batch stores its polls under their UTC date and compares them, and
the polls that now follow them, with the one before. A poll that arrives late
thus gives its successor a new version of its moves. Readers take the newest
version of each poll. Both folders are keyed by the batch, so a batch that is
replayed after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.times import utc_date
from encore.operators.charts import poll_songs, song_moves, with_previous
from encore.sources.tables import read_if_written, read_table_stream

SONGS = "ARRAY<STRUCT<artist: STRING, track: STRING, rank: INT>>"
POLLS = f"snapshot_id BIGINT, fetched_at TIMESTAMP, songs {SONGS}, poll_date DATE, batch_id BIGINT"
POLLS_PER_TASK = 20_000
MOVES = ("snapshot_id BIGINT, fetched_at TIMESTAMP, moves ARRAY<STRUCT<artist: STRING, track: STRING, move: STRING, "
         "rank: INT, previous_rank: INT>>, batch_id BIGINT")


def move_writer(polls_path: str, moves_path: str):
    """The ``foreachBatch`` function that stores polls and their moves."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_if_written(spark, polls_path, POLLS).where(F.col("batch_id") != batch_id)
        polls = poll_songs(batch).withColumn("poll_date", utc_date(F.col("fetched_at"))).persist()
        try:
            near = stored.where(F.col("poll_date").isin(_days_around(polls, stored)))
            new = polls.join(near, "snapshot_id", "left_anti")
            every = new.withColumn("new", F.lit(True)).unionByName(near.drop("batch_id").withColumn("new", F.lit(False)))
            compared = with_previous(every.drop("poll_date")).where(F.col("new") | F.col("previous.new"))
            moves = F.when(F.col("previous").isNotNull(), song_moves(F.col("songs"), F.col("previous.songs"))).otherwise(F.array())
            tasks = 1 + (polls.count() + near.count()) // POLLS_PER_TASK
            _replace(compared.select("snapshot_id", "fetched_at", moves.alias("moves")), moves_path, batch_id, tasks)
            _replace(new, polls_path, batch_id, tasks, "poll_date")
        finally:
            polls.unpersist()
    return write


def _days_around(polls: DataFrame, stored: DataFrame) -> list:
    """The days of the new polls, and the nearest stored days before and
    after each: the only ones that can hold a neighbour."""
    known = sorted(r[0] for r in stored.select("poll_date").distinct().collect())
    days = {r[0] for r in polls.select("poll_date").distinct().collect()}
    before = {max((k for k in known if k < d), default=d) for d in days}
    return sorted(days | before | {min((k for k in known if k > d), default=d) for d in days})


def _replace(rows: DataFrame, path: str, batch_id: int, tasks: int, *partitions: str) -> None:
    """Write a batch's rows in ``tasks`` tasks: one file for a small batch,
    while a large one is never compared in a single task."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).coalesce(tasks).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def run_moves(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None,
              available_now: bool = True, trigger_interval: str = "5 seconds"):
    """Start the query over ``chart_snapshots``; its state lies under ``root``."""
    snapshots = read_table_stream(spark, folder, "chart_snapshots", max_files_per_trigger)
    writer = (snapshots.writeStream.foreachBatch(move_writer(f"{root}/polls", f"{root}/moves"))
              .option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)).start()


def read_moves(spark: SparkSession, root: str) -> DataFrame:
    """The moves as known so far: the newest version of each poll's."""
    versions = read_if_written(spark, f"{root}/moves", MOVES)
    latest = versions.groupBy("snapshot_id", "fetched_at").agg(F.max_by("moves", "batch_id").alias("moves"))
    return latest.select("snapshot_id", "fetched_at", F.inline("moves"))
