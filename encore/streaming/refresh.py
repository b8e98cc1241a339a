"""Serving views refreshed from the stream while events arrive.

Each refresh costs what the new batch costs, not what the history costs:

- the batch-layer boards (top 10 per board from the listen history) are
  computed once when the job starts and reused;
- ``latest_events`` merges the previous 20 with the 20 newest of the batch;
- ``trending_now`` reads the events of the trailing window, which each
  refresh keeps for the next one;
- the latest instant and the latency summary are kept as running values.

The window and the running values begin with ``event_items``, the events that
were stored before the job first started, so the first views don't start empty.

What one refresh keeps for the next lies in one of two folders in turn, so a
replayed batch finds what the batch before it left, and nothing piles up.

The stream's events are stamped with the batch time from the offset log, so
a replayed batch rewrites the same rows and the same views.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.records import STATUS_OK
from encore.functions.times import DUBLIN, local_iso, utc_date
from encore.operators import leaderboards as lb
from encore.operators import trending as tr
from encore.operators.ingest import EVENT_COLUMNS
from encore.operators.ranking import top_k, top_k_per_group
from encore.operators.telemetry import one_row
from encore.sinks.events import typed_items
from encore.sources.listens import listens_table
from encore.sources.tables import read_if_written, read_table
from encore.streaming.ingest import log_records_stream

LATEST_SCHEMA = ("rank INT, shard INT, seq BIGINT, event_time TIMESTAMP, artist STRING, track STRING, "
                 "listeners BIGINT, playcount BIGINT")
RECENT_SCHEMA = "processed_at TIMESTAMP, artist STRING, track STRING, playcount BIGINT"
STATE_SCHEMA = "as_of TIMESTAMP, latency_total DOUBLE, samples BIGINT"


def _latest_order():
    return [F.col("event_time").desc_nulls_last(), F.col("shard").asc(), F.col("seq").asc()]


def board_sections(listens: DataFrame, k: int = 10) -> DataFrame:
    """One row with the three top-``k`` boards, from one scan."""
    counts = lb.board_counts(listens)
    order = [F.col("listen_count").desc(), F.col("name").asc_nulls_last()]
    top = top_k_per_group(counts, ["board"], order, k)
    entry = F.struct(F.col("rank").cast("int").alias("rank"), "name", "listen_count")
    return top.agg(*[
        F.sort_array(F.collect_list(F.when(F.col("board") == board, entry))).alias(f"top_{board}s")
        for board, _ in lb.BOARDS])


def stored_state(items: DataFrame) -> DataFrame:
    """Latest instant, latency total and samples of the events stored so far."""
    return items.agg(F.max("effective_time").alias("as_of"), F.coalesce(F.sum("latency_ms"), F.lit(0.0)).alias("latency_total"),
                     F.count(F.lit(1)).alias("samples"))


def run_refresh(spark: SparkSession, folder: str, out: str, checkpoint: str,
                interval: str = "5 seconds", available_now: bool = False,
                window: timedelta = timedelta(minutes=15), zone: str = DUBLIN):
    """Every ``interval`` while new log records arrive, store the accepted
    events and rewrite the ``latest_events``, ``trending_now`` and
    ``dashboard_snapshot`` views under ``out``, recording each refresh.
    A processing-time trigger fires only when data has arrived."""
    events_path, views, refreshes = f"{out}/events", f"{out}/views", f"{out}/refreshes"

    def view(name: str) -> str:
        return f"{views}/{name}"

    def previous(name: str, schema: str) -> DataFrame:
        return read_if_written(spark, view(name), schema)

    def kept(name: str, batch_id: int) -> str:
        return f"{views}/{name}/{batch_id % 2 if batch_id >= 0 else 'stored'}"

    board_sections(listens_table(spark, folder)).write.mode("overwrite").parquet(view("batch_boards"))
    # Read by the first batch only; a later start leaves the values it wrote.
    items = typed_items(read_table(spark, folder, "event_items"))
    stored_state(items).write.mode("ignore").parquet(kept("state", -1))
    (tr.in_trailing_window(items, items.agg(F.max("effective_time")).scalar(), window)
     .select(F.col("effective_time").alias("processed_at"), "artist", "track", "playcount")
     .write.mode("ignore").parquet(kept("recent", -1)))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        events = (batch.where(F.col("status") == STATUS_OK).select(*EVENT_COLUMNS)
                  .withColumn("event_date", utc_date(F.col("processed_at")))
                  .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        (events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(events_path))
        new = read_if_written(spark, f"{events_path}/event_date=*/batch_id={batch_id}",
                              events.select(*EVENT_COLUMNS).schema)

        # Running state: latest processing instant and latency sums.
        before = read_if_written(spark, kept("state", batch_id - 1), STATE_SCHEMA)
        state = before.unionByName(new.agg(
            F.max("processed_at").alias("as_of"),
            F.sum(F.coalesce(F.col("latency_ms"), F.lit(0.0))).alias("latency_total"),
            F.count(F.lit(1)).alias("samples")))
        state = state.agg(F.max("as_of").alias("as_of"),
                          F.coalesce(F.sum("latency_total"), F.lit(0.0)).alias("latency_total"),
                          F.coalesce(F.sum("samples"), F.lit(0)).cast("bigint").alias("samples"))
        state.coalesce(1).write.mode("overwrite").parquet(kept("state", batch_id))
        current = spark.read.schema(STATE_SCHEMA).parquet(kept("state", batch_id))
        as_of = current.first().as_of

        fields = ["shard", "seq", "event_time", "artist", "track", "listeners", "playcount"]
        merged = previous("latest_events", LATEST_SCHEMA).select(*fields).unionByName(
            top_k(new.select(*fields), _latest_order(), 20).select(*fields)).dropDuplicates(["shard", "seq"])
        _replace(spark, top_k(merged, _latest_order(), 20).select(
            F.col("rank").cast("int").alias("rank"), *fields), view("latest_events"))

        start = F.lit(as_of - window if as_of else None).cast("timestamp")
        recent = (read_if_written(spark, kept("recent", batch_id - 1), RECENT_SCHEMA)
                  .unionByName(new.select("processed_at", "artist", "track", F.col("playcount").cast("bigint").alias("playcount")))
                  .where(F.col("processed_at") >= start))
        recent.write.mode("overwrite").parquet(kept("recent", batch_id))
        cleaned = spark.read.schema(RECENT_SCHEMA).parquet(kept("recent", batch_id)).select(
            F.coalesce("artist", F.lit(tr.UNKNOWN)).alias("artist"), F.coalesce("track", F.lit(tr.UNKNOWN)).alias("track"),
            F.coalesce("playcount", F.lit(0)).alias("playcount"))
        sums = cleaned.groupBy("artist", "track").agg(F.sum("playcount").cast("bigint").alias("play_count"))
        trending = top_k(sums, tr.trending_order(), 5).select(
            F.col("rank").cast("int").alias("rank"), "artist", "track", "play_count")
        _replace(spark, trending, view("trending_now"))

        latency = current.select(F.struct(
            F.coalesce(F.round(F.col("latency_total") / F.col("samples"), 2), F.lit(0.0)).alias("average_latency_ms"),
            "samples", local_iso(F.col("as_of"), zone).alias("updated_at"))).scalar()
        trend = spark.read.parquet(view("trending_now")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "artist", "track", "play_count")))).scalar()
        boards = spark.read.parquet(view("batch_boards")).select(
            F.struct("top_artists", "top_tracks", "top_albums")).scalar()
        snapshot = one_row(spark, {"_b": boards, "trending": trend, "_l": latency}).select(
            "_b.top_artists", "_b.top_tracks", "_b.top_albums", "trending",
            "_l.average_latency_ms", "_l.samples", "_l.updated_at")
        _replace(spark, snapshot, view("dashboard_snapshot"))

        counts = [(name, spark.read.parquet(view(name)).count())
                  for name in ("latest_events", "trending_now", "dashboard_snapshot")]
        (spark.createDataFrame(counts, "view STRING, rows BIGINT")
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .withColumn("as_of", F.lit(as_of).cast("timestamp"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(refreshes))

    writer = (log_records_stream(spark, folder).writeStream.foreachBatch(refresh)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _replace(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Overwrite a small view that may be derived from its own previous
    version: the rows are written to a staging folder first."""
    staged = path + ".next"
    df.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(path)
