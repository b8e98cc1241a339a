"""Streaming ingest into two sinks: the event table and the dated archive.

Each micro-batch is written by ``foreachBatch`` into folders keyed by the
batch id, with dynamic partition overwrite. The processing instant is
stamped in the streaming plan, where Spark fixes ``current_timestamp()``
to the batch time recorded in the offset log. A batch replayed after a
failure (even one between the two writes) therefore rewrites the same
partitions with the same rows: each event ends up once in each sink.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.records import STATUS_OK, latency_ms, stable_event_id, typed_events
from encore.functions.times import utc_date
from encore.operators.ingest import EVENT_COLUMNS, decode_records, unnest_deliveries
from encore.sources.tables import read_if_written, read_table_stream

EMPTY_DELIVERY = "empty_delivery"
POSITION_SCHEMA = "shard INT, seq BIGINT, arrival_date STRING, batch_id BIGINT"


@dataclass(frozen=True)
class IngestSinks:
    """Folders of one ingest pipeline; all under shared storage."""
    table: str
    lake: str
    rejects: str
    report: str
    checkpoint: str
    positions: str  # log positions stored so far

    @classmethod
    def under(cls, root: str) -> "IngestSinks":
        return cls(table=f"{root}/event_table", lake=f"{root}/event_lake",
                   rejects=f"{root}/rejects", report=f"{root}/report",
                   checkpoint=f"{root}/checkpoint", positions=f"{root}/positions")


def _overwrite_partitions(df: DataFrame, path: str, fmt: str, *cols: str, rebalance: bool = True) -> None:
    """Replace the partitions ``df`` writes. Event rows are rebalanced by
    the partition values so each one gets a few files of the advisory
    size; small outputs (quarantine, report) are written as they are."""
    if rebalance:
        df = df.hint("rebalance", *cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).format(fmt).save(path))


def archive_lines(events: DataFrame) -> DataFrame:
    """One JSON document per event under its UTC processing date."""
    day = utc_date(F.col("processed_at")).cast("string")
    doc = F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]),
                    {"ignoreNullFields": "false", "timeZone": "UTC",
                     "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"})
    return events.select(doc.alias("value"), F.substring(day, 1, 4).alias("year"),
                         F.substring(day, 6, 2).alias("month"), F.substring(day, 9, 2).alias("day"))


def batch_writer(sinks: IngestSinks,
                 between_writes: Callable[[int], None] | None = None):
    """The ``foreachBatch`` function: events, archive, quarantine, report.
    Of records delivered more than once, each log position is stored once.

    ``between_writes`` runs after the table write and before the archive
    write, for monitoring; if it raises, the batch fails and is replayed
    on restart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch, events = batch.persist(), None
        try:
            bid = F.lit(batch_id).cast("bigint").alias("batch_id")
            if "event_source_id" in batch.columns:  # delivered, perhaps again
                events = _new_positions(batch, batch_id, sinks.positions).persist()
                positions = events.select("shard", "seq", _arrival_date().alias("arrival_date"), bid)
            else:
                events = batch.where(F.col("status") == STATUS_OK)
                positions = None
            table_rows = events.select(*EVENT_COLUMNS, utc_date(F.col("processed_at")).alias("event_date"), bid)
            _overwrite_partitions(table_rows, sinks.table, "parquet", "event_date", "batch_id")
            if between_writes is not None:
                between_writes(batch_id)
            lake_rows = archive_lines(events).select("*", bid)
            _overwrite_partitions(lake_rows, sinks.lake, "text", "year", "month", "day", "batch_id")
            if positions is not None:
                _overwrite_partitions(positions, sinks.positions, "parquet", "arrival_date", "batch_id")
            rejected = batch.where(~F.col("status").isin(STATUS_OK, EMPTY_DELIVERY))
            reject_rows = rejected.select("shard", "seq", "arrival_time", "key",
                                          F.col("status").alias("reason"), "data", bid)
            _overwrite_partitions(reject_rows, sinks.rejects, "parquet", "batch_id", rebalance=False)
            outcome = F.when(F.col("status") == STATUS_OK, F.lit("stored")).otherwise(F.col("status"))
            report = (batch.where(F.col("status") != STATUS_OK).select(outcome.alias("outcome"))
                      .unionByName(events.select(F.lit("stored").alias("outcome")))
                      .groupBy("outcome").agg(F.count(F.lit(1)).alias("records")).select("*", bid))
            _overwrite_partitions(report.coalesce(1), sinks.report, "parquet", "batch_id", rebalance=False)
        finally:
            batch.unpersist()
            if events is not None:
                events.unpersist()
    return write


def _enriched(decoded: DataFrame) -> DataFrame:
    """Decoded records with event fields, id, processing instant and latency;
    rejected rows keep nulls in the event columns."""
    ok = F.col("status") == STATUS_OK
    fields = typed_events(decoded, F.when(ok, F.col("text")))
    return (fields.withColumn("payload", F.when(ok, F.col("text")))
            .withColumn("event_id", stable_event_id(F.col("shard"), F.col("seq")))
            .withColumn("latency_ms", latency_ms(F.col("processed_at"), F.col("_sent_exact"))))


def log_records_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sharded log as a stream, decoded and stamped with the batch time."""
    log = read_table_stream(spark, folder, "stream_log", max_files_per_trigger)
    decoded = decode_records(log).withColumn("processed_at", F.current_timestamp())
    return _enriched(decoded)


def delivery_records_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered records as a stream, retries included: ``batch_writer``
    stores each log position once. Rejected copies all reach the quarantine."""
    deliveries = read_table_stream(spark, folder, "deliveries", max_files_per_trigger)
    empty = (deliveries.where(F.coalesce(F.size("Records"), F.lit(0)) <= 0)
             .select(F.lit(None).cast("int").alias("shard"), F.lit(None).cast("bigint").alias("seq"),
                     F.lit(None).cast("timestamp").alias("arrival_time"),
                     F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("data"),
                     F.lit(None).cast("string").alias("text"), F.lit(EMPTY_DELIVERY).alias("status"),
                     "received_at", F.lit(None).cast("string").alias("event_source_id")))
    records = unnest_deliveries(deliveries).select(
        "shard", "seq", "arrival_time", F.col("partition_key").alias("key"), "data",
        "received_at", "event_source_id")
    decoded = decode_records(records)
    stamped = decoded.withColumn(
        "processed_at", F.greatest(F.current_timestamp(), F.col("received_at")))
    enriched = _enriched(stamped)
    empty_rows = _enriched(empty.withColumn("processed_at", F.current_timestamp()))
    return enriched.unionByName(empty_rows)


def _arrival_date() -> Column:
    """UTC date on which the log accepted a record, as text for a folder name."""
    return F.coalesce(utc_date(F.col("arrival_time")).cast("string"), F.lit("unknown"))


def _new_positions(batch: DataFrame, batch_id: int, index: str) -> DataFrame:
    """Accepted rows of log positions that no earlier batch stored, one per
    position: the copy delivered first.

    ``index`` holds the stored positions by the date on which the log
    accepted them. That instant belongs to the record, so all its deliveries
    share it, however late they come. Only the folders of the batch's own
    dates are listed and read, so the cost does not grow with the history.
    What the same batch stored before a restart is ignored, so a replay
    stores the same rows.
    """
    accepted = batch.where(F.col("status") == STATUS_OK)
    first = (accepted.groupBy("shard", "seq")
             .agg(F.min_by(F.struct(*accepted.columns), F.struct("received_at", "processed_at")).alias("r")).select("r.*"))
    dates = sorted(r[0] for r in accepted.select(_arrival_date()).distinct().collect())
    stored = read_if_written(accepted.sparkSession, f"{index}/arrival_date={{{','.join(dates)}}}", POSITION_SCHEMA, base=index)
    return first.join(stored.where(F.col("batch_id") != batch_id), ["shard", "seq"], "left_anti")


def run_ingest(records: DataFrame, sinks: IngestSinks, available_now: bool = True,
               trigger_interval: str = "5 seconds",
               between_writes: Callable[[int], None] | None = None):
    """Start the ingest query; with ``available_now`` it processes what is
    there and stops. Returns the query handle."""
    writer = (records.writeStream.foreachBatch(batch_writer(sinks, between_writes))
              .option("checkpointLocation", sinks.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger_interval)
    return writer.start()


def read_ingested(spark: SparkSession, sinks: IngestSinks) -> DataFrame:
    """The event table as stored, in the event shape."""
    return spark.read.parquet(sinks.table).select(*EVENT_COLUMNS)
