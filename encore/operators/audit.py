"""Audits of the events on their way: redelivered copies, records that never
arrived intact and sink mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.records import decimal_playcount
from encore.operators.ingest import delivery_position

COPY_KEY = ["timestamp", "artist", "track", "listeners", "playcount", "sent_time"]


def redelivered_items(items: DataFrame) -> DataFrame:
    """Groups of two or more items equal in the wire fields (nulls equal,
    ``sent_time`` not null), with the size, the first copy's id and the
    playcount the extra copies add. Groups are small, so one shuffle with
    partial aggregation suffices."""
    first_key = F.struct(F.col("processed_at").isNull().alias("n"), F.col("processed_at").alias("p"),
                         F.col("event_id").alias("id"))
    groups = (items.where(F.col("sent_time").isNotNull())
              .groupBy(*COPY_KEY)
              .agg(F.count(F.lit(1)).alias("copies"), F.min(first_key).alias("first")))
    return groups.where(F.col("copies") >= 2).select(
        *COPY_KEY, "copies", F.col("first.id").alias("first_event_id"),
        ((F.col("copies") - 1) * decimal_playcount(F.col("playcount"))).cast("bigint").alias("extra_playcount"))


def undelivered_records(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Log records without an intact copy among the deliveries, to be sent again.

    A copy has the record's shard and sequence number, and is intact if it has
    a payload with the same data. ``reason`` tells whether no copy came, none
    had a payload, or all payloads were altered. Copies are counted within
    tasks before either join, so a record delivered very often is one row there.
    """
    copies = (deliveries.select(F.explode("Records").alias("r"))
              .select(*delivery_position(F.col("r.eventID")), F.col("r.kinesis").isNotNull().alias("paid"), F.col("r.kinesis.data").alias("data"))
              .groupBy("shard", "seq", "paid", "data").agg(F.count(F.lit(1)).alias("copies")))
    intact, position = copies.where("paid").alias("c"), ["shard", "seq"]
    log = log.select("shard", "seq", "arrival_time", "key", "data").alias("l")
    lost = log.join(intact, (F.col("l.shard") == F.col("c.shard")) & (F.col("l.seq") == F.col("c.seq"))
                    & F.col("l.data").eqNullSafe(F.col("c.data")), "left_anti")
    seen = copies.groupBy(*position).agg(F.sum("copies").alias("copies"), F.max("paid").alias("paid"))
    reason = F.when(F.col("copies").isNull(), "never_delivered").when(F.col("paid"), "altered").otherwise("without_payload")
    return lost.join(seen, position, "left").select(
        "shard", "seq", "arrival_time", "key", "data", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"), reason.alias("reason"))


def sink_reconcile(table_ids: DataFrame, lake_ids: DataFrame) -> DataFrame:
    """Event ids present in only one sink.

    ``table_ids`` and ``lake_ids`` hold (event_id, processed_at). The two
    are unioned with a flag and grouped by id, which is one shuffle with
    partial aggregation: a full outer join would shuffle both sides just
    the same and also multiply repeated lake ids.
    """
    t = table_ids.select("event_id", F.lit(True).alias("t"), F.lit(False).alias("l"),
                         F.col("processed_at").alias("pt"), F.lit(None).cast("string").alias("pl"))
    lk = lake_ids.select("event_id", F.lit(False).alias("t"), F.lit(True).alias("l"),
                         F.lit(None).cast("string").alias("pt"), F.col("processed_at").alias("pl"))
    g = (t.unionByName(lk).where(F.col("event_id").isNotNull()).groupBy("event_id")
         .agg(F.max("t").alias("in_table"), F.max("l").alias("in_lake"),
              F.max("pt").alias("pt"), F.max("pl").alias("pl")))
    return g.where(F.col("in_table") != F.col("in_lake")).select(
        "event_id", "in_table", "in_lake",
        F.when(F.col("in_table"), F.col("pt")).otherwise(F.col("pl")).alias("processed_at"))
