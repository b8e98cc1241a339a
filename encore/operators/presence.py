"""Who listens when: peaks per hour, and distinct listeners over any days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.times import bucket_start, utc_date

SKETCH_BITS = 14  # 2**14 registers: a standard error of 0.8%


def peak_listeners(sessions: DataFrame) -> DataFrame:
    """Most sessions present at one instant of each UTC hour, and the first
    such instant. A session is present from its start to its end, both
    included.

    A session counts as starting anew in each later hour that it reaches, so
    hours don't depend on each other. Within an hour, starts and ends are
    added up by instant, then by minute; the running count of a minute begins
    with that of the minutes before it. No task holds more than a minute.
    """
    start, end, hour = F.col("session_start"), F.col("session_end"), F.col("hour_start")
    hours = F.sequence(bucket_start(start, 3600), bucket_start(end, 3600), F.expr("INTERVAL 1 HOUR"))
    reached = sessions.select(start, end, F.explode(hours).alias("hour_start"))
    event = lambda at, starts, ends: F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    ended = F.when(end < hour + F.expr("INTERVAL 1 HOUR"), event(end, 0, 1))
    events = (reached.select("hour_start", F.explode(F.array(event(F.greatest(start, hour), 1, 0), ended)).alias("e"))
              .where(F.col("e").isNotNull()).groupBy("hour_start", bucket_start(F.col("e.at"), 60).alias("minute"), "e.at")
              .agg(F.sum("e.starts").alias("starts"), F.sum("e.ends").alias("ends")))
    earlier = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (events.groupBy("hour_start", "minute").agg(F.sum(F.col("starts") - F.col("ends")).alias("net"))
               .select("minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before")))
    in_minute = Window.partitionBy("minute").orderBy("at")
    gone = F.coalesce(F.sum("ends").over(in_minute.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    present = F.col("before") + F.sum("starts").over(in_minute.rowsBetween(Window.unboundedPreceding, 0)) - gone
    counted = events.join(minutes, "minute").select("hour_start", "at", present.alias("listeners"))
    best = F.max(F.struct("listeners", (-F.unix_micros("at")).alias("sooner")))
    return (counted.groupBy("hour_start").agg(best.alias("best"))
            .select("hour_start", "best.listeners", F.timestamp_micros(-F.col("best.sooner")).alias("peak_at")))


def daily_sketches(listens: DataFrame) -> DataFrame:
    """``(day, sketch)``: a summary of each UTC day's distinct listeners, of
    some 16 KB however many there are. Tasks merge their own summaries first."""
    known = listens.where(F.col("username").isNotNull() & F.col("played_at").isNotNull())
    return known.groupBy(utc_date(F.col("played_at")).alias("day")).agg(F.hll_sketch_agg("username", F.lit(SKETCH_BITS)).alias("sketch"))


def listeners_between(sketches: DataFrame, first: date, last: date) -> DataFrame:
    """Distinct listeners of a span of days, both ends included, from one row a day."""
    span = sketches.where(F.col("day").between(F.lit(first), F.lit(last)))
    return span.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("listeners"))


def active_listeners(sketches: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Distinct listeners of every day, and of the ``week`` and ``month`` days
    that end with it, from one row a day. Days without plays are included."""
    low, high = sketches.agg(F.min("day")).scalar(), sketches.agg(F.max("day")).scalar()
    days = sketches.select(low.alias("low"), high.alias("high")).distinct().select(F.explode(F.sequence("low", "high")).alias("day"))
    reach = sketches.select("sketch", F.posexplode(F.sequence("day", F.least(F.date_add("day", month - 1), high))).alias("after", "day"))
    within = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("after") < n, F.col("sketch"))))
    counts = reach.groupBy("day").agg(within(1).alias("daily"), within(week).alias("weekly"), within(month).alias("monthly"))
    return days.join(counts, "day", "left").na.fill(0)
