"""Artist names that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misspelled_artists(clean: DataFrame) -> DataFrame:
    """Pairs of artists whose lower-case names are one edit apart, the one
    with fewer plays first; on a tie the name that sorts first is the likelier.

    Names meet through an index of deletions: two names of one length that
    differ in one place agree once that place is deleted in both, and a name
    equals a longer one without its extra character. So each name has as many
    keys as characters, and no two names are compared without sharing one.
    The keys are hashes; the distance of each pair that meets is then checked.
    """
    names = (clean.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
             .withColumn("name", F.lower("artist")))
    size = F.length("name")
    rest = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size))
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    whole = F.array(F.xxhash64(F.lit(0), "name"))
    replaced = names.select("*", F.explode(F.transform(places, lambda i: F.xxhash64(i, rest(i)))).alias("key"))
    shorter = names.select("*", F.explode(whole).alias("key"))
    longer = names.select("*", F.explode(F.array_distinct(F.transform(places, lambda i: F.xxhash64(F.lit(0), rest(i))))).alias("key"))
    side = lambda rows, n: rows.select("key", F.struct("artist", "plays", "name").alias(n))
    met = (side(replaced, "a").join(side(replaced, "b"), "key").where("a.name < b.name")
           .unionByName(side(shorter, "a").join(side(longer, "b"), "key")).select("a", "b").distinct()
           .where(F.levenshtein(F.col("a.name"), F.col("b.name")) == 1))
    first = (F.col("a.plays") > F.col("b.plays")) | (F.col("a.plays") == F.col("b.plays")) & (F.col("a.name") < F.col("b.name"))
    return (met.select(F.when(first, F.col("b")).otherwise(F.col("a")).alias("error"), F.when(first, F.col("a")).otherwise(F.col("b")).alias("likely"))
            .select("error.artist", F.col("likely.artist").alias("likely_artist"), "error.plays", F.col("likely.plays").alias("likely_plays")))
