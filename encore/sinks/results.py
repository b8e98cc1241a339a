"""Saved leaderboards: header CSV folders, and the serving-side reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ranking import top_k
from encore.sources.listens import CSV_OPTIONS


def write_boards(boards: DataFrame, path: str) -> None:
    """Overwrite one header CSV folder per board (``<path>/board=<board>``),
    rows in rank order, so part files concatenate into the sorted board."""
    (boards.orderBy("board", "rank").select("board", "name", "listen_count")
     .write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("board").csv(path))


def write_result(df: DataFrame, path: str) -> None:
    """Overwrite a header CSV folder with ``df`` as it is ordered."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_result(spark: SparkSession, path: str, key: str = "artist", k: int = 10) -> DataFrame:
    """Top ``k`` rows of a saved leaderboard folder.

    Reads every ``*.csv`` part file, skips lines without exactly two fields
    or without an integer count, and sorts again, since a part file holds
    only a slice of the board. Fails when the folder has no CSV file.
    """
    df = (spark.read.schema(f"`{key}` STRING, listen_count BIGINT")
          .options(**CSV_OPTIONS).option("multiLine", "true")
          .option("mode", "DROPMALFORMED").option("pathGlobFilter", "*.csv")
          .csv(path))
    if not df.inputFiles():
        raise FileNotFoundError(f"no CSV file under {path}")
    df = df.where(F.col("listen_count").isNotNull())
    order = [F.col("listen_count").desc(), F.col(key).asc_nulls_last()]
    return top_k(df, order, k).select(F.col("rank").cast("int").alias("rank"), key, "listen_count")
