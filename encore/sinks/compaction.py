"""Compaction of the event archive: many small files a day become few.

An archive is a folder with

- ``landed/archive_date=<day>``: objects as they were written, one per file,
- ``compacted/run=<run>/archive_date=<day>``: the same objects in large files,
- ``manifest/version=<n>``: which run holds each compacted day.

Readers follow the newest manifest, a single small file. Until it is there,
they read what they read before, so a stop at any step loses and doubles no
object; the next run starts anew. No file is changed or removed: landed files
of compacted days may be deleted once no reader uses an older manifest.
Objects are dated by when they are written, so a day that is over gets no more.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from encore.session import mounted_path
from encore.sources.lake import key_date, lake_events
from encore.sources.tables import read_if_written

OBJECT = "object_key STRING, last_modified TIMESTAMP, body STRING"
LANDED = f"{OBJECT}, archive_date DATE"
COMPACTED = f"{OBJECT}, run STRING, archive_date DATE"
MANIFEST = "archive_date DATE, run STRING, objects BIGINT, version INT"
EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def land_objects(objects: DataFrame, archive: str, objects_per_file: int = 1) -> None:
    """Add objects to an archive as they are written, by the date in their key.

    On a mounted disk, tasks write the files of single objects themselves:
    Hadoop's local file system starts two processes for each file.
    """
    dated = objects.select("object_key", "last_modified", "body", key_date(F.col("object_key")).alias("archive_date"))
    mounted = mounted_path(objects.sparkSession, archive)
    if mounted is None or objects_per_file != 1:
        (dated.write.mode("append").partitionBy("archive_date").options(**EXACT).option("maxRecordsPerFile", objects_per_file)
         .json(f"{archive}/landed"))
        return
    landing = uuid.uuid4().hex

    def put(rows: Iterable[Row]) -> None:
        task = TaskContext.get()
        for k, (day, text) in enumerate(rows):
            folder, name = f"{mounted}/landed/archive_date={day}", f"part-{task.partitionId():05}-{landing}-{k}.json"
            os.makedirs(folder, exist_ok=True)
            unfinished = f"{folder}/.{name}.{task.taskAttemptId()}"  # readers pass over hidden files
            with open(unfinished, "w", encoding="utf-8", newline="") as f:
                f.write(text + "\n")
            os.replace(unfinished, f"{folder}/{name}")

    os.makedirs(f"{mounted}/landed", exist_ok=True)
    text = F.to_json(F.struct("object_key", "last_modified", "body"), EXACT)
    dated.select(F.coalesce(F.col("archive_date").cast("string"), F.lit(NO_DATE)), text).foreachPartition(put)


def compact_archive(spark: SparkSession, archive: str, open_from: date | None = None,
                    after_step: Callable[[str], None] | None = None) -> list[date]:
    """Rewrite each closed day that isn't compacted yet as few large files.

    Days before ``open_from`` are closed; it defaults to the latest day of the
    archive. The new files are read back and must hold the same objects as
    the old ones, field for field, before the manifest names them.
    ``after_step`` runs after each of "write", "check" and "switch", for
    monitoring. Returns the days that were compacted.
    """
    step = after_step or (lambda name: None)
    known = {r.archive_date: r for r in _manifest(spark, archive).collect()}  # a row per day
    # Small files are slow to open, so those of days that aren't compacted are read once.
    pending = _landed(spark, archive, list(known)).where(F.col("archive_date").isNotNull()).persist()
    try:
        before = _digests(pending)
        latest = open_from or max(before, default=date.min)
        days = sorted(d for d in before if d < latest)
        if not days:
            return []
        run = uuid.uuid4().hex
        (pending.where(F.col("archive_date").isin(days)).hint("rebalance", "archive_date").write
         .partitionBy("archive_date").options(**EXACT).json(f"{archive}/compacted/run={run}"))
    finally:
        pending.unpersist()
    step("write")
    after = _digests(_compacted(spark, archive).where(F.col("run") == run))
    if after != {d: before[d] for d in days}:
        raise RuntimeError(f"run {run} does not hold the objects of its days; the archive is unchanged")
    step("check")
    version = max((r.version for r in known.values()), default=0) + 1
    rows = [(d, r.run, r.objects) for d, r in known.items()] + [(d, run, after[d][0]) for d in days]
    (spark.createDataFrame(rows, "archive_date DATE, run STRING, objects BIGINT").coalesce(1)
     .write.mode("error").json(f"{archive}/manifest/version={version}"))
    step("switch")
    return days


def archived_events(spark: SparkSession, archive: str) -> DataFrame:
    """Every object of the archive as an event, and whether its day is compacted."""
    manifest = _manifest(spark, archive).collect()  # a row per day
    days, runs = [r.archive_date for r in manifest], sorted({r.run for r in manifest})
    of_day = F.concat_ws("/", "run", F.col("archive_date").cast("string")).isin([f"{r.run}/{r.archive_date}" for r in manifest])
    compacted = _compacted(spark, archive).where(F.col("run").isin(runs) & F.col("archive_date").isin(days) & of_day)
    open_days = _landed(spark, archive, days)
    events = lambda rows, done: lake_events(rows).select(
        "object_key", F.col("path_date").alias("archive_date"), F.lit(done).alias("compacted"), "event_id", "processed_at",
        "artist", "track", "playcount", "latency_ms")
    return events(compacted, True).unionByName(events(open_days, False))


def _landed(spark: SparkSession, archive: str, without: list[date]) -> DataFrame:
    """Landed objects of all days but some, and those without a date.

    On a mounted disk, tasks list and open the files: the driver then knows
    only the days, and the number of tasks doesn't grow with that of files.
    """
    mounted = mounted_path(spark, archive)
    if mounted is None:
        landed = spark.read.schema(LANDED).options(**EXACT).json(f"{archive}/landed")
        return landed.where(F.col("archive_date").isNull() | ~F.col("archive_date").isin(without))
    skipped = {f"archive_date={d}" for d in without}
    folders = [(f"{mounted}/landed/{name}",) for name in os.listdir(f"{mounted}/landed")
               if name.startswith("archive_date=") and name not in skipped]
    tasks = max(1, min(len(folders), spark.sparkContext.defaultParallelism))
    days = spark.createDataFrame(folders, "folder STRING").repartition(tasks)
    files = days.select("folder", F.explode(F.udf(_file_names, "array<string>", useArrow=False)("folder")).alias("name"))
    texts = files.repartition("folder", "name").select(
        F.regexp_extract("folder", "archive_date=(.*)$", 1).try_cast("date").alias("archive_date"),
        F.explode(F.udf(_lines, "array<string>", useArrow=False)(F.concat_ws("/", "folder", "name"))).alias("line"))
    return texts.select("archive_date", F.inline(F.array(F.from_json("line", OBJECT, EXACT)))).select(
        "object_key", "last_modified", "body", "archive_date")


def _file_names(folder: str) -> list[str]:
    return [name for name in os.listdir(folder) if not name.startswith((".", "_"))]


def _lines(path: str) -> list[str]:
    with open(path, encoding="utf-8", newline="\n") as f:
        return f.readlines()


def _compacted(spark: SparkSession, archive: str) -> DataFrame:
    return read_if_written(spark, f"{archive}/compacted", COMPACTED, fmt="json", **EXACT)


def _manifest(spark: SparkSession, archive: str) -> DataFrame:
    """The newest manifest; no rows if there is none."""
    versions = read_if_written(spark, f"{archive}/manifest", MANIFEST, fmt="json")
    return versions.where(F.col("version") == versions.agg(F.max("version")).scalar())


def _digests(objects: DataFrame) -> dict[date, tuple]:
    """Number of objects of each day, and a checksum of all their fields."""
    field_sum = F.sum(F.xxhash64("object_key", "last_modified", "body").cast("decimal(38,0)"))
    rows = objects.groupBy("archive_date").agg(F.count(F.lit(1)).alias("n"), field_sum.alias("digest")).collect()
    return {r.archive_date: (r.n, r.digest) for r in rows}
