"""Tables stored as ``<folder>/<name>.parquet``, read in batch or as a stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from encore.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one table. Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a stream with its fixed schema.

    The file source watches ``<name>.parquet``, a file or a folder of part
    files, and any later ``<name>*.parquet`` landed beside it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def read_if_written(spark: SparkSession, path: str, schema: str | StructType, base: str | None = None,
                    fmt: str = "parquet", **options: str) -> DataFrame:
    """A folder that a job writes later on: no rows if it does not exist yet.
    Any other failure to read it is raised. ``path`` may name some partitions
    of the table at ``base``."""
    reader = spark.read.format(fmt).schema(schema).options(**options)
    try:
        return (reader.option("basePath", base) if base else reader).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
