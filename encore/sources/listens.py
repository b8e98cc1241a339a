"""The listen history: header CSV exports or Parquet, with checked columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import read_table

REQUIRED = ["Artist", "Track", "Album"]

# CSV options for an exact round trip of text: quotes escaped by doubling,
# no trimming, an explicit null marker and values that may hold newlines.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def require_columns(df: DataFrame, names=REQUIRED) -> DataFrame:
    """Fail on the first missing column, listing those present. Case-sensitive;
    looks at the schema only, so no job starts."""
    present = df.columns
    for name in names:
        if name not in present:
            raise ValueError(f"missing column {name!r}; available columns: {present}")
    return df


def to_listens(df: DataFrame) -> DataFrame:
    """Checked listen rows with lower-case column names and unchanged values."""
    require_columns(df)
    renamed = [F.col(f"`{c}`").alias(c.lower()) for c in df.columns]
    return df.select(*renamed)


def read_listens(spark: SparkSession, path: str, fmt: str = "parquet",
                 infer: bool = False) -> DataFrame:
    """Scan a listen history. ``fmt='csv'`` reads a header CSV export; types
    are inferred only when asked, since inference is an extra pass."""
    if fmt == "csv":
        raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
               .option("inferSchema", str(infer).lower()).csv(path))
    else:
        raw = spark.read.format(fmt).load(path)
    return to_listens(raw)


def listens_table(spark: SparkSession, folder: str) -> DataFrame:
    """Checked listen rows with lower-case names from ``<folder>/listens``."""
    return to_listens(read_table(spark, folder, "listens"))
