"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one reads it. All but the last return the columns of
the documents table. Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import credentials, exact, packing, queries, simhash, toxicity
from encore.session import scratch_path
from encore.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic passages. A null or empty text is not toxic."""
    score = toxicity.toxicity(F.col("text"), queries.toxicity_model(spark, sf_dir))
    return docs.where(score < queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text, the one with the largest id. Rows
    with a null id can't be told apart and stay."""
    return _without(docs, exact.exact_groups(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar fingerprints, the one with the
    smallest id. Rows with a null id stay."""
    return _without(docs, simhash.simhash_groups(docs, bits=3, shingle=3).where("doc_id <> component_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark and
    ``n_chars`` counted anew where the text changed."""
    clean = docs.select(F.struct("*").alias("doc"), credentials.without_secrets(F.col("text")).alias("clean"))
    changed = F.col("clean") != F.col("doc.text")
    return clean.select(*[
        F.col("clean").alias("text") if name == "text"
        else F.when(changed, F.length("clean")).otherwise(F.col("doc.n_chars")).cast(kind).alias(name) if name == "n_chars"
        else F.col(f"doc.`{name}`") for name, kind in docs.dtypes])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    pieces = packing.token_pieces(docs, queries.tokenizer_file(queries.WORD_TOKENIZER))
    return packing.placed(pieces, packing.group_count(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``sf_dir``. Each stage's rows
    are kept under the shared folder of this run."""
    folder, docs = scratch_path(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
