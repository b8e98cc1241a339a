"""Exact duplicate texts by composable polynomial fingerprints."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

CHUNK = 1_024  # bytes hashed together
MODULI = (2_147_483_647, 2_147_483_629)  # the two largest primes below 2**31
BASES = (1_103_515_245, 69_069_069)
BATCH_BYTES = 4_000_000
PIECE_CHARS = 1_000_000  # characters compared at once


@cache
def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    out = [1]
    for _ in range(count - 1):
        out.append(out[-1] * base % modulus)
    return np.array(out, np.int64)


def polynomial_hashes(texts: list[bytes], moduli: tuple[int, int] = MODULI) -> np.ndarray:
    """One 62-bit fingerprint per text: its bytes as the coefficients of a
    polynomial, taken at two points.

    All chunks of all texts are hashed independently in one matrix product
    (exact: every sum stays below 2**53). The hash of a longer text is the
    sum of its chunks' hashes, each times the base to the power of the bytes
    that follow it. Leading zero bytes change nothing, so texts are padded
    in front, and callers compare lengths as well.
    """
    padded = [b"\0" * (-len(t) % CHUNK if t else CHUNK) + t for t in texts]
    chunks = np.array([len(t) // CHUNK for t in padded])
    first = np.concatenate([[0], np.cumsum(chunks)[:-1]])
    after = np.repeat(first + chunks, chunks) - 1 - np.arange(chunks.sum())  # chunks that follow
    data = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, CHUNK).astype(np.float64)
    out = np.zeros(len(texts), np.int64)
    for base, modulus in zip(BASES, moduli, strict=True):
        powers = _powers(base % modulus, modulus, CHUNK + 1)
        hashes = (data @ powers[CHUNK - 1::-1].astype(np.float64)).astype(np.int64) % modulus
        shift = _powers(int(powers[CHUNK]), modulus, 1 << int(chunks.max()).bit_length())
        out = (out << 31) | np.add.reduceat(hashes * shift[after] % modulus, first) % modulus
    return out


def polynomial_fingerprint(text: Column, moduli: tuple[int, int] = MODULI) -> Column:
    """``polynomial_hashes`` of a text's UTF-8 bytes as a column."""
    @F.pandas_udf("long")
    def udf(texts: pd.Series) -> pd.Series:
        out, batch, size = [np.zeros(0, np.int64)], [], 0
        for t in texts:
            batch.append(t.encode("utf-8", "surrogatepass"))
            size += len(batch[-1])
            if size > BATCH_BYTES:
                out.append(polynomial_hashes(batch, moduli))
                batch, size = [], 0
        if batch:
            out.append(polynomial_hashes(batch, moduli))
        return pd.Series(np.concatenate(out))

    return udf(text)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 moduli: tuple[int, int] = MODULI) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` per row of ``docs``.

    Rows with equal texts form a group, of which the row with the largest id
    stays. A null text counts as empty. A null id is smaller than any other;
    in a group of null ids ``keep_id`` is null and ``kept`` is true. Rows
    that repeat an id with the same text are counted apart and stay or go
    together.

    Groups come from equal fingerprints and lengths. Their texts are then
    compared piece by piece: each task reduces equal pieces to one before
    the shuffle, so a text with very many copies is sent once per task.
    Should two texts share a fingerprint, their SHA-256 tells them apart.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = ["fingerprint", "n_bytes"]
    hashed = text.select("doc_id", "text", polynomial_fingerprint(F.col("text"), moduli).alias("fingerprint"),
                         F.octet_length("text").alias("n_bytes"))
    facts = hashed.select("doc_id", *key, F.sha2("text", 256).alias("text_sha256")).checkpoint()
    last = F.floor(F.greatest(F.length("text") - 1, F.lit(0)) / PIECE_CHARS).cast("int")
    pieces = hashed.select(*key, "text", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        *key, "piece", F.substring("text", F.col("piece") * PIECE_CHARS + 1, F.lit(PIECE_CHARS)).alias("part"))
    clashes = (pieces.groupBy(*key, "piece").agg(F.count_distinct("part").alias("parts")).where("parts > 1")
               .select(*key, F.lit(True).alias("clash")).distinct().checkpoint())
    if clashes.isEmpty():  # then no join keeps the groups from being counted within tasks first
        facts = facts.withColumn("tie", F.lit(""))
    else:
        facts = facts.join(clashes, key, "left").withColumn("tie", F.when(F.col("clash"), F.col("text_sha256")).otherwise(""))
    groups = facts.groupBy(*key, "tie").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return facts.join(groups, [*key, "tie"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
