"""Near-duplicate texts by SimHash fingerprints and vantage-point partitioning."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components, merge_labels
from encore.session import ensure_checkpoint_dir

HASH_SEED = 42
HALF_BITS = 32
LEAF_ROWS = 2_000  # fingerprints a shard should hold on average
BRUTE_ROWS = 4_096  # compare all fingerprints of a branch from here on
BLOCK_CELLS = 4_000_000  # distances held at once


def _fingerprint(text: str, shingle: int) -> int:
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    parts = [words[i:len(words) - shingle + 1 + i] for i in range(shingle)] if len(words) > shingle else [words]
    shingles = map(b" ".join, zip(*parts)) if len(parts) == shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text as a BIGINT.

    Shingles are runs of ``shingle`` words, repeats included; a shorter text
    is one shingle, and a null text or one without words gives 0. A bit is
    set if more than half of the shingles' hashes have it.
    """
    @F.pandas_udf("long")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) if t else 0 for t in texts], dtype="int64")

    return udf(text)


def near_pairs(points: np.ndarray, bits: int) -> np.ndarray:
    """Group labels (smallest index) of fingerprints joined by chains of
    pairs at most ``bits`` apart.

    A vantage-point tree: a branch is split at the median distance to one
    of its points. By the triangle inequality two points on different sides
    can be within ``bits`` only if the outer one is at most ``bits`` beyond
    the median, so the inner side takes those too and the sides need no
    further comparison. A split that spares little is not followed.
    """
    labels = np.arange(len(points))
    branches = [labels.copy()]
    while branches:
        rows = branches.pop()
        if len(rows) > BRUTE_ROWS:
            far = np.bitwise_count(points[rows] ^ points[rows[len(rows) // 2]]).astype(np.int64)
            middle = int(np.median(far))
            inner, outer = rows[far <= middle + bits], rows[far > middle]
            if max(len(inner), len(outer)) < 0.9 * len(rows):
                branches += [inner, outer]
                continue
        step = max(1, BLOCK_CELLS // max(1, len(rows)))
        for at in range(0, len(rows), step):
            i, j = np.nonzero(np.bitwise_count(points[rows[at:at + step], None] ^ points[None, rows[at:]]) <= bits)
            labels = merge_labels(labels, rows[at + i], rows[at + j])
    return labels


def _shards(fingerprint: Column, levels: int, reach: int) -> Column:
    """Shards of a fingerprint, as an array of keys.

    Two fingerprints within ``bits`` differ by at most ``reach = bits // 2``
    in one of their halves. Each half is placed by its distances to
    ``levels`` vantage points: inside or outside the ball that holds half of
    all points. One that lies outside by no more than ``reach`` also joins
    the inside, so every such pair shares a shard.
    """
    draw = random.Random(HASH_SEED)
    keys = []
    for half, value in enumerate((fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, HALF_BITS))):
        far = [F.bit_count(value.bitwiseXOR(F.lit(draw.getrandbits(HALF_BITS)))) for _ in range(levels)]
        home = F.lit(half << levels).cast("long")
        for k, d in enumerate(far):
            home = home + F.when(d > HALF_BITS // 2, F.lit(1 << k)).otherwise(F.lit(0))
        edges = F.filter(F.array(*[F.when((d > HALF_BITS // 2) & (d <= HALF_BITS // 2 + reach), F.lit(1 << k).cast("long"))
                                   for k, d in enumerate(far)]), lambda x: x.isNotNull())
        keys.append(F.aggregate(edges, F.array(home),
                                lambda found, bit: F.concat(found, F.transform(found, lambda key: key - bit)))
                    if levels else F.array(home))
    return F.concat(*keys)


def simhash_groups(docs: DataFrame, bits: int = 3, shingle: int = 3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Fingerprints within ``bits`` differing bits are linked, and
    ``component_id`` is the smallest id reachable through links. Equal
    fingerprints are reduced to one before any comparison, so copies cost
    one shuffled row per task. Repeated ids are compared like other rows; a
    null id takes the component of its group, or null if no other row is in
    it. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    levels = max(0, (distinct.count() // LEAF_ROWS).bit_length())

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fingerprint"].to_numpy()
        labels = near_pairs(points.view(np.uint64), bits)
        moved = labels != np.arange(len(labels))
        return pd.DataFrame({"a": points[moved], "b": points[labels[moved]]})

    links = (distinct.select("fingerprint", F.explode(_shards(F.col("fingerprint"), levels, bits // 2)).alias("shard"))
             .groupBy("shard").applyInPandas(link, "a long, b long"))
    linked = connected_components(links)
    first = (distinct.join(linked, distinct["fingerprint"] == linked["node"], "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")).checkpoint())
    smallest = first.groupBy("group").agg(F.min("first").alias("component_id"))
    of = first.join(smallest, "group").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")
