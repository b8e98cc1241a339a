"""Near-duplicate vectors by spherical k-means cells."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components, merge_labels
from encore.session import ensure_checkpoint_dir

SAMPLE_ROWS = 50_000  # vectors that the cells are fitted on, at most
MOST_CELLS = 16_384
CELLS_EACH = 3  # cells that a vector joins; two vectors meet if they share one
BLOCK_ROWS = 4_096  # larger cells are compared in blocks of about this size
STRIP = 256


def unit_rows(vectors: pd.Series, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors at length 1 in double precision, and which rows had any length
    and no null or non-finite component."""
    good = vectors.map(lambda v: v is not None and len(v) == size).to_numpy(bool)
    rows = np.zeros((len(vectors), size))
    if good.any():
        rows[good] = np.stack([np.asarray(v, np.float64) for v in vectors[good]])
    rows[~np.isfinite(rows).all(axis=1)] = 0
    norm = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norm > 0, norm, 1), norm[:, 0] > 0


def apart(rows: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Directions of unit rows once the direction they share is taken away."""
    rest = rows - shared
    norm = np.linalg.norm(rest, axis=1, keepdims=True)
    return rest / np.where(norm > 0, norm, 1)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 8, seed: int = 11) -> np.ndarray:
    """Unit centres that rows are most similar to; an empty cell restarts at
    a random row."""
    draw = np.random.default_rng(seed)
    centres = rows[draw.choice(len(rows), cells, replace=len(rows) < cells)]
    for _ in range(rounds):
        home = np.concatenate([(rows[at:at + 4096] @ centres.T).argmax(axis=1) for at in range(0, len(rows), 4096)])
        order = np.argsort(home, kind="stable")
        filled, first = np.unique(home[order], return_index=True)
        centres = rows[draw.choice(len(rows), cells)]
        centres[filled] = np.add.reduceat(rows[order], first)
        norm = np.linalg.norm(centres, axis=1, keepdims=True)
        centres = centres / np.where(norm > 0, norm, 1)
    return centres


def closest_rows(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the row most similar to each centre."""
    return np.concatenate([(centres[at:at + STRIP] @ rows.T).argmax(axis=1) for at in range(0, len(centres), STRIP)])


def merged_cells(middles: np.ndarray, least: float) -> np.ndarray:
    """The cell of each centre, numbered from 0, given the vector in its middle.

    Centres whose middles lie within twice the angle of a link share a cell, as
    a dense group has many centres and links between the vectors of any two
    neighbouring ones. Centres themselves would seem closer than they are: a
    mean loses what sets its vectors apart and keeps what all vectors share."""
    near, labels = 2 * max(least, 0.0) ** 2 - 1, np.arange(len(middles))
    for at in range(0, len(middles), STRIP):
        i, j = np.nonzero(middles[at:at + STRIP] @ middles.T >= near)
        labels = merge_labels(labels, i + at, j)
    return np.unique(labels, return_inverse=True)[1]


def count_links(rows: np.ndarray, weights: np.ndarray, cells: np.ndarray, blocks: np.ndarray, pair: tuple[int, int, int],
                least: float) -> tuple[np.ndarray, np.ndarray]:
    """Weight linked to each row within one pair of blocks of a cell, and
    group labels. Vectors that share several cells are counted in the first."""
    cell, low, high = pair
    links, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
    left, right = np.nonzero(blocks == low)[0], np.nonzero(blocks == high)[0]
    for at in range(0, len(left), STRIP):
        strip = left[at:at + STRIP]
        i, j = np.nonzero(rows[strip] @ rows[right].T >= least)
        i, j = strip[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        shared = np.where((cells[i][:, :, None] == cells[j][:, None, :]).any(axis=2), cells[i], np.iinfo(np.int64).max)
        own = shared.min(axis=1, initial=np.iinfo(np.int64).max) == cell
        i, j = i[own], j[own]
        links += np.bincount(i, weights[j], len(rows)).astype(np.int64) + np.bincount(j, weights[i], len(rows)).astype(np.int64)
        labels = merge_labels(labels, i, j)
    return links, labels


def vector_groups(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors``.

    Two vectors are linked if their cosine is at least ``least``.
    ``component_id`` is the smallest id reachable by links, and the vector
    with that id is kept. A vector that is null, zero, of another size than
    the most common one, or holds a null or non-finite component links with
    nothing. Rows that repeat an id are compared like others.

    Equal vectors are reduced to one with a weight. Each then joins the
    ``CELLS_EACH`` cells with the most similar centres and is compared within
    them; none below ``least`` is ever linked, and a pair is missed only if it
    shares no cell. There are about as many centres as a centre has vectors.
    They are fitted to what is left of vectors without their common mean, which
    leaves distances as they are, so vectors that all lean one way still spread.
    Those close enough for links across share a cell, so that a dense group is
    compared in full. Large cells are split into pairs of blocks, so no task
    holds a whole one.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    every = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"))
    sizes = every.where("v IS NOT NULL").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 0
    distinct = (every.where(F.size("v") == size).groupBy("v")
                .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight")).where("first IS NOT NULL").checkpoint())
    count = distinct.count()
    cells = min(MOST_CELLS, max(1, math.isqrt(count)))
    share = int(min(1.0, SAMPLE_ROWS / max(1, count)) * 1_000_000)
    sample, usable = unit_rows(distinct.where(F.pmod(F.xxhash64("first"), F.lit(1_000_000)) < share)
                               .orderBy("first").select("v").toPandas()["v"], size)
    alone = every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not usable.any():
        return alone
    sample = sample[usable]
    shared = sample.mean(axis=0) if len(sample) > 1 else np.zeros(size)
    fitted = spherical_kmeans(apart(sample, shared), cells)
    cell = merged_cells(sample[closest_rows(apart(sample, shared), fitted)], least)
    order = np.argsort(cell, kind="stable")
    first = np.unique(cell[order], return_index=True)[1]
    centres = spark.sparkContext.broadcast(fitted[order])
    each = min(CELLS_EACH, len(first))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, good = unit_rows(batch["v"], size)
            alike = np.maximum.reduceat(apart(rows, shared) @ centres.value.T, first, axis=1)
            near = np.argpartition(-alike, each - 1, axis=1)[:, :each] if len(rows) else np.zeros((0, each))
            yield batch.assign(cells=list(near.astype(np.int64)))[good]

    placed = (distinct.mapInPandas(assign, "v array<float>, first long, weight long, cells array<long>")
              .withColumn("cell", F.explode("cells")).checkpoint())
    # One row per cell, of which there are MOST_CELLS at most.
    blocks = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    paired = (placed.join(F.broadcast(blocks), "cell")
              .withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first", ignore_index=True)
        units, _ = unit_rows(rows["v"], size)
        ids = rows["first"].to_numpy()
        links, labels = count_links(units, rows["weight"].to_numpy(), np.stack(rows["cells"]), rows["block"].to_numpy(),
                                    tuple(map(int, key)), least)
        found = links > 0
        return pd.DataFrame({"a": ids[found], "b": ids[labels[found]], "links": links[found]})

    found = paired.groupBy("cell", "low", "high").applyInPandas(compare, "a long, b long, links long").checkpoint()
    groups = connected_components(found)
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    # Which vectors can link at all is known from the cells they were given.
    classes = (placed.where(F.col("cell") == F.col("cells")[0]).select("v", "first", "weight")
               .join(links, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("node"), "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "first").alias("component")))
    return every.join(classes, "v", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"))
