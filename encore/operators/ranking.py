"""Ordering helpers: top-k with a rank column, and complete rankings that
never funnel a whole table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

_ID = "_encore_row_id"
_PART = "_encore_part"
_IDX = "_encore_idx"
_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank``.

    ``order`` must be a total order. Planned as ``TakeOrderedAndProject``:
    each task keeps its own k best rows and only those reach the final
    task, so no global sort happens.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group. Spark plans the filter on
    ``row_number`` as a group limit that also runs before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def complete_rank(df: DataFrame, order: Sequence[Column], within: str | None = None,
                  rank_col: str = "rank") -> DataFrame:
    """1-based position of every row in ``order`` (per value of ``within``).

    A window without a partition would sort the whole table in one task.
    Instead the rows are range-partitioned and sorted in parallel, each row
    gets its partition number and index, the table is checkpointed so those
    stay fixed, and a per-partition count (one row per partition and
    group, a size bounded by the partition count times the number of
    groups) gives each partition its offset. ``within`` must have few
    values, such as the three leaderboards.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = ([F.col(within).asc_nulls_last()] if within else []) + list(order)
    numbered = (df.orderBy(*keys)
                .withColumn(_ID, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col(_ID), _INDEX_BITS)
    idx = F.col(_ID).bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    numbered = numbered.withColumn(_PART, part).withColumn(_IDX, idx)
    group_cols = [within] if within else []
    stats = numbered.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_IDX).alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    on = [_PART] + group_cols
    joined = numbered.join(F.broadcast(stats), on=on, how="inner")
    ranked = joined.withColumn(
        rank_col, (F.col("_offset") + F.col(_IDX) - F.col("_first") + 1).cast("int"))
    return ranked.drop(_ID, _PART, _IDX, "_n", "_first", "_offset")
