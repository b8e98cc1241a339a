"""Artists whose listeners overlap, and what that suggests to each listener.

Artists are numbered in order of name and dealt into blocks. Each pair of
blocks has a table of counts of a fixed size, which one task fills from the
listeners that play artists of both. So pairs are never written out: a task
passes on only the nearest few of each artist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import complete_rank, top_k_per_group

BLOCK = 1_000  # artists on either side of one table of counts
NEIGHBOURS = 50
PLAYED_PER_GROUP = 200_000  # artists of all listeners that one task recommends to
ARROW_PAIRS = pa.schema({"number": pa.int32(), "similar": pa.int32(), "shared_listeners": pa.int64(), "score": pa.float64()})
PAIRS = "number int, similar int, shared_listeners long, score double"


def artist_listeners(listens: DataFrame) -> DataFrame:
    """Distinct (username, artist) without nulls."""
    return listens.where(F.col("username").isNotNull() & F.col("artist").isNotNull()).select("username", "artist").distinct()


def numbered_listeners(played: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(artist, number, listeners)``, numbered from 0 in order of name, and
    ``(username, numbers)``, the artists of each listener. ``played`` holds
    distinct (username, artist); it is read once for each of the two."""
    ranked = complete_rank(played.select("artist").distinct(), [F.asc("artist")], rank_col="number").withColumn("number", F.col("number") - 1)
    listeners = (played.join(ranked, "artist").groupBy("username").agg(F.collect_list("number").alias("numbers"))).checkpoint()
    sizes = listeners.select(F.explode("numbers").alias("number")).groupBy("number").agg(F.count(F.lit(1)).cast("int").alias("listeners"))
    return ranked.join(sizes, "number").select("artist", "number", "listeners").checkpoint(), listeners


def _block_pairs(listeners: DataFrame, names: DataFrame, blocks: int) -> DataFrame:
    """Rows ``(low, high, left, right, sizes)`` for each pair of blocks: the
    places in either block of the artists that a listener plays, and, where
    ``sizes`` is true, how many listeners each artist of one block has."""
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    dealt = lambda b: F.transform(F.filter("numbers", lambda n: n % blocks == b), lambda n: F.floor(n / blocks).cast("int"))
    own = listeners.select(F.transform(every, dealt).alias("dealt"))
    held = own.select("dealt", F.filter(every, lambda b: F.size(F.get("dealt", b)) > 0).alias("held"))
    lists = (held.select("dealt", "held", F.explode("held").alias("low"))
             .select("dealt", "low", F.explode(F.filter("held", lambda b: b >= F.col("low"))).alias("high"))
             .select("low", "high", F.get("dealt", F.col("low")).alias("left"), F.get("dealt", F.col("high")).alias("right"), F.lit(False).alias("sizes")))
    sizes = (names.groupBy((F.col("number") % blocks).alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct("number", "listeners")))["listeners"].alias("n"))
             .select("block", "n", F.explode(every).alias("other")))
    none = F.lit(None).cast("array<int>")
    side = lambda low, high, left, right: F.struct(F.col(low).alias("low"), F.col(high).alias("high"), left.alias("left"), right.alias("right"))
    lower, upper = side("block", "other", F.col("n"), none), side("other", "block", none, F.col("n"))
    facts = sizes.select(F.explode(F.filter(F.array(lower, upper), lambda s: s["low"] <= s["high"])).alias("s")).select("s.*", F.lit(True).alias("sizes"))
    return lists.unionByName(facts)


def _add_shared(shared: np.ndarray, left: pa.ListArray, right: pa.ListArray, many: int = 500, rows: int = 2_000) -> None:
    """Count each listener's pairs of places. A listener with ``many`` pairs
    or more costs less as a row of a matrix product than pair by pair."""
    n, m = (side.value_lengths().to_numpy().astype(np.int64) for side in (left, right))
    places, others = left.flatten().to_numpy(), right.flatten().to_numpy()
    width, end = len(shared), np.cumsum(m)
    dense = n * m >= many
    of_dense = np.flatnonzero(dense)
    for part in (of_dense[k:k + rows] for k in range(0, len(of_dense), rows)):
        tables = []
        for lengths, values in ((n, places), (m, others)):
            taken = np.zeros(len(n), bool)
            taken[part] = True
            tables.append(np.zeros((len(part), width), np.float32))
            tables[-1][np.repeat(np.arange(len(part)), lengths[part]), values[np.repeat(taken, lengths)]] = 1
        shared += (tables[0].T @ tables[1]).astype(np.int32)
    few = np.repeat(~dense, n)
    times = np.repeat(m, n)[few]  # each place on the left meets all of that listener's on the right
    if times.sum():
        first = np.repeat(end - m, n)[few] - (np.cumsum(times) - times)
        pairs = np.repeat(places[few].astype(np.int64) * width, times) + others[np.arange(times.sum()) + np.repeat(first, times)]
        shared += np.bincount(pairs, minlength=width * width).reshape(width, width).astype(np.int32)


def _compare_blocks(listeners: DataFrame, names: DataFrame, block: int, pick: Callable) -> DataFrame:
    """The pairs of artists that ``pick(shared, n, m)`` takes from the table of
    each pair of blocks, from the side of either block. ``n`` and ``m`` are the
    numbers of listeners of the artists in its rows and columns."""
    count = names.count()
    blocks = max(1, -(-count // block))
    width = -(-count // blocks)

    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (k.as_py() for k in key)
        shared, n, m = np.zeros((width, width), np.int32), None, None
        for batch in batches:
            sizes = batch.column("sizes").to_numpy(zero_copy_only=False)
            for row in batch.filter(pa.array(sizes)).to_pylist():
                n = n if row["left"] is None else np.array(row["left"])
                m = m if row["right"] is None else np.array(row["right"])
            lists = batch.filter(pa.array(~sizes))
            for k in range(0, len(lists), 1_000):
                _add_shared(shared, *(lists.column(c).slice(k, 1_000) for c in ("left", "right")))
        shared = shared[:len(n), :len(m)]
        if low == high:
            np.fill_diagonal(shared, 0)
        for table, a, b, own, other in ((shared, n, m, low, high), (shared.T, m, n, high, low))[:1 if low == high else 2]:
            rows, columns, score = pick(table, a, b)
            found = [rows * blocks + own, columns * blocks + other, table[rows, columns], score]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(found, ARROW_PAIRS)], schema=ARROW_PAIRS)

    return _block_pairs(listeners, names, blocks).groupBy("low", "high").applyInArrow(compare, PAIRS)


def shared_listeners(played: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(artist, similar_artist, shared_listeners)`` for each pair of artists
    with a common listener, once and in order of name. ``played`` holds
    distinct (username, artist)."""
    def every(shared, n, m):
        rows, columns = np.nonzero(shared)
        return rows, columns, np.zeros(len(rows))

    names, listeners = numbered_listeners(played)
    pairs = _compare_blocks(listeners, names, block, every).where("number < similar")
    return _named(pairs, names).select("artist", "similar_artist", "shared_listeners")


def _named(pairs: DataFrame, names: DataFrame) -> DataFrame:
    other = names.select(F.col("artist").alias("similar_artist"), F.col("number").alias("similar"))
    return pairs.join(names.select("artist", "number"), "number").join(other, "similar")


def nearest_artists(listeners: DataFrame, names: DataFrame, k: int, measure: Callable, block: int = BLOCK) -> DataFrame:
    """``(number, similar, shared_listeners, score, rank)``: for each artist the
    ``k`` others with the highest ``measure(shared, n, m)``, where ``n`` and
    ``m`` count the listeners of the artist and of the other. Of equal ones,
    those with more shared listeners come first, then by name."""
    def best(shared, n, m):
        score = measure(shared, n[:, None], m[None, :])
        wanted = shared > 0
        if score.shape[1] > k:
            wanted &= score >= np.partition(score, -k, axis=1)[:, [-k]]
        rows, columns = np.nonzero(wanted)
        order = np.lexsort((columns, -shared[rows, columns], -score[rows, columns], rows))
        rows, columns = rows[order], columns[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        rows, columns = rows[first], columns[first]
        return rows, columns, score[rows, columns]

    order = [F.desc("score"), F.desc("shared_listeners"), F.asc("similar")]
    return top_k_per_group(_compare_blocks(listeners, names, block, best), ["number"], order, k)


def similar_artists(listens: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` artists whose listeners overlap most with each artist's own."""
    names, listeners = numbered_listeners(artist_listeners(listens))
    near = nearest_artists(listeners, names, k, lambda shared, n, m: shared / (n + m - shared), block)
    return _named(near, names).select(
        "artist", F.col("rank").cast("int").alias("rank"), "similar_artist", "shared_listeners", F.col("score").alias("similarity"))


def default_cutoff(listens: DataFrame) -> Column:
    """30 days before the latest play."""
    return listens.agg(F.max("played_at") - F.expr("INTERVAL 30 DAYS")).scalar()


def _instant(cutoff: datetime | None, listens: DataFrame) -> Column:
    return default_cutoff(listens) if cutoff is None else F.lit(cutoff)


def _by_popularity(listens: DataFrame) -> DataFrame:
    """``(artist, place)``: 1 for the artist with the most plays, each
    ``listen_id`` counted once."""
    plays = listens.groupBy("artist").agg(F.count_distinct("listen_id").alias("plays"))
    return complete_rank(plays, [F.desc("plays"), F.asc("artist")], rank_col="place").select("artist", "place")


def most_played_others(taken: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    """``(username, number, place)``: the ``k`` most played artists that are
    not among those ``taken`` by each listener.

    Of the first ``k + n`` places, a listener with ``n`` artists leaves at
    least ``k`` free, so only their own places are looked at.
    """
    own = taken.join(popular, "number").groupBy("username").agg(F.collect_set("place").alias("places"))
    free = F.array_except(F.sequence(F.lit(1), F.size("places") + k), F.col("places"))
    return own.select("username", F.explode(F.slice(free, 1, k)).alias("place")).join(popular, "place").select("username", "number", "place")


def _learn(listens: DataFrame, cutoff: datetime | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What is known from the plays before ``cutoff``: the numbered artists,
    the listeners with theirs, and ``(number, place)`` by popularity."""
    known = _known(listens, cutoff)
    names, listeners = numbered_listeners(artist_listeners(known))
    popular = _by_popularity(known).join(names, "artist").select("number", "place").checkpoint()
    return names, listeners, popular


def artist_recommendations(listens: DataFrame, cutoff: datetime | None = None, k: int = 10, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``k`` artists for each listener that they had not played before ``cutoff``.

    Learned from the plays before it. Each artist a listener played speaks
    for the ``neighbours`` artists that most of its listeners also play, with
    the share of them that do. Listeners for whom that gives fewer than ``k``
    artists get the most played of the others, with a score of 0.
    """
    names, listeners, popular = _learn(listens, cutoff)
    return _recommended(names, listeners, popular, k, neighbours).join(names, "number").select("username", "rank", "artist", "score")


def _recommended(names: DataFrame, listeners: DataFrame, popular: DataFrame, k: int, neighbours: int = NEIGHBOURS) -> DataFrame:
    near = nearest_artists(listeners, names, neighbours, lambda shared, n, m: shared / n).checkpoint()
    best = _suggested(listeners, near, names.agg(F.sum("listeners")).first()[0] or 0, k).checkpoint()
    full = best.groupBy("username").count().where(F.col("count") >= k)
    taken = _each(listeners.join(full, "username", "left_anti")).unionByName(best.join(full, "username", "left_anti").select("username", "number"))
    rest = most_played_others(taken, popular, k).select("username", "number", F.lit(0.0).alias("score"), "place")
    both = best.withColumn("place", F.lit(0)).unionByName(rest)
    return top_k_per_group(both, ["username"], [F.desc("score"), F.asc("place"), F.asc("number")], k).select(
        "username", F.col("rank").cast("int").alias("rank"), "number", "score")


def _each(listeners: DataFrame) -> DataFrame:
    return listeners.select("username", F.explode("numbers").alias("number"))


def _suggested(listeners: DataFrame, near: DataFrame, played: int, k: int) -> DataFrame:
    """``(username, number, score)``: the ``k`` artists that each listener's own
    speak for most. Listeners are dealt into groups, by how many artists they
    ``played`` in all, and each group gets the neighbours of its artists once."""
    groups = max(1, -(-played // PLAYED_PER_GROUP))
    dealt = listeners.withColumn("group", F.pmod(F.xxhash64("username"), F.lit(groups)))
    lists = near.groupBy("number").agg(F.collect_list(F.struct("similar", "score")).alias("near"))
    needed = dealt.select(F.col("group").alias("to"), F.explode("numbers").alias("number")).distinct().join(lists, "number")

    def suggest(near_lists: pa.Table, members: pa.Table) -> pa.Table:
        near_lists = near_lists.sort_by("number").combine_chunks()
        known, column = near_lists.column("number").to_numpy(), near_lists.column("near").combine_chunks()
        lengths, pairs = column.value_lengths().to_numpy(), column.flatten()
        similar, score = (pairs.field(c).to_numpy() for c in (0, 1))
        ends = np.cumsum(lengths)
        names, numbers, scores = [], [np.empty(0, np.int32)], [np.empty(0)]
        for name, own in zip(members.column("username"), members.column("numbers")):
            own = np.sort(own.values.to_numpy())
            at = np.flatnonzero(np.isin(known, own, assume_unique=True))
            n = lengths[at]
            taken = np.arange(n.sum()) + np.repeat(ends[at] - np.cumsum(n), n)
            others, place = np.unique(similar[taken], return_inverse=True)
            total = np.bincount(place, score[taken], len(others)).round(9)
            new = np.flatnonzero(np.isin(others, own, assume_unique=True, invert=True))
            new = new[np.lexsort((others[new], -total[new]))[:k]]
            names += [name.as_py()] * len(new)
            numbers.append(others[new])
            scores.append(total[new])
        return pa.table({"username": pa.array(names, pa.string()), "number": np.concatenate(numbers), "score": np.concatenate(scores)})

    return needed.groupBy("to").cogroup(dealt.groupBy("group")).applyInArrow(suggest, "username string, number int, score double")


def _known(listens: DataFrame, cutoff: datetime | None) -> DataFrame:
    return listens.where(F.col("username").isNotNull() & F.col("artist").isNotNull() & (F.col("played_at") < _instant(cutoff, listens)))


def recommendation_hits(listens: DataFrame, cutoff: datetime | None = None, k: int = 10) -> DataFrame:
    """``(method, listeners, hits)``: how many listeners later played an
    artist that they were recommended, beside what the most played artists
    that they hadn't heard would have reached."""
    names, listeners, popular = _learn(listens, cutoff)
    later = artist_listeners(listens.where(F.col("played_at") >= _instant(cutoff, listens))).withColumn("hit", F.lit(True))
    lists = (_recommended(names, listeners, popular, k).select(F.lit("own plays").alias("method"), "username", "number")
             .unionByName(most_played_others(_each(listeners), popular, k).select(F.lit("popularity").alias("method"), "username", "number")))
    return (lists.join(names, "number").join(later, ["username", "artist"], "left").groupBy("method", "username").agg(F.max("hit").alias("hit"))
            .groupBy("method").agg(F.count(F.lit(1)).alias("listeners"), F.count("hit").alias("hits")))
