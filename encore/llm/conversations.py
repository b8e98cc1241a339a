"""The prefix trie of conversations: which of them begin with the same turns."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
TURN_BYTES = 20  # of a path: half a SHA-256 of a turn's role and text, then its number of words
IDS_AT_ONCE = 4_096
NODES = ("key binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "parent_key binary, parent_conv_id long, shared boolean")


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as digests
    with word counts, so that no text is shuffled.

    A null turn number comes first and a null role or text is empty. Turns
    that share a number are ordered by their digests, whatever the order of
    the rows, and repeated rows are turns of their own. The digests of one
    conversation, 50 bytes a turn, must fit in a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 8, "0")
    each = conversations.select("conv_id", F.struct("turn", F.unhex(F.concat(digest, words)).alias("digest")).alias("t"))
    return each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select("conv_id", F.col("t.digest").alias("turns"))


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """A node of the compacted trie. It stands for the depths after its
    parent's up to ``depth``, on the path of any sequence that reaches it."""

    def __init__(self, keys: list[bytes], words: list[int], depth: int, parent: Node | None) -> None:
        self.keys, self.words, self.depth, self.parent = keys, words, depth, parent
        self.first, self.count = None, 0  # smallest id and number of the conversations that reach it
        self.children = self.leaves = self.saved = 0  # ``saved`` leaves out its own depths
        self.inner = self.before = self.shared = False


class PrefixTrie:
    """A z-fast trie: ``handles`` finds a node by the key of its path at the
    two-fattest of its depths, so a sequence of n turns finds its way in
    about log n steps. ``starts`` finds it by its first depth."""

    def __init__(self, root: bytes) -> None:
        self.root = Node([root], [0], 0, None)
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}
        self.starts: dict[bytes, Node] = {}

    def deepest(self, keys: list[bytes]) -> Node:
        """The deepest node whose whole path begins the sequence, by fat
        binary search."""
        found, low, high = self.root, 0, len(keys) - 1
        while low < high:
            middle = two_fattest(low, high)
            node = self.handles.get(keys[middle])
            if node is None:
                high = middle - 1
            elif node.depth < len(keys) and node.keys[node.depth] == keys[node.depth]:
                found, low = node, node.depth
            else:  # the sequence leaves on the way to this node
                return node.parent
        return found

    def insert(self, keys: list[bytes], words: list[int]) -> Node:
        """The node at which the sequence ends, made if there is none.
        ``keys`` has the key of each of its depths, the root's first."""
        top, size = self.deepest(keys), len(keys) - 1
        if top.depth == size:
            return top
        lower = self.starts.get(keys[top.depth + 1])
        if lower is not None:  # part its edge where the sequence leaves it
            reach = range(top.depth + 1, min(lower.depth, size) + 1)
            depth = top.depth + bisect_left(reach, True, key=lambda d: lower.keys[d] != keys[d])
            middle = self.add(lower.keys, lower.words, depth, top)
            lower.parent = middle
            self.register(lower)
            top = middle
        return top if top.depth == size else self.add(keys, words, size, top)

    def add(self, keys: list[bytes], words: list[int], depth: int, parent: Node) -> Node:
        node = Node(keys, words, depth, parent)
        self.nodes.append(node)
        self.register(node)
        return node

    def register(self, node: Node) -> None:
        above = node.parent.depth
        self.starts[node.keys[above + 1]] = self.handles[node.keys[two_fattest(above, node.depth)]] = node


def path_keys(path: bytes) -> tuple[list[bytes], list[int]]:
    """The key of each depth of a path, and the words of its last turn."""
    digest, keys, words = hashlib.md5(), [hashlib.md5().digest()], [0]
    for at in range(0, len(path), TURN_BYTES):
        turn = path[at:at + TURN_BYTES]
        digest.update(turn)
        keys.append(digest.digest())
        words.append(int.from_bytes(turn[-4:]))
    return keys, words


def trie_nodes(paths: list[bytes], firsts: list[int], counts: list[int], before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """Nodes of the trie of different ``paths``, one row per depth.

    The paths are one stretch of all paths in order, and ``before`` and
    ``after`` are its neighbours. A node is counted as a child, a leaf and a
    text kept once in the first stretch that has it, so that sums over the
    stretches are right for nodes that several have (``shared``).
    """
    trie = PrefixTrie(path_keys(b"")[0][0])
    for path, first, count in zip(paths, firsts, counts, strict=True):
        node = trie.insert(*path_keys(path))
        node.first, node.count = first, count
    edges = [(trie.insert(*path_keys(p)), p is before) for p in (before, after) if p is not None]
    for node, earlier in edges:
        while node is not None:
            node.shared, node.before, node = True, node.before or earlier, node.parent
    for node in sorted(trie.nodes, key=lambda n: -n.depth):  # children before their parents
        above = node.parent
        if above is None:
            continue
        above.inner = True
        if node.count:
            node.leaves = node.leaves if node.inner else 1
            above.first = node.first if above.first is None else min(above.first, node.first)
            above.count += node.count
            above.children += not node.before
            above.leaves += node.leaves
            above.saved += node.saved + (node.count - (not node.before)) * sum(node.words[above.depth + 1:node.depth + 1])
    trie.root.leaves = trie.root.leaves if trie.root.inner else 1
    rows = [row for node in trie.nodes if node.count for row in edge_rows(node)]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in NODES.split(", ")]).astype({"parent_conv_id": "Int64"})


def edge_rows(node: Node) -> Iterator[tuple]:
    """One row for each depth that a node of the compacted trie stands for."""
    saved, children, above, again = node.saved, node.children, node.parent, node.count - (not node.before)
    for depth in range(node.depth, above.depth if above else -1, -1):
        saved += again * node.words[depth]
        parent = above if above and depth == above.depth + 1 else node
        yield (node.keys[depth], depth, node.first, node.count, children, node.leaves, saved,
               node.keys[depth - 1] if depth and parent.shared else None, parent.first if depth else None, node.shared)
        children = int(not node.before)


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """The trie of all conversations in ``(conv_id, turns)``, as
    ``conversation_turns`` gives them: one row per different sequence of
    first turns, from the empty one on.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin
    so, ``parent_conv_id`` that of the sequence without its last turn,
    ``n_children`` the number of ways to go on, ``n_leaves`` the number of
    whole conversations below that none continues, and ``saved_tokens`` the
    words that need not be read again below if each sequence is read once.
    ``ends_sha256`` is the SHA-256 of the ids of those that end here,
    ascending and joined by commas. An empty table has no rows.

    Equal conversations are reduced to one with a count. The others are
    sorted over the cluster and inserted into tries in batches, so no task
    holds more than a batch, however many begin with the same turns. The
    driver sees two paths per partition.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    hexed = F.array_join(F.transform("turns", lambda t: F.hex(t)), "")
    paths = turns.select("conv_id", F.unhex(hexed).alias("path")).checkpoint()
    different = (paths.groupBy("path").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("count"))
                 .repartitionByRange("path").sortWithinPartitions("path")
                 .withColumn("part", F.spark_partition_id()).checkpoint())
    ends = different.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("part").collect()
    after = {a.part: bytes(b.low) for a, b in zip(ends, ends[1:])}
    before = {b.part: bytes(a.high) for a, b in zip(ends, ends[1:])}

    def insert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, now = None, next(batches, None)
        while now is not None and len(now):
            part, following = int(now["part"].iloc[0]), next(batches, None)
            more = following is not None and len(following)
            yield trie_nodes(now["path"].tolist(), now["first"].tolist(), now["count"].tolist(),
                             before.get(part) if last is None else last, following["path"].iloc[0] if more else after.get(part))
            last, now = now["path"].iloc[-1], following

    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = (different.mapInPandas(insert, NODES).withColumn("ends_sha256", F.lit(None).cast("string"))
             .unionByName(ends_digests(paths), allowMissingColumns=True)
             .groupBy("key").agg(F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *total, F.max("parent_key").alias("parent_key"),
                                 F.min("parent_conv_id").alias("parent_conv_id"), F.max("shared").alias("shared"),
                                 F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint())
    # Nodes that several batches have are few: beginnings that neighbours in the order share.
    known = nodes.where("shared").select(F.col("key").alias("above"), F.col("conv_id").alias("above_conv"))
    return (nodes.join(known, F.coalesce("parent_key", "key") == F.col("above"), "left")
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("above_conv", "parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))


def ends_digests(paths: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of each path that a conversation has. Ids are
    joined in blocks of bounded size, then hashed block after block."""
    blocks = (paths.groupBy(F.unhex(F.md5("path")).alias("key"), F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, running = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch["key"], batch["ids"]):
                if k == key:
                    running.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((key, running.hexdigest()))
                key, running = k, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, running.hexdigest())], columns=["key", "ends_sha256"])

    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInPandas(digest, "key binary, ends_sha256 string")
