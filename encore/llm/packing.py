"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

LENGTH = 2_048
END_ID = 1
GROUP_DOCUMENTS = 8_192  # documents packed together, on average
ROWS_AT_ONCE = 500
CACHED_WORDS = 200_000  # per Python worker, and as many strings between spaces
CACHED_CHARS = 64  # longer words are rarely seen again
# Runs of letters, with an apostrophe before them; digits; runs of other signs.
UNITS = re.compile(r"'?[^\W\d_]+|\d|(?:[^\w\s]|[_\x1c-\x1f])+")
# Byte-level vocabularies write bytes that aren't visible Latin-1 characters as those from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in VISIBLE)}
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


class WordEncoder:
    """Encodes text word by word and remembers the words.

    For byte-level tokenizers that lower the case, drop white space and part
    letters, digits and other signs: the ids of a text are then those of its
    words in a row. Strings between spaces are remembered too, so that most
    of a text needs no parting into words.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.strings: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        # A capital sigma has one lower case here, wherever it stands.
        lowered = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        strings = lowered.replace("\n", " ").split(" ")
        self.words = self.words if len(self.words) <= CACHED_WORDS else {}
        self.strings = self.strings if len(self.strings) <= CACHED_WORDS else {}
        parted = {s: UNITS.findall(s) for s in set(strings).difference(self.strings)}
        new = set().union(*parted.values()).difference(self.words)
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set("".join(new))):
            # Newer letters than Python's Unicode tables have, which only the tokenizer can tell.
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self.learn(new)
        self.strings.update({s: b"".join(map(self.words.__getitem__, words)) for s, words in parted.items()})
        out = b"".join(map(self.strings.__getitem__, strings))
        for known, added in ((self.words, new), (self.strings, parted)):
            for s in added:
                if len(s) > CACHED_CHARS:
                    del known[s]
        return out

    def learn(self, new: set[str]) -> None:
        """Words of letters alone go straight to the tokenizer's model, with a
        character for each byte; the tokenizer parts the others further."""
        ids, ends = [], []
        for w in new:
            if w.isalpha():
                ids += [t.id for t in self.model.tokenize(w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_SIGNS))]
            else:
                ids += self.tokenizer.encode(w, add_special_tokens=False).ids
            ends.append(4 * len(ids))
        joined = np.array(ids, "<u4").tobytes()
        self.words.update(zip(new, [joined[a:b] for a, b in zip([0, *ends], ends)]))


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> WordEncoder:
    """One encoder per Python worker, with the words it has learned, for all its tasks."""
    return WordEncoder(shared.value)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length``.

    A document's ids are those of its text followed by ``end_id``; a null
    text is empty. ``start`` counts the document's ids before the piece,
    ``doc_tokens`` all of them, and ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit numbers. The tokenizer is read here and
    sent to the executors; ``WordEncoder`` says which kinds can be used.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _encoder(shared)
        end, step = np.uint32(end_id).tobytes(), 4 * length
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[first:first + ROWS_AT_ONCE]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = words.encode(text or "") + end
                    rows += [(doc_id, at // 4, min(step, len(ids) - at) // 4, len(ids) // 4, ids[at:at + step])
                             for at in range(0, len(ids), step)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(encode, PIECES)


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each size when it goes to the first bin with room for it.

    A tournament tree over the bins holds the most room below each node, so
    the first bin that fits is found in one descent from the root.
    """
    leaves = 1
    room = [0, capacity]
    bins = []
    for size in sizes:
        if room[1] < size:  # no bin fits: twice as many, the old ones first
            room = [0] * 2 + [capacity] * (4 * leaves - 2)
            leaves *= 2
            for b, s in zip(bins, sizes):
                room[leaves + b] -= s
            for node in range(leaves - 1, 0, -1):
                room[node] = max(room[2 * node], room[2 * node + 1])
        node = 1
        while node < leaves:
            node = 2 * node + (room[2 * node] < size)
        bins.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def placed(pieces: DataFrame, groups: int, length: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place.

    Pieces are dealt at random into ``groups`` groups. Each packs its own,
    largest first, each into the first sequence with room for it, so at most
    a sequence or so per group stays partly empty. The columns ``doc_id``,
    ``start`` and ``length`` are needed, and others are carried along.
    """
    draw = F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins = pd.Series(first_fit(group["length"].tolist(), length), index=group.index, dtype="int64")
        out = group.assign(sequence_id=(int(key[0]) << 32) + bins,
                           offset=group["length"].groupby(bins).cumsum() - group["length"])
        return out[schema.names]

    return pieces.withColumn("_group", draw).groupBy("_group").applyInPandas(place, schema)


def group_count(docs: DataFrame, group_documents: int = GROUP_DOCUMENTS) -> int:
    """Groups that keep ``group_documents`` documents each on average: they
    grow in number with the table, not in size."""
    return max(1, -(-docs.count() // group_documents))
