"""Byte-level BPE encoding and decoding by backtracking over longest matches."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, letters, digits and other signs, each with a space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS_AT_ONCE = 500
CACHED_PARTS = 200_000  # per Python worker
CACHED_CHARS = 64  # longer parts are rarely seen again
CACHED_PAIRS = 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ids, from a file of base64 tokens and
    ranks. The order of the merges is the order of the ids."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks[k] for k in range(len(ranks))]


class ByteEncoder:
    """Encodes texts with one automaton over all tokens, whose bytes are
    mapped to the 256 characters of Latin-1."""

    def __init__(self, tokens: list[bytes], split: str = SPLIT) -> None:
        self.split = regex.compile(split)
        self.tokens = [t.decode("latin-1") for t in tokens]
        self.ids = {t: k for k, t in enumerate(self.tokens)}
        self.lengths = [len(t) for t in tokens]
        self.automaton = ahocorasick.Automaton()  # reads backwards, so that matches are found by where they start
        for token, k in self.ids.items():
            self.automaton.add_word(token[::-1], k)
        self.automaton.make_automaton()
        # The longest token that a token begins with, or -1.
        self.shorter = [next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), -1) for t in self.tokens]
        self.halves: dict[int, tuple[int, int]] = {}
        self.borders: tuple[dict, dict] = {}, {}
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, each part of the split pattern on its own."""
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        known, out = self.known, []
        for part in self.split.findall(text):
            ids = known.get(part)
            if ids is None:
                ids = array("i", self.encode_part(part.encode("utf-8", "surrogatepass").decode("latin-1"))).tobytes()
                if len(part) <= CACHED_CHARS:
                    known[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def encode_part(self, part: str) -> list[int]:
        """Ids that merging the bytes of ``part`` would leave.

        Takes the longest token at each place that merging would keep apart
        from the one before it. If none is left, the last token is taken
        back for a shorter one, and its end is not tried again: a path to
        any place is unique, so every place fails at most once and the work
        is linear in the length.
        """
        if part in self.ids:
            return [self.ids[part]]
        # Matches at one place come longest first, so that one is the last to enter the dictionary.
        longest = dict([*self.automaton.iter(part[::-1])][::-1])
        lengths, shorter, pairs, many = self.lengths, self.shorter, self.pairs, len(self.lengths)
        last = len(part) - 1  # of the reversed part, where the first token is found
        out, at, token, before, dead = [], last, longest[last], -1, set()
        while at >= 0:
            while token >= 0:
                if at - lengths[token] not in dead:
                    apart = pairs.get(before * many + token)
                    if apart or apart is None and self.stays_apart(before, token):
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at -= lengths[token]
                before, token = token, longest.get(at, -1)
            else:
                dead.add(at)
                token = out.pop()
                at += lengths[token]
                before = out[-1] if out else -1
        return out

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two;
        ``left`` is -1 at the start of a part."""
        apart = self.pairs[left * len(self.lengths) + right] = left < 0 or self.never_merged(left, right)
        return apart

    def never_merged(self, left: int, right: int) -> bool:
        """Follow the merges on both sides of the border in their order. A
        merge across it would have to come before the next one on either
        side; of equal ones the leftmost comes first."""
        (lefts, ends), (rights, starts) = self.border(left, 1), self.border(right, 0)
        ids, none, i, j = self.ids, len(self.tokens), 0, 0
        while True:
            next_left, next_right = lefts[i + 1], rights[j + 1]
            across = ids.get(ends[i] + starts[j], none)
            if across < next_left and across <= next_right and across < none:
                return False
            if next_left <= next_right:
                if next_left == none:
                    return True
                i += 1
            else:
                j += 1

    def border(self, token: int, side: int) -> tuple[list[int], list[str]]:
        """Tokens at one end of ``token`` as merging makes it, from a byte
        on, and their text. A last id stands for no further merge."""
        found = self.borders[side].get(token)
        if found is None:
            chain = [token]
            while self.lengths[chain[-1]] > 1:
                chain.append(self.parts(chain[-1])[side])
            chain.reverse()
            found = self.borders[side][token] = [*chain, len(self.tokens)], [self.tokens[k] for k in chain]
        return found

    def parts(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``."""
        if token not in self.halves:
            text = list(self.tokens[token])
            while len(text) > 2:
                rank, k = min((self.ids.get(a + b, len(self.ids)), k) for k, (a, b) in enumerate(pairwise(text)))
                text[k:k + 2] = [text[k] + text[k + 1]]
            self.halves[token] = self.ids[text[0]], self.ids[text[1]]
        return self.halves[token]


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> ByteEncoder:
    """One encoder per Python worker, with what it has learned, for all its tasks."""
    return ByteEncoder(*shared.value)


def encoded_bytes(docs: DataFrame, tokens: list[bytes], split: str = SPLIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, bytes)``: the ids of each text, and the bytes they
    decode to. A null or empty text has no ids and no bytes. Strings of
    special tokens in a text are ordinary text. Rows are read one by one, so
    repeated ones get the same ids. Results leave a task in small batches."""
    shared = docs.sparkSession.sparkContext.broadcast((tokens, split))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[first:first + ROWS_AT_ONCE]
                ids = [encoder.encode(t or "") for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": pd.Series(ids, dtype=object),
                                    "bytes": pd.Series([decoded(i, shared.value[0]) for i in ids], dtype=object)})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, bytes binary")


def decoded(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that ids stand for."""
    return b"".join([tokens[k] for k in ids.tolist()])
