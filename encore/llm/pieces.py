"""SentencePiece encoding and decoding with an Aho-Corasick automaton."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as formats

BLANK = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0
ROWS_AT_ONCE = 500
CACHED_UNITS = 200_000  # per Python worker
CACHED_CHARS = 64
CACHED_PAIRS = 1_000_000


@dataclass(frozen=True)
class PieceModel:
    """Pieces by id with their scores; ``merges`` says that scores are the
    order of merges and not log-probabilities."""

    pieces: list[str]
    scores: list[float]
    usable: list[bool]  # an ordinary piece, not a control mark or a byte
    bytes_: list[int]  # id of each byte's piece, or empty
    unknown: int
    merges: bool
    prefix: bool  # a text is read as if a space came before it


def read_model(path: str) -> PieceModel:
    """Read a unigram or BPE model file that leaves text as it is."""
    proto = formats.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    kind, normal = proto.trainer_spec.model_type, proto.normalizer_spec
    if kind not in (formats.TrainerSpec.UNIGRAM, formats.TrainerSpec.BPE) or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
        raise ValueError("only unigram and BPE models without text normalisation can be used")
    types = formats.ModelProto.SentencePiece
    of_byte = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == types.BYTE}
    return PieceModel([p.piece for p in proto.pieces], [p.score for p in proto.pieces],
                      [p.type in (types.NORMAL, types.USER_DEFINED) for p in proto.pieces],
                      [of_byte[b] for b in range(256)] if len(of_byte) == 256 else [],
                      next(k for k, p in enumerate(proto.pieces) if p.type == types.UNKNOWN),
                      kind == formats.TrainerSpec.BPE, normal.add_dummy_prefix)


class PieceEncoder:
    """Encodes texts with one automaton over all pieces."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.ids = {p: k for k, p in enumerate(model.pieces) if model.usable[k]}
        self.automaton = ahocorasick.Automaton()
        for piece, k in self.ids.items():
            self.automaton.add_word(piece, k)
        self.automaton.make_automaton()
        self.lengths = [len(p) for p in model.pieces]
        self.lowest = min(model.scores) - UNKNOWN_PENALTY
        self.neighbours: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        # No piece spans these borders, so the units between them are encoded on their own.
        inner = any(BLANK in p.lstrip(BLANK) for p in self.ids)
        apart = "" if any("\n" in p for p in self.ids) else "\n"
        self.unit = re.compile(r"(?s:.+)" if inner else rf"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+" if apart else rf"{BLANK}*[^{BLANK}]+|{BLANK}+")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        text = text.replace(" ", BLANK)
        units = self.unit.findall(BLANK + text if self.model.prefix and text else text)
        if len(self.known) > CACHED_UNITS:
            self.known.clear()
        if len(self.neighbours) > CACHED_PAIRS:
            self.neighbours.clear()
        out = []
        for unit in units:
            ids = self.known.get(unit)
            if ids is None:
                ids = array("i", self.best_path(unit)).tobytes()
                if len(unit) <= CACHED_CHARS:
                    self.known[unit] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def best_path(self, unit: str) -> list[int]:
        """Ids of the best segmentation, by one pass over the characters.

        At each position the automaton gives every piece that ends there,
        longest first, by following its output links. Each extends the best
        path to where it starts.
        """
        last = self.by_merges(unit) if self.model.merges else self.by_score(unit)
        out, at, lengths = [], len(unit), self.lengths
        while at:
            if last[at] >= 0:
                out.append(last[at])
                at -= lengths[last[at]]
            else:
                at -= 1
                out += reversed(self.fallback(unit[at]))
        out.reverse()
        return out

    def by_score(self, unit: str) -> list[int]:
        """Last piece of the path with the largest sum of scores to each
        position; -1 for a character without a piece."""
        size, lengths, scores = len(unit), self.lengths, self.model.scores
        best, last, done = [0.0] + [-np.inf] * size, [-1] * (size + 1), 0
        for end, k in [*self.automaton.iter(unit), (size, -1)]:
            while done < end:  # all pieces that end here have been seen
                done += 1
                if unit[done - 1] not in self.ids and best[done - 1] + self.lowest > best[done]:
                    best[done], last[done] = best[done - 1] + self.lowest, -1
            if k >= 0 and best[end + 1 - lengths[k]] + scores[k] > best[end + 1]:
                best[end + 1], last[end + 1] = best[end + 1 - lengths[k]] + scores[k], k
        return last

    def by_merges(self, unit: str) -> list[int]:
        """Last piece that merging leaves in the text up to each position: of
        the pieces that end there, the only one that merging would keep apart
        from the piece before it. -1 for a character without a piece."""
        last, lengths, known, many = [-1] * (len(unit) + 1), self.lengths, self.neighbours, len(self.lengths)
        for end, k in self.automaton.iter(unit):
            if last[end + 1] < 0:
                left = last[end + 1 - lengths[k]]
                apart = known.get(left * many + k)
                if apart or apart is None and self.apart(left, k):
                    last[end + 1] = k
        return last

    def fallback(self, char: str) -> list[int]:
        """A character without a piece: its bytes, or the mark for unknowns."""
        return [self.model.bytes_[b] for b in char.encode("utf-8", "surrogatepass")] if self.model.bytes_ else [self.model.unknown]

    def apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces gives just these two;
        ``left`` is -1 at a border that no merge crosses."""
        wanted = [self.model.pieces[k] for k in (left, right) if k >= 0]
        apart = self.merged("".join(wanted)) == wanted
        self.neighbours[left * len(self.lengths) + right] = apart
        return apart

    def merged(self, text: str) -> list[str]:
        """Join the neighbours that make the best-scored piece, the first of
        equals, until none make one."""
        parts, scores, ids = list(text), self.model.scores, self.ids
        while True:
            found = [(-scores[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
            if not found:
                return parts
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> PieceEncoder:
    """One encoder per Python worker, with what it has learned, for all its tasks."""
    return PieceEncoder(shared.value)


@lru_cache(maxsize=1)
def _table(shared: Broadcast) -> list[bytes]:
    return piece_bytes(shared.value)


def piece_ids(spark: SparkSession, text: Column, model: PieceModel) -> Column:
    """Ids of each text as an array; empty for a null or empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([_encoder(shared).encode(t or "") for t in texts], dtype=object)

    return udf(text)


def text_of_ids(spark: SparkSession, ids: Column, model: PieceModel) -> Column:
    """The text that ids stand for. It equals the encoded text, except that
    a null became an empty text and a U+2581 a space."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def udf(rows: pd.Series) -> pd.Series:
        return pd.Series([decoded(r, _table(shared), shared.value.prefix) for r in rows], dtype=object)

    return udf(ids)


def encoded_and_decoded(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, text)``: what ``piece_ids`` gives, and what
    ``text_of_ids`` makes of it, from one pass and one Python worker.
    Results leave a task in small batches."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, table = _encoder(shared), _table(shared)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[first:first + ROWS_AT_ONCE]
                ids = [encoder.encode(t or "") for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": pd.Series(ids, dtype=object),
                                    "text": [decoded(i, table, shared.value.prefix) for i in ids]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def piece_bytes(model: PieceModel) -> list[bytes]:
    """What each id adds to a text, in UTF-8; control marks add nothing."""
    out = [p.replace(BLANK, " ").encode() if model.usable[k] else b"" for k, p in enumerate(model.pieces)]
    for b, k in enumerate(model.bytes_):
        out[k] = bytes([b])
    out[model.unknown] = " ⁇ ".encode()
    return out


def decoded(ids: np.ndarray | None, table: list[bytes], prefix: bool) -> str:
    raw = b"".join([table[k] for k in ids.tolist()]) if ids is not None else b""
    return raw[prefix and raw[:1] == b" ":].decode("utf-8", "replace")
