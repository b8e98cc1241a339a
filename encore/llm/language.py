"""Language of a text by cross-parsing it with labelled text."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import top_k_per_group

UNKNOWN = "und"
EXCERPTS = 40  # labelled texts per language that a model is fitted on
EXCERPT_CHARS = 500
DIGITS = 32  # symbols that spell the code points of all other letters
SPELLED = 4  # digits of a spelled letter
SYMBOLS = 64 + DIGITS  # separator, the most frequent letters, digits
POINTS = 0x40000  # no letter has a code point from here on
RUN = 256  # characters parsed in step with other runs
BATCH_CHARS = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # symbol of each code point, -1 for letters to be spelled; the last entry is for all beyond
    parsers: list[np.ndarray]  # per language: 2 * next state + whether a phrase ended
    costs: list[float]  # nats that naming one phrase takes


def suffix_automaton(codes: list[int], symbols: int) -> np.ndarray:
    """Transitions (-1 for none) of the smallest automaton that accepts every
    substring of ``codes``, started in state 0."""
    step = np.full((2 * len(codes) + 1, symbols), -1, np.int32)
    length, link, last = [0], [-1], 0
    for c in codes:
        new, p = len(length), last
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and step[p, c] < 0:
            step[p, c] = new
            p = link[p]
        if p >= 0:
            q = int(step[p, c])
            if length[q] > length[p] + 1:  # q also ends longer strings: split the shorter ones off
                twin = len(length)
                length.append(length[p] + 1)
                link.append(link[q])
                step[twin] = step[q]
                while p >= 0 and step[p, c] == q:
                    step[p, c] = twin
                    p = link[p]
                link[q] = q = twin
            link[new] = q
        last = new
    return step[:len(length)]


def parser_of(codes: list[int], symbols: int) -> np.ndarray:
    """The automaton as one table for parsing into longest matches: where no
    substring goes on, a phrase ends and the next begins with the symbol."""
    step = suffix_automaton(codes, symbols)
    return np.where(step >= 0, 2 * step, 2 * np.maximum(step[0], 0) + 1).astype(np.int32)


def _symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, with runs of separators reduced to one, and the
    number of symbols of each text. No two letters get the same symbols."""
    lower = [f" {t.lower()}" for t in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = table[np.minimum(points, len(table) - 1)]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    if (codes < 0).any():
        size = np.where(codes < 0, SPELLED, 1)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        codes, points, owner = np.repeat(codes, size), np.repeat(points, size).astype(np.int64), np.repeat(owner, size)
        codes = np.where(codes < 0, SYMBOLS - DIGITS + points // DIGITS ** place % DIGITS, codes)
    keep = (codes > 0) | np.concatenate([[True], codes[:-1] > 0])
    return codes[keep], np.bincount(owner[keep], minlength=len(texts))


def phrase_counts(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Phrases that each text takes in each language, over the whole text.

    Texts are cut into runs of equal length, and all runs take one step of
    the automaton at a time.
    """
    codes, sizes = _symbols(texts, model.symbols)
    runs = -(-sizes // RUN)
    owner = np.repeat(np.arange(len(texts)), runs)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    start = np.repeat(np.cumsum(sizes) - sizes, runs) + order * RUN
    length = np.minimum(RUN, np.repeat(sizes, runs) - order * RUN)
    longest = np.argsort(-length, kind="stable")
    start, length, owner = start[longest], length[longest], owner[longest]
    active = len(length) - np.searchsorted(length[::-1], np.arange(RUN), "right")
    out = np.zeros((len(texts), len(model.languages)))
    for k, parser in enumerate(model.parsers):
        table, symbols = parser.ravel(), parser.shape[1]
        state, phrases = np.zeros(len(start), np.int64), np.ones(len(start))
        for t, n in enumerate(active):
            if not n:
                break
            found = table[state[:n] * symbols + codes[start[:n] + t]]
            phrases[:n] += found & 1
            state[:n] = found >> 1
        out[:, k] = np.bincount(owner, phrases, len(texts))
    return out


def language(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)``: the language whose labelled text explains the
    text in the fewest phrases, and its share of the likelihood.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no labelled text was given. Of equal languages the first by name
    is taken.
    """
    @F.pandas_udf("lang string, score double")
    def udf(texts: pd.Series) -> pd.DataFrame:
        found, batch, size = [np.zeros((0, len(model.languages)))], [], 0
        for t in texts:
            batch.append(t or "")
            size += len(batch[-1])
            if size > BATCH_CHARS:
                found.append(phrase_counts(batch, model))
                batch, size = [], 0
        if batch:
            found.append(phrase_counts(batch, model))
        nats = np.concatenate(found) * model.costs
        share = np.exp(nats.min(axis=1, keepdims=True) - nats)
        return pd.DataFrame({"lang": np.array(model.languages)[nats.argmin(axis=1)], "score": share.max(axis=1) / share.sum(axis=1)})

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), udf(text)).otherwise(none)


def fit_language(labelled: DataFrame) -> LanguageModel:
    """Learn from ``(text, lang)`` rows; those with a null are left out.

    Each language is learned from the first ``EXCERPT_CHARS`` characters of
    ``EXCERPTS`` texts, drawn by a hash of the text.
    """
    rows = (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
            .select("lang", F.substring("text", 1, EXCERPT_CHARS).alias("text"), F.xxhash64("text").alias("draw")))
    drawn = top_k_per_group(rows, ["lang"], [F.col("draw")], EXCERPTS).orderBy("lang", "draw").collect()
    texts: dict[str, list[str]] = {}
    for r in drawn:
        texts.setdefault(r["lang"], []).append(r["text"])
    letters = Counter(c for ts in texts.values() for t in ts for c in t.lower() if c.isalpha())
    table = np.array([-chr(c).isalpha() for c in range(POINTS)] + [0], np.int64)
    for k, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:SYMBOLS - DIGITS - 1], 1):
        table[ord(c)] = k
    codes = [_symbols([" ".join(ts)], table)[0].tolist() for ts in texts.values()]
    return LanguageModel(list(texts), table, [parser_of(c, SYMBOLS) for c in codes], [float(np.log(len(c) + 1)) for c in codes])
