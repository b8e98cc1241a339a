"""Scoring documents by masked pseudo-likelihood.

Every word is predicted from the words on both sides of it, and the logs of
its probabilities add up to the document's score.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

SIDE = 2  # words looked at on each side
HIDDEN = 32
OWN_CLASS = 96  # the most frequent words have a class of their own
ENDINGS = 32  # the others are classed by their last two letters
CLASSES = OWN_CLASS + ENDINGS
VOCABULARY = 50_000
MASKED = 8  # one word in so many is masked in training
MINIBATCH = 256
STEP = 0.2
BLOCK_WORDS = 8_192

EMBEDDED = 2 * SIDE * (CLASSES + 1) * HIDDEN  # one more row for the edge of a text
PARAMETERS = EMBEDDED + HIDDEN + HIDDEN * CLASSES + CLASSES


@dataclass(frozen=True)
class Vocabulary:
    """Places of the frequent words, followed by one place per ending for all
    others, with the class and the log-probability within it of each place."""

    places: dict[str, int]
    classes: np.ndarray
    within: np.ndarray
    share: np.ndarray  # log share of each class among all words


def ending(word: str) -> int:
    return zlib.crc32(word[-2:].encode("utf-8", "surrogatepass")) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts in lower case, parted at white space.
    Words are counted per batch before any row leaves its task."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(text.lower().split())
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return (docs.select("text").where("text IS NOT NULL").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words, ``VOCABULARY`` at most, and totals over all
    others by the class that their ending gives them.

    The words are cut off at a frequency, found from how many words have at
    least each power of 2**(1/8), so that no task sends more than its share.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.withColumn("level", F.floor(8 * F.log2("n")).cast("int")).checkpoint()
    least, words = 1 << 30, 0
    for r in counts.groupBy("level").count().orderBy(F.desc("level")).collect():  # 8 * 63 rows at most
        words += r["count"]
        if words > VOCABULARY:
            break
        least = r["level"]
    top = sorted(counts.where(F.col("level") >= least).collect(), key=lambda r: (-r["n"], r["word"]))
    endings = np.array([ending(r["word"]) for r in top], np.int64)
    n = np.array([r["n"] for r in top], float)
    classes = np.where(np.arange(len(top)) < OWN_CLASS, np.arange(len(top)), OWN_CLASS + endings)
    # What is left of each ending's words and types without the frequent ones.
    other, types = -np.bincount(endings, n, ENDINGS), 1 - np.bincount(endings, minlength=ENDINGS)
    by_ending = counts.groupBy((F.crc32(F.right("word", F.lit(2))) % ENDINGS).alias("ending")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("types"))
    for r in by_ending.collect():  # ENDINGS rows
        other[r["ending"]] += r["n"]
        types[r["ending"]] += r["types"]
    other = np.maximum(other, 0) + 1
    mass = np.bincount(classes, n, CLASSES) + np.concatenate([np.full(OWN_CLASS, 1e-3), other])
    within = np.log(np.concatenate([n, other / types]))
    classes = np.concatenate([classes, OWN_CLASS + np.arange(ENDINGS)])
    return Vocabulary({r["word"]: k for k, r in enumerate(top)}, classes, within - np.log(mass[classes]), np.log(mass / mass.sum()))


def first_weights(vocabulary: Vocabulary, seed: int = 5) -> np.ndarray:
    """Small random weights around the words' overall frequencies."""
    weights = np.random.default_rng(seed).normal(0, 0.1, PARAMETERS).astype(np.float32)
    weights[-CLASSES:] = vocabulary.share
    return weights


def _parts(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Views on one vector: input tables by position, hidden bias, output
    weights and output bias."""
    tables = weights[:EMBEDDED].reshape(2 * SIDE, CLASSES + 1, HIDDEN)
    bias = weights[EMBEDDED:EMBEDDED + HIDDEN]
    return tables, bias, weights[EMBEDDED + HIDDEN:-CLASSES].reshape(HIDDEN, CLASSES), weights[-CLASSES:]


def _around(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Classes of the words beside each position; texts are set apart by
    ``SIDE`` edge marks, so none looks into the next."""
    return codes[at[:, None] + np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])]


def _forward(weights: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer and log-probabilities of all classes."""
    tables, bias, out, share = _parts(weights)
    hidden = np.tanh(sum(tables[k][around[:, k]] for k in range(2 * SIDE)) + bias)
    logits = hidden @ out + share
    logits -= logits.max(axis=1, keepdims=True)
    return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def train(weights: np.ndarray, codes: np.ndarray, at: np.ndarray) -> None:
    """One pass of gradient steps over the masked positions, in place."""
    tables, bias, out, share = _parts(weights)
    for first in range(0, len(at), MINIBATCH):
        part = at[first:first + MINIBATCH]
        around = _around(codes, part)
        hidden, log_p = _forward(weights, around)
        error = -np.exp(log_p)
        error[np.arange(len(part)), codes[part]] += 1
        error *= STEP / MINIBATCH ** 0.5 / 4
        back = (error @ out.T) * (1 - hidden * hidden)
        out += hidden.T @ error
        share += error.sum(axis=0)
        bias += back.sum(axis=0)
        for k in range(2 * SIDE):
            np.add.at(tables[k], around[:, k], back)


def _encoded(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all words with edge marks between texts, the words'
    positions, their log-probabilities within the class, and their text."""
    places, sizes, known = [], [], vocabulary.places
    for text in texts:
        words = text.lower().split()
        own = [known.get(w, -1) for w in words]
        if -1 in own:
            own = [len(known) + ending(w) if k < 0 else k for w, k in zip(words, own)]
        places += own
        sizes.append(len(words))
    places, owner = np.array(places, np.int64), np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(places)) + SIDE * (owner + 1)
    codes = np.full(len(places) + SIDE * (len(texts) + 1), CLASSES)
    codes[at] = vocabulary.classes[places]
    return codes, at, vocabulary.within[places], owner


def _some(texts: pd.Series, chars: int = 1_000_000) -> Iterator[list[str]]:
    """Texts in lists of bounded length; a null is an empty text."""
    part, size = [], 0
    for t in texts:
        part.append(t or "")
        size += len(part[-1])
        if size > chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def fit_weights(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Train on the whole corpus at once: every task starts from the same
    weights and learns from its own texts, and the results are averaged,
    each with the number of words behind it."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, first_weights(vocabulary)))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, start = shared.value
        weights, seen = start.copy(), 0
        for batch in batches:
            for texts in _some(batch["text"]):
                codes, at, _, _ = _encoded(texts, known)
                at = np.random.default_rng(len(at)).permutation(at[len(texts) % MASKED::MASKED])
                train(weights, codes, at)
                seen += len(at)
        if seen:
            yield pd.DataFrame({"place": np.arange(PARAMETERS), "value": weights.astype(float) * seen, "n": seen})

    mean = (docs.select("text").mapInPandas(learn, "place int, value double, n long")
            .groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).collect())
    weights = shared.value[1].copy()
    for r in mean:  # PARAMETERS rows
        weights[r["place"]] = r["value"]
    return weights


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, log_prob, mean_log_prob)`` per row of ``docs``.

    ``log_prob`` sums the natural logs of every word's probability given its
    neighbours; the mean is null for a text without words, whose sum is 0.
    Vocabulary and network are learned from all texts of ``docs``. A null text
    counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vocabulary = fit_vocabulary(count_words(rows))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, fit_weights(rows, vocabulary)))

    @F.pandas_udf("n_words long, log_prob double")
    def score(texts: pd.Series) -> pd.DataFrame:
        known, weights = shared.value
        found = []
        for part in _some(texts):
            codes, at, log_p, text = _encoded(part, known)
            for first in range(0, len(at), BLOCK_WORDS):
                some = at[first:first + BLOCK_WORDS]
                _, all_p = _forward(weights, _around(codes, some))
                log_p[first:first + BLOCK_WORDS] += all_p[np.arange(len(some)), codes[some]]
            found.append(np.stack([np.bincount(text, minlength=len(part)), np.bincount(text, log_p, len(part))]))
        n, total = np.concatenate(found, axis=1) if found else np.zeros((2, 0))
        return pd.DataFrame({"n_words": n.astype(np.int64), "log_prob": total})

    return rows.select("doc_id", score("text").alias("s")).select(
        "doc_id", "s.*", F.expr("s.log_prob / nullif(s.n_words, 0)").alias("mean_log_prob"))
