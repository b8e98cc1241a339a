"""Toxic passages by maximum-scoring segments of token log-odds."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

WORD = re.compile(r"\w+")
STEMS = range(3, 8)  # letters of the beginnings that words share
PRIOR = 2.0  # texts that the share of a shorter stem counts for
LABELLED_ROWS = 30_000  # labels that a model is fitted on, at most
LEXICON = 1_000_000  # words and stems that a model keeps, the most frequent first
DRIFT = 1.0  # what each word takes from a passage's score


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, and how likely chance alone makes a passage's score."""

    words: dict[str, float]
    stems: dict[str, float]  # weights of unknown words by their longest known stem, "" for none
    decay: float  # scores of clean texts: P(best > s) = 1 - exp(-rate * words * exp(-decay * s))
    rate: float
    slope: float
    offset: float


def passages(scores: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """Disjoint segments ``(start, end, sum)`` of ``scores`` that sum to more
    than ``least``: the largest one, then those on either side of it.

    One scan finds them all. Each positive score opens a segment, with the
    running sums before and after it. It takes in the segments back to the
    nearest one that began at a lower sum, if it ends above that one. Each
    segment remembers that neighbour, so no search visits a segment twice.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.nonzero(scores > 0)[0]
    found: list[tuple[float, float, int, int, int]] = []  # sums before and after, start, end, lower neighbour
    for start, before, after in zip(positive.tolist(), sums[positive].tolist(), sums[positive + 1].tolist()):
        end, lower = start + 1, len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= after:
                break
            before, _, start, _, following = found[lower]
            del found[lower:]
            lower = following
        found.append((before, after, start, end, lower))
    return [(start, end, after - before) for before, after, start, end, _ in found if after - before > least]


def word_scores(text: str, words: dict[str, float], stems: dict[str, float]) -> np.ndarray:
    """Weight of each word of a text, less ``DRIFT``."""
    found = WORD.findall(text.lower())
    scores = [words.get(w) for w in found]
    for k, score in enumerate(scores):
        if score is None:
            w = found[k]
            scores[k] = next((stems[w[:n]] for n in range(min(len(w), STEMS.stop) - 1, STEMS.start - 1, -1) if w[:n] in stems), stems[""])
    return np.array(scores, float) - DRIFT


def surprise(found: list[float], words: int, decay: float, rate: float) -> float:
    """Minus the log of the chance that a clean text of this length holds
    passages as toxic, summed over all passages that chance does not explain."""
    chance = math.log(max(rate * words, 1e-9))
    # Where chance expects much less than one such passage, minus the log of
    # that expectation is the surprise; below that the exact form counts.
    total = 0.0
    for score in found:
        if score > chance / decay:
            expected = chance - decay * score
            total += -math.log(max(-math.expm1(-math.exp(expected)), 1e-300)) if expected > -30 else -expected
    return total


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic. Null counts as empty; an
    empty text gets the score of one without any toxic passage."""
    @F.pandas_udf("double")
    def udf(texts: pd.Series) -> pd.Series:
        scores = [word_scores(t or "", model.words, model.stems) for t in texts]
        found = np.array([surprise([s for _, _, s in passages(x, 0.0)], len(x), model.decay, model.rate) for x in scores])
        return pd.Series(1 / (1 + np.exp(-np.clip(model.offset + model.slope * np.log1p(found), -30, 30))))

    return udf(text)


def _texts_with(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Clean and toxic texts with each word and stem. A space ends a word."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORD.findall(text.lower()))
            for part in {w[:n] for w in words for n in STEMS if n < len(w)} | {f"{w} " for w in words}:
                counts.setdefault(part, [0, 0])[int(toxic)] += 1
        yield pd.DataFrame({"part": list(counts), "clean": [c[0] for c in counts.values()],
                            "toxic": [c[1] for c in counts.values()]})


def weigh(parts: list[str], clean: list[int], toxic: list[int], share: float) -> tuple[dict[str, float], dict[str, float]]:
    """Log-odds of words, and of unknown words by stem, against ``share``,
    the toxic part of all texts.

    The toxic share of a word is shrunk towards that of its longest stem, and
    so on down to ``share``. A part in the same texts as its stem adds nothing
    to it. Unknown words count as seen in one clean text.
    """
    counts = dict(zip(parts, zip(clean, toxic)))
    shares = {"": share}
    for part in sorted(parts, key=len):
        size = len(part) - part.endswith(" ")
        stem = next((part[:n] for n in range(min(size, STEMS.stop) - 1, STEMS.start - 1, -1) if part[:n] in shares), "")
        n, k = counts[part]
        same = counts.get(stem) == (n, k)
        shares[part] = shares[stem] if same else (k + PRIOR * shares[stem]) / (n + k + PRIOR)
    odds = lambda p: math.log(p / (1 - p) * (1 - share) / share)
    return ({part[:-1]: odds(p) for part, p in shares.items() if part.endswith(" ")},
            {part: odds(PRIOR * p / (1 + PRIOR)) for part, p in shares.items() if not part.endswith(" ")})


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks: its column
    ``toxic`` is 0 or 1, and rows with a null in it, the id or the text are
    left out.

    About ``LABELLED_ROWS`` labels are used at most, drawn by a hash of the
    id. They are few enough to be sent to every task, so only their texts
    leave the tasks that read them. Copies of a text count once, with the
    label that most of them have, so that one wrong label can't make the words
    of a much copied text look toxic. Every word gets a weight, its log-odds
    of being in toxic rather than clean texts, shrunk towards those of its
    stem; so rare forms of a toxic word count as well. Words seen in a single
    clean text weigh as much as unknown ones and needn't be kept. The
    extreme-value distribution and the final score are fitted on a third of
    the texts, with weights from the others; the weights that stay are learned
    from all. Without texts of both kinds every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where(
        F.col("id").isNotNull() & F.col("toxic").isin(0, 1))
    share = LABELLED_ROWS / max(1, marks.count())
    if share < 1:
        marks = marks.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    rows = (texts.join(F.broadcast(marks), "id").groupBy(F.xxhash64("text").alias("draw"))
            .agg(F.first("text").alias("text"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")).checkpoint())
    hold = F.pmod(F.shiftright("draw", 20), F.lit(3)) == 0

    learned, held = rows.where(~hold), rows.where(hold)
    if learned.select("toxic").distinct().count() < 2:
        return ToxicityModel({}, {"": 0.0}, 1.0, 1.0, 0.0, -30.0)
    measured = _calibrated(*_lexicon(learned), held.select("text", "toxic"))
    words, stems = _lexicon(rows)
    return replace(measured, words=words, stems=stems)


def _lexicon(rows: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Weights of words and stems from ``(text, toxic)`` rows of both kinds."""
    counts = (rows.select("text", "toxic").mapInPandas(_texts_with, "part string, clean long, toxic long")
              .groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where("toxic > 0 OR clean > 1").withColumn("n", F.least(F.col("clean") + F.col("toxic"), F.lit(1_000))).checkpoint())
    least, kept = 1_000, 0
    for r in counts.groupBy("n").count().orderBy(F.desc("n")).collect():  # 1,000 rows at most
        kept += r["count"]
        if kept > LEXICON:
            break
        least = r["n"]
    table = counts.where(F.col("n") >= least).select("part", "clean", "toxic").toArrow()
    share = rows.agg(F.avg("toxic")).first()[0]
    return weigh(*[table[c].to_pylist() for c in ("part", "clean", "toxic")], share)


def _calibrated(words: dict[str, float], stems: dict[str, float], held: DataFrame) -> ToxicityModel:
    """Fit the chance of scores to clean texts, then the label to surprise."""
    @F.pandas_udf("array<double>")
    def segments(texts: pd.Series) -> pd.Series:
        """Number of words, then the scores of all passages."""
        scores = [word_scores(t, words, stems) for t in texts]
        return pd.Series([[float(len(x)), *(s for _, _, s in passages(x, 0.0))] for x in scores], dtype=object)

    seen = held.select("toxic", segments("text").alias("found")).toPandas()
    if seen.empty:
        return ToxicityModel(words, stems, 1.0, 1.0, 1.0, -2.0)
    clean = seen.loc[seen["toxic"] == 0, "found"]
    size = np.array([max(1.0, f[0]) for f in clean])
    best = np.array([max(f[1:], default=0.0) for f in clean])
    # Maximum likelihood of decay and rate, the latter in closed form.
    fits = []
    for decay in np.arange(0.1, 4.0, 0.05):
        rate = (len(clean) + 1) / (float((size * np.exp(-decay * best)).sum()) + 1)
        fits.append((len(clean) * math.log(rate * decay) - float((decay * best + rate * size * np.exp(-decay * best)).sum()), decay, rate))
    _, decay, rate = max(fits)
    decay = float(decay)
    x = np.log1p([surprise(f[1:], int(f[0]), decay, rate) for f in seen["found"]])
    y = seen["toxic"].to_numpy(float)
    slope, offset = 1.0, -2.0
    for _ in range(50):  # Newton's method, with a small ridge for separable cases
        p = 1 / (1 + np.exp(-np.clip(offset + slope * x, -30, 30)))
        w = p * (1 - p) + 1e-9
        gradient = np.array([(y - p).sum() - 0.01 * offset, ((y - p) * x).sum() - 0.01 * slope])
        hessian = np.array([[w.sum() + 0.01, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.linalg.solve(hessian, gradient)
        offset, slope = offset + float(step[0]), slope + float(step[1])
        if abs(step).max() < 1e-6:
            break
    return ToxicityModel(words, stems, decay, rate, slope, offset)
