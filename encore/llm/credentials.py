"""Credentials in text: known shapes, and strings too random to be words."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "[SECRET]"
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")  # also the order of spans that start together
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}")

# Encodings by size of alphabet, smallest first: the characters they may hold.
ENCODINGS = (
    (16, re.compile(r"[0-9a-f]+|[0-9A-F]+")),
    (32, re.compile(r"[A-Z2-7]+=*")),
    (36, re.compile(r"[0-9a-z]+|[0-9A-Z]+")),
    (62, re.compile(r"[0-9A-Za-z]+")),
    (64, re.compile(r"[0-9A-Za-z+/_-]+=*")),
)
# How words and names joined to identifiers behave; a secret does not.
WORD_REPEATS = 0.0655  # chance that two letters of English text are equal
WORD_SWITCHES = 0.2  # chance that a character's class differs from the one before
WORD_VOWELS = -0.35  # correlation of "is a vowel" between neighbours


def _below(z: float) -> float:
    return max(1e-300, 0.5 * math.erfc(-z / math.sqrt(2)))


def wordiness(token: str) -> float | None:
    """p-value of "this string is made of words"; None if no encoding fits.

    Three tests against what words would show at this length and in the
    smallest alphabet that holds the string: chi-squared distance from a
    uniform alphabet, number of runs of lower case, upper case and digits,
    and serial correlation of vowels. Fisher's method combines them.
    """
    body = token.rstrip("=")
    if not (any(c.isdigit() for c in body) and any(c.isalpha() for c in body)):
        return None
    size = next((k for k, shape in ENCODINGS if shape.fullmatch(token)), None)
    if size is None:
        return None
    n = len(body)
    chi = size / n * sum(body.count(c) ** 2 for c in set(body)) - n
    excess = n * max(0.5, size * WORD_REPEATS - 1)
    uniform = _below((chi - (size - 1 + excess)) / math.sqrt(2 * (size - 1) + 4 * excess))

    classes = [c.isdigit() + 2 * c.isupper() for c in body]
    switches = sum(a != b for a, b in zip(classes, classes[1:]))
    runs = _below(((n - 1) * WORD_SWITCHES - switches + 0.5) / math.sqrt((n - 1) * WORD_SWITCHES * (1 - WORD_SWITCHES)))

    vowels = [c in "aeiouAEIOU" for c in body]
    mean = sum(vowels) / n
    spread = n * mean * (1 - mean)
    serial = sum((a - mean) * (b - mean) for a, b in zip(vowels, vowels[1:])) / spread if spread else 0.0
    correlation = _below((WORD_VOWELS - serial) * math.sqrt(n))

    half = -sum(map(math.log, (uniform, runs, correlation)))
    return math.exp(-half) * (1 + half + half * half / 2)


def random_tokens(text: str, false_rate: float = 1e-4) -> list[tuple[int, int]]:
    """Spans of strings that are not made of words.

    Benjamini and Hochberg's procedure over the candidates of one text keeps
    the expected share of false finds below ``false_rate``. Each p-value is
    weighted by its string's share of the candidates' length, since long
    strings carry more evidence.
    """
    tested = [(p, m.start(), m.end()) for m in CANDIDATE.finditer(text) if (p := wordiness(m[0])) is not None]
    if not tested:
        return []
    mean = sum(end - start for _, start, end in tested) / len(tested)
    weighted = sorted((p * mean / (end - start), start, end) for p, start, end in tested)
    last = max((k for k, (p, _, _) in enumerate(weighted, 1) if p <= false_rate * k / len(weighted)), default=0)
    return [(start, end) for _, start, end in weighted[:last]]


def find_secrets(text: str, false_rate: float = 1e-4) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` in code points, by start and then by ``KINDS``.

    Assigned values need 8 characters, access keys 16 and hexadecimal runs
    32. Random strings are added where no other find overlaps them.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    starts, reach = [a for a, *_ in found], [0, *accumulate((b for *_, b in found), max)]
    more = [(start, 3, end) for start, end in random_tokens(text, false_rate) if reach[bisect_left(starts, end)] <= start]
    return [(start, KINDS[k], end) for start, k, end in sorted(found + more)]


def secret_spans(text: Column, false_rate: float = 1e-4) -> Column:
    """Array of ``kind:start:end`` for each text; empty for a null text."""
    @F.pandas_udf("array<string>")
    def udf(texts: pd.Series) -> pd.Series:
        return pd.Series([[f"{kind}:{start}:{end}" for start, kind, end in find_secrets(t, false_rate)] if t else []
                          for t in texts], dtype=object)

    return udf(text)


def without_secrets(text: Column, false_rate: float = 1e-4) -> Column:
    """The text with each secret replaced by ``[SECRET]``; null stays null.
    Of an assignment the name goes as well."""
    @F.pandas_udf("string")
    def udf(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _masked(t, false_rate) if t else t)

    return udf(text)


def _masked(text: str, false_rate: float) -> str:
    out, at = [], 0
    for start, _, end in find_secrets(text, false_rate):
        if start >= at:
            out += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*out, text[at:]])
