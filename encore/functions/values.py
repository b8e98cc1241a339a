"""Numbers and text: coercions and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction: the only text read as a decimal number.
DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?\z"
# Plain digits, as chart counters are sent.
DIGITS = r"^[0-9]+\z"
# Decimal or exponent notation, as epoch seconds may be sent.
NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def decimal_text_to_long(text: Column) -> Column:
    """Decimal text truncated toward zero (``'12.7'`` -> 12, ``'-0.5'`` -> 0);
    null for anything else or out of the long range."""
    whole = F.regexp_extract(text, r"^([+-]?\d+)", 1)
    return F.when(text.rlike(DECIMAL_TEXT), whole.try_cast("bigint"))


def digits_to_long(text: Column) -> Column:
    """All-ASCII-digit text as a long; null otherwise (empty, ``n/a``, ...)."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def numeric_text_to_double(text: Column) -> Column:
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))


def numeric_text_to_decimal(text: Column) -> Column:
    return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("decimal(38,9)"))


def or_default(c: Column, default: str) -> Column:
    """``default`` where ``c`` is null or empty."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def strip_suffix(title: Column) -> Column:
    """Title cut before its first ``' ('``, or the whole title."""
    return F.substring_index(title, " (", 1)


def short_label(title: Column, max_len: int, keep: int) -> Column:
    """``strip_suffix``, then titles longer than ``max_len`` code points keep
    ``keep`` of them plus ``...``."""
    base = strip_suffix(title)
    return F.when(F.length(base) > max_len,
                  F.concat(F.substring(base, 1, keep), F.lit("..."))).otherwise(base)


def track_label(track: Column, artist: Column) -> Column:
    """``'track (artist)'``, with no trimming or cutting."""
    return F.concat(track, F.lit(" ("), artist, F.lit(")"))


def with_commas(n: Column) -> Column:
    """Integer with a comma every three digits."""
    return F.format_number(n, 0)


# Display classes of event types, checked in this order; matching is
# case-sensitive and by substring.
EVENT_CLASSES = [("Skip", "skip"), ("Like", "like"), ("Playlist", "playlist"),
                 ("Purchase", "purchase")]


def event_class(event_type: Column) -> Column:
    out = None
    for needle, cls in EVENT_CLASSES:
        cond = event_type.contains(needle)
        out = F.when(cond, F.lit(cls)) if out is None else out.when(cond, F.lit(cls))
    return out.otherwise(F.lit("play"))
