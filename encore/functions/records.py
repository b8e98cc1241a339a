"""Log records: base64 and UTF-8 decoding, the JSON check, field extraction,
stable event ids and latency.

JSON validity follows RFC 8259. Spark's readers accept text after the
first value, and its variant parser rejects duplicate keys (which RFC 8259
allows), so neither decides alone. ``certainly_object`` is a JVM test that
only accepts texts that are valid objects: the variant parse succeeds on an
object, the text wrapped in brackets is an array of exactly one value, and
nothing but spaces follows the closing brace. Only the texts it cannot
certify (bad JSON, arrays, scalars, duplicate keys, other trailing
whitespace) reach ``json_kind``, which runs the standard library parser over
Arrow batches; for all others it receives a null.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.functions.times import MICROS_PER_SECOND, parse_iso
from encore.functions.values import DECIMAL_TEXT, NUMERIC_TEXT, decimal_text_to_long

# Standard alphabet, groups of four, a last group of two or three
# characters with or without its '=' padding.
BASE64_TEXT = (r"^(?:[A-Za-z0-9+/]{4})*"
               r"(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z")

# Record statuses, in the order the checks run.
STATUS_OK = "ok"
MISSING_DATA = "missing_data"
BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
REJECT_REASONS = [MISSING_DATA, BAD_BASE64, BAD_UTF8, BAD_JSON, NOT_OBJECT]

# Keys of a wire event; any other key survives only in the raw payload.
WIRE_FIELDS = ["timestamp", "track", "artist", "listeners", "playcount", "sent_time",
               "album", "country", "event_type"]
LONGEST_NUMBER = "10000000"  # characters; a longer one makes all fields of its record null
_WIRE_SCHEMA = ", ".join(f"`{k}` VARIANT" for k in WIRE_FIELDS)


def decode_text(data: Column) -> Column:
    """Base64 text to strict UTF-8 text; null when either step fails."""
    raw = F.unbase64(data).cast("string")
    return F.when(data.rlike(BASE64_TEXT), F.try_validate_utf8(raw))


def _make_json_kind():
    """Builds the JSON check so that its code ships with the task itself
    and Python workers need nothing but the standard library and pandas."""

    def reject_constant(name):
        raise ValueError(name)

    space = r"[ \t\n\r]*"
    token = re.compile(space + r"""(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")"""
                       r"|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)|([\[\]{},:]))")
    rest = re.compile(space)
    closing = {"[": "]", "{": "}"}

    def deep_kind(text):
        """For text nested too deeply for the parser: a scan that keeps its
        own stack of open brackets and what may come next."""
        opened, awaits, at = [], "value", 0
        while found := token.match(text, at):
            at, (string, scalar, sign) = found.end(), found.groups()
            if awaits == "after value":
                if not opened or sign not in (",", closing[opened[-1]]):
                    return "invalid"
                if sign == ",":
                    awaits = "key" if opened[-1] == "{" else "value"
                else:
                    opened.pop()
            elif awaits == ":" and sign == ":":
                awaits = "value"
            elif awaits in ("key", "first key") and string:
                awaits = ":"
            elif awaits in ("value", "first value") and (string or scalar):
                awaits = "after value"
            elif awaits in ("value", "first value") and sign in closing:
                opened.append(sign)
                awaits = "first key" if sign == "{" else "first value"
            elif (awaits, sign) in (("first key", "}"), ("first value", "]")):
                opened.pop()
                awaits = "after value"
            else:
                return "invalid"
        if opened or awaits != "after value" or rest.match(text, at).end() < len(text):
            return "invalid"
        return "object" if text.lstrip(" \t\n\r").startswith("{") else "other"

    def kind(text):
        if text is None:
            return None
        try:
            # Numbers stay text: their values don't matter, and int() refuses very long ones.
            value = json.loads(text, parse_constant=reject_constant, parse_int=str, parse_float=str)
        except RecursionError:
            return deep_kind(text)
        except ValueError:
            return "invalid"
        return "object" if isinstance(value, dict) else "other"

    @F.pandas_udf(StringType())
    def json_kind(texts: pd.Series) -> pd.Series:
        """'object', 'other' (array, scalar or null) or 'invalid' per RFC 8259."""
        return pd.Series([kind(t) for t in texts], index=texts.index, dtype=object)

    return json_kind


json_kind = _make_json_kind()


def certainly_object(text: Column) -> Column:
    """True only for texts that are valid JSON objects (never for invalid
    ones); false or null when the JVM parsers cannot tell."""
    parsed = F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT")
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(parsed & single & F.rtrim(text).endswith("}"), F.lit(False))


def text_kind(text: Column) -> Column:
    """'object', 'other' or 'invalid' for decoded text; Python sees only
    the texts the JVM test cannot certify."""
    certain = certainly_object(text)
    return F.when(certain, F.lit("object")).otherwise(json_kind(F.when(~certain, text)))


def record_status(data: Column, text: Column, kind: Column, base64_ok: Column | None = None) -> Column:
    """First failing check of a record, or 'ok'. ``base64_ok`` may carry
    the base64 check when it was already computed."""
    valid64 = data.rlike(BASE64_TEXT) if base64_ok is None else base64_ok
    return (F.when(data.isNull(), F.lit(MISSING_DATA))
            .when(~valid64, F.lit(BAD_BASE64))
            .when(text.isNull(), F.lit(BAD_UTF8))
            .when(kind == "invalid", F.lit(BAD_JSON))
            .when(kind != "object", F.lit(NOT_OBJECT))
            .otherwise(F.lit(STATUS_OK)))


def wire_fields(text: Column) -> Column:
    """The wire keys of a JSON object as variants (last duplicate wins)."""
    return F.from_json(text, _WIRE_SCHEMA, {"maxNumLen": LONGEST_NUMBER})


def _is_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def json_string(v: Column) -> Column:
    """A JSON string as text; null for null, absent or any other type."""
    return F.when(_is_string(v), v.cast("string"))


def json_long(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number, truncated toward zero."""
    # A cast to fewer decimals rounds, so all that a double can hold are kept until the last one, which truncates.
    as_number = v.try_cast("decimal(38,18)").try_cast("bigint")
    return (F.when(_is_number(v), as_number)
            .when(_is_string(v), decimal_text_to_long(v.cast("string"))))


def json_number(v: Column) -> Column:
    """A JSON number as a double; strings and other types give null."""
    return F.when(_is_number(v), v.try_cast("double"))


def json_double(v: Column) -> Column:
    """A JSON number, or a string in decimal or exponent notation, as a double."""
    text = v.cast("string")
    return (F.when(_is_number(v), v.try_cast("double"))
            .when(_is_string(v) & text.rlike(NUMERIC_TEXT), text.try_cast("double")))


def json_decimal(v: Column) -> Column:
    """As ``json_double`` but exact, for arithmetic on epoch seconds."""
    text = v.cast("string")
    return (F.when(_is_number(v), v.try_cast("decimal(38,9)"))
            .when(_is_string(v) & text.rlike(NUMERIC_TEXT), text.try_cast("decimal(38,9)")))


WIRE = "_wire"


def with_wire_fields(df: DataFrame, text: Column) -> DataFrame:
    """Parses each JSON object once into the ``_wire`` struct column, so the
    typed fields below read the parsed struct instead of parsing again."""
    return df.withColumn(WIRE, wire_fields(text))


def event_columns(wire: Column | None = None) -> list[Column]:
    """Typed event columns read from the parsed wire struct."""
    w = F.col(WIRE) if wire is None else wire
    ts = json_string(w["timestamp"])
    return [
        parse_iso(ts).alias("event_time"),
        json_string(w["artist"]).alias("artist"),
        json_string(w["track"]).alias("track"),
        json_long(w["listeners"]).alias("listeners"),
        json_long(w["playcount"]).alias("playcount"),
        json_double(w["sent_time"]).alias("sent_time"),
        json_decimal(w["sent_time"]).alias("_sent_exact"),
        json_string(w["album"]).alias("album"),
        json_string(w["country"]).alias("country"),
        json_string(w["event_type"]).alias("event_type"),
        ts.alias("_timestamp_text"),
    ]


def typed_events(df: DataFrame, text: Column) -> DataFrame:
    """``df`` with the typed wire fields of the JSON object in ``text``."""
    parsed = with_wire_fields(df, text)
    return parsed.select(*[c for c in df.columns], *event_columns())


def latency_ms(processed_at: Column, sent_seconds: Column) -> Column:
    """(processed_at - sent) in milliseconds, rounded half up to 2 places.

    ``sent_seconds`` is an exact decimal, so the rounding is decided on the
    true difference, not on a binary approximation of it. Null without a
    sent time; negative when the sender's clock is ahead.
    """
    micros = F.unix_micros(processed_at).cast("decimal(20,0)")
    diff_ms = (micros - sent_seconds * MICROS_PER_SECOND) / 1000
    return F.round(diff_ms, 2).cast("double")


def stable_event_id(shard: Column, seq: Column) -> Column:
    """UUID-shaped text id derived from a log position, equal across reruns."""
    h = F.sha2(F.concat_ws(":", F.lit("encore-event"), shard.cast("string"), seq.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def decimal_playcount(text: Column) -> Column:
    """Stored playcount text as used by trending: decimal text truncated, else 0."""
    return F.coalesce(decimal_text_to_long(text), F.lit(0).cast("bigint"))


__all__ = [
    "BASE64_TEXT", "DECIMAL_TEXT", "REJECT_REASONS", "STATUS_OK", "WIRE_FIELDS",
    "decode_text", "json_kind", "certainly_object", "text_kind", "record_status", "wire_fields", "json_string", "json_long",
    "json_number", "json_double", "json_decimal", "event_columns", "typed_events", "with_wire_fields", "latency_ms",
    "stable_event_id", "decimal_playcount",
]
