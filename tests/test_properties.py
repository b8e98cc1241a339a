"""Generated inputs against plain-Python statements of the same rules; each
batch of examples is one Spark job."""

import base64
import binascii
import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions import records as rc
from encore.functions import times as tm
from encore.functions import values as vl

DECIMAL = re.compile(r"[+-]?\d+(\.\d+)?")
BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?")


def _truncated(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = int(Decimal(text))
    return value if -2**63 <= value < 2**63 else None


def _base64_text(data):
    if not BASE64.fullmatch(data):
        return None
    try:
        raw = base64.b64decode(data + "=" * (-len(data) % 4))
    except binascii.Error:
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return None


numbers = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
    st.integers(min_value=-10**20, max_value=10**20).map(str),
    st.text(alphabet="0123456789.+-e ", max_size=8))


@settings(max_examples=5, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=200))
def test_decimal_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x STRING")
    got = [r.y for r in df.select(vl.decimal_text_to_long(F.col("x")).alias("y")).collect()]
    assert got == [_truncated(t) for t in texts]


payloads = st.one_of(
    st.binary(max_size=24).map(lambda b: base64.b64encode(b).decode()),
    st.binary(max_size=24).map(lambda b: base64.b64encode(b).decode().rstrip("=")),
    st.text(alphabet="ABCab01+/=-_!", max_size=12),
    st.text(max_size=12).map(lambda s: base64.b64encode(s.encode()).decode()))


@settings(max_examples=5, deadline=None)
@given(st.lists(payloads, min_size=1, max_size=200))
def test_base64_decoding_matches_python(spark, data):
    df = spark.createDataFrame([(d,) for d in data], "d STRING")
    got = [r.t for r in df.select(rc.decode_text(F.col("d")).alias("t")).collect()]
    assert got == [_base64_text(d) for d in data]


instants = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1))
offsets = st.sampled_from(["", "Z", "+01:00", "-05:30", "+00:00"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(instants, offsets, st.sampled_from(["T", " "])), min_size=1, max_size=100))
def test_iso_parsing_matches_python(spark, rows):
    texts = [t.isoformat(sep=sep) + off for t, off, sep in rows]
    df = spark.createDataFrame([(x,) for x in texts], "x STRING")
    got = [r.t for r in df.select(tm.parse_iso(F.col("x")).alias("t")).collect()]
    want = []
    for text in texts:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        want.append(value.astimezone(dt.timezone.utc).replace(tzinfo=None))
    assert got == want
