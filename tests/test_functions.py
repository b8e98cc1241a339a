"""Column expressions on small rows built here, odd values included."""

import base64
import datetime as dt

from pyspark.sql import functions as F

from encore.functions import records as rc
from encore.functions import times as tm
from encore.functions import values as vl

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="x STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_parse_iso_forms(spark):
    cases = {
        "2026-10-20T13:45:12.123456+01:00": dt.datetime(2026, 10, 20, 12, 45, 12, 123456),
        "2026-10-20T13:45:12Z": dt.datetime(2026, 10, 20, 13, 45, 12),
        "2026-10-20T13:45:12": dt.datetime(2026, 10, 20, 13, 45, 12),
        "2026-10-20 13:45": dt.datetime(2026, 10, 20, 13, 45),
        "2026-10-20": dt.datetime(2026, 10, 20),
        "2026-10-20T13:45:12.5-02:30": dt.datetime(2026, 10, 20, 16, 15, 12, 500000),
        "20261020T134512": None,
        "2026-02-30": None,
        "yesterday": None,
        "": None,
        "2026-10-20T13:45:12.1234567": None,
        "2026-10-20T24:00": None,
        "2026-10-20\n": None,
        "2026-10-20T13:45+01:00": dt.datetime(2026, 10, 20, 12, 45),
        "2026-10-20T13:45Z": dt.datetime(2026, 10, 20, 13, 45),
    }
    rows = spark.createDataFrame([(k,) for k in cases], "x STRING").select(
        "x", tm.parse_iso(F.col("x")).alias("t")).collect()
    got = {r["x"]: r["t"] for r in rows}
    for text, want in cases.items():
        assert got[text] == want, text


def test_local_iso_across_the_dublin_switch(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 10, 25, 0, 30),), (dt.datetime(2026, 10, 25, 1, 10),),
                                (dt.datetime(2026, 7, 30, 23, 30, 0, 5),)], "t TIMESTAMP")
    got = [r[0] for r in df.select(tm.local_iso(F.col("t"))).collect()]
    assert got == ["2026-10-25T01:30:00.000000+01:00", "2026-10-25T01:10:00.000000+00:00",
                   "2026-07-31T00:30:00.000005+01:00"]
    times = [r[0] for r in df.select(tm.local_time(F.col("t"))).collect()]
    assert times == ["01:30:00", "01:10:00", "00:30:00"]


def test_local_iso_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, tm.local_iso, dt.datetime(2026, 10, 20, 12, 0, tzinfo=UTC), "x TIMESTAMP")
        parsed = _one(spark, tm.parse_iso, "2026-10-20T12:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "2026-10-20T13:00:00.000000+01:00"
    assert parsed.astimezone(UTC) == dt.datetime(2026, 10, 20, 12, 0, tzinfo=UTC)


def test_decimal_text(spark):
    cases = {"12": 12, "12.7": 12, "-12.7": -12, "+3": 3, "-0.5": 0, "abc": None, "": None, None: None,
             " 12": None, "12\n": None, "1e3": None, "12.": None, "99999999999999999999": None}
    rows = spark.createDataFrame([(k,) for k in cases], "x STRING").select(
        "x", vl.decimal_text_to_long(F.col("x")).alias("y")).collect()
    assert {r["x"]: r["y"] for r in rows} == cases


def test_digits_only_counters(spark):
    cases = {"123": 123, "": None, "n/a": None, None: None, "-1": None, "1.5": None}
    rows = spark.createDataFrame([(k,) for k in cases], "x STRING").select(
        "x", vl.digits_to_long(F.col("x")).alias("y")).collect()
    assert {r["x"]: r["y"] for r in rows} == cases


def test_labels(spark):
    assert _one(spark, lambda c: vl.short_label(c, 15, 13), "Enjoy the Silence (Depeche Mode)") == "Enjoy the Sil..."
    assert _one(spark, lambda c: vl.short_label(c, 18, 15), "Short (Live)") == "Short"
    assert _one(spark, lambda c: vl.short_label(c, 15, 13), "Ñandú Ñandú Ñandú") == "Ñandú Ñandú Ñ..."
    assert _one(spark, lambda c: vl.short_label(c, 15, 13), None) is None
    assert _one(spark, vl.with_commas, 1234567, "x BIGINT") == "1,234,567"


def test_event_class_is_case_sensitive(spark):
    cases = {"Skip": "skip", "Like": "like", "like": "play", "Add to Playlist": "playlist",
             "Purchase": "purchase", "Stream Play": "play", "Skip Like": "skip"}
    rows = spark.createDataFrame([(k,) for k in cases], "x STRING").select(
        "x", vl.event_class(F.col("x")).alias("y")).collect()
    assert {r["x"]: r["y"] for r in rows} == cases


def _b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


def test_record_status(spark):
    # Made-up records for the test, one per way a record can fail.
    cases = [
        (None, "missing_data"),
        ("not-valid-base64!", "bad_base64"),
        ("QQ=A", "bad_base64"),
        ("/w==", "bad_utf8"),
        (_b64(b"{bad"), "bad_json"),
        (_b64(b'{"a": 1} trailing'), "bad_json"),
        (_b64(b"{'a': 1}"), "bad_json"),
        (_b64(b'{"a": NaN}'), "bad_json"),
        (_b64(b"[1]"), "not_object"),
        (_b64(b"5"), "not_object"),
        (_b64(b"null"), "not_object"),
        (_b64(b"{}"), "ok"),
        (_b64(b'{"a": 1, "a": 2}'), "ok"),
        (_b64(b'{"track": "ok"}').rstrip("="), "ok"),
        (_b64('{"artist": "Beyoncé"}'.encode()), "ok"),
    ]
    df = spark.createDataFrame(cases, "data STRING, want STRING")
    text = rc.decode_text(F.col("data"))
    for kind in (rc.json_kind, rc.text_kind):
        out = df.select("want", rc.record_status(F.col("data"), text, kind(text)).alias("got")).collect()
        assert [(r["want"], r["got"]) for r in out] == [(w, w) for _, w in cases]


def test_jvm_certified_objects_are_valid_json(spark):
    # Made-up texts for the test: valid and invalid JSON in many shapes.
    texts = ['{"a":"x\ty"}', '{"a":01}', '{"a":1,}', '{"a":1 /*c*/}', "{a:1}", '{"a":+1}', '{"a":.5}',
             '{"a":NaN}', '{"a":1}x', '{"a":1}}', '{"a":1}]', '{"a":1} {"b":2}', '{"a":1},{"b":2}',
             ' {"a":1}\n', '{"a":1e5}', '{"a":true}', '{"a":[1,2,]}', '{"":1}', '{"a":1}   ',
             "{'a':1}", '{"a":1}//x', '{"a":1,"a":2}', '[{"a":1}]', '{"a":"\\ud800"}']
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    rows = df.select("t", rc.certainly_object(F.col("t")).alias("c"), rc.text_kind(F.col("t")).alias("k"),
                     rc.json_kind(F.col("t")).alias("p")).collect()
    for r in rows:
        assert r.k == r.p, r.t
        if r.c:
            assert r.p == "object", r.t


def test_json_fields(spark):
    # Made-up wire objects for the test.
    rows = [
        ('{"artist": "A", "playcount": "12", "listeners": 12.7, "sent_time": "x"}', "A", 12, 12, None),
        ('{"artist": 5, "playcount": 12.9, "listeners": "abc", "sent_time": 1792287058.5}', None, 12, None, 1792287058.5),
        ('{"artist": "\\u00e9", "playcount": true, "sent_time": "1.5e3"}', "é", None, None, 1500.0),
        ('{"artist": "B", "artist": "C", "playcount": -3.5}', "C", -3, None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "text STRING")
    w = rc.wire_fields(F.col("text"))
    got = df.select(rc.json_string(w["artist"]), rc.json_long(w["playcount"]),
                    rc.json_long(w["listeners"]), rc.json_double(w["sent_time"])).collect()
    assert [tuple(r) for r in got] == [r[1:] for r in rows]


def test_latency_is_rounded_half_up_on_exact_values(spark):
    df = spark.createDataFrame([("1000.000005",), ("1000.5",), ("x",)], "s STRING").select(
        rc.latency_ms(F.timestamp_micros(F.lit(1_000_000_000)), vl.numeric_text_to_decimal(F.col("s"))).alias("l"))
    assert [r["l"] for r in df.collect()] == [-0.01, -500.0, None]


def test_event_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([(0, 1), (0, 2), (1, 1), (0, 1)], "shard INT, seq BIGINT")
    ids = [r[0] for r in df.select(rc.stable_event_id(F.col("shard"), F.col("seq"))).collect()]
    assert ids[0] == ids[3] and len(set(ids)) == 3
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_buckets_and_minutes(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 10, 20, 12, 0, 59, 999999),),
                                (dt.datetime(2026, 10, 20, 12, 1),)], "t TIMESTAMP")
    got = df.select(tm.bucket_start(F.col("t"), 60), tm.minute_ceiling(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [
        (dt.datetime(2026, 10, 20, 12, 0), dt.datetime(2026, 10, 20, 12, 1)),
        (dt.datetime(2026, 10, 20, 12, 1), dt.datetime(2026, 10, 20, 12, 1))]


def test_json_nested_too_deeply_for_the_parser_keeps_its_kind(spark):
    deep = lambda inner: "[" * 200_000 + inner + "]" * 200_000
    cases = {deep(""): "other", '{"a": ' + deep('{"b": [1, -2.5e3, "\\u00e9"], "c": {}}') + "} \n": "object", deep("") + "]": "invalid",
             "[" * 200_000: "invalid", deep('{"b" 1}'): "invalid", deep("1,"): "invalid", deep("01"): "invalid", deep("") + " x": "invalid"}
    rows = spark.createDataFrame([(t, k) for t, k in cases.items()], "t string, k string")
    assert [r.got for r in rows.select(rc.json_kind("t").alias("got")).collect()] == list(cases.values())
