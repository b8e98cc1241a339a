"""Ingest, the direct log reads and the two sinks, on rows built here."""

import base64
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from encore.operators import ingest as ing
from encore.operators import log as lg
from encore.operators import audit as au
from encore.schemas import DELIVERIES, EVENT_ITEMS, STREAM_LOG
from encore.sinks import events as sk
from encore.sources.lake import lake_event_ids, lake_events, read_lake_files

T0 = dt.datetime(2026, 7, 14, 21, 0, 0)


def _b64(obj) -> str:
    raw = obj if isinstance(obj, bytes) else json.dumps(obj).encode()
    return base64.b64encode(raw).decode()


def _log(spark, rows):
    return spark.createDataFrame(rows, STREAM_LOG)


def test_valid_bad_and_partial_records(spark):
    # Made-up records for the test: one valid event, then bad base64 and a
    # partial object.
    valid = {"track": "Harbour Lights", "artist": "Ola Fenn", "listeners": 41, "playcount": 97,
             "timestamp": "2026-07-14T21:00:00Z"}
    log = _log(spark, [(0, 1, T0, "Ola Fenn", _b64(valid)),
                       (0, 2, T0, "x", "%%% no base64"),
                       (0, 3, T0, "x", _b64({"track": "Untitled 3"}))])
    events = ing.accepted_events(log, F.lit(T0).cast("timestamp")).orderBy("seq").collect()
    assert [(e.seq, e.artist, e.track, e.playcount, e.event_time) for e in events] == [
        (1, "Ola Fenn", "Harbour Lights", 97, T0), (3, None, "Untitled 3", None, None)]
    assert events[0].latency_ms is None and events[0].processed_at == T0
    assert events[0].event_id != events[1].event_id


def test_enrichment_replaces_payload_keys_and_keeps_unknown_ones(spark):
    sent = (T0 - dt.datetime(1970, 1, 1)).total_seconds() - 1.5
    payload = {"artist": "A", "event_id": "mine", "latency_ms": 1, "extra_key": [1, 2], "sent_time": sent}
    log = _log(spark, [(1, 9, T0, "A", _b64(payload)), (1, 10, T0, "A", _b64({"sent_time": "x"}))])
    rows = ing.accepted_events(log, F.lit(T0).cast("timestamp")).orderBy("seq").collect()
    assert rows[0].latency_ms == 1500.0 and rows[0].event_id != "mine"
    assert json.loads(rows[0].payload)["extra_key"] == [1, 2]
    assert rows[1].latency_ms is None and rows[1].sent_time is None


def test_escaped_and_plain_unicode_are_equal(spark):
    a = '{"artist": "Beyonc\\u00e9"}'.encode()
    b = '{"artist": "Beyoncé"}'.encode()
    log = _log(spark, [(0, 1, T0, "k", _b64(a)), (0, 2, T0, "k", _b64(b))])
    rows = ing.accepted_events(log, F.lit(T0).cast("timestamp")).collect()
    assert {r.artist for r in rows} == {"Beyoncé"}


def test_deliveries_unnest_and_report(spark):
    ok = _b64({"artist": "A"})
    rec = lambda shard, seq, data: (f"shardId-{shard:012d}:{seq}",
                                    None if data is None else (data, "A", str(seq), 1792287058.559))
    deliveries = spark.createDataFrame([
        (1, T0, [rec(0, 5, ok), rec(0, 6, "/w=="), rec(0, 7, None)]),
        (2, T0, [rec(0, 5, ok)]),
        (3, T0, []),
        (4, T0, None),
    ], DELIVERIES)
    flat = ing.unnest_deliveries(deliveries).orderBy("delivery_id", "position").collect()
    assert [(r.delivery_id, r.position, r.shard, r.seq) for r in flat] == [
        (1, 1, 0, 5), (1, 2, 0, 6), (1, 3, 0, 7), (2, 1, 0, 5)]
    assert flat[0].arrival_time == dt.datetime(2026, 10, 18, 1, 30, 58, 559000)
    assert flat[2].data is None and flat[2].arrival_time is None
    report = {r.outcome: r.records for r in ing.ingest_report(deliveries).collect()}
    assert report == {"stored": 2, "bad_utf8": 1, "missing_data": 1, "empty_delivery": 2}


def test_shard_heads_and_fallback(spark):
    recent = [(0, i, T0 + dt.timedelta(seconds=i), "a", _b64({"timestamp": "x"})) for i in range(100, 125)]
    old = [(1, i, T0 - dt.timedelta(hours=1, seconds=-i), "b", "x") for i in range(30)]
    older0 = [(0, i, T0 - dt.timedelta(hours=2), "a", "x") for i in range(5)]
    log = _log(spark, recent + old + older0)
    heads = lg.shard_heads(log, since=T0).collect()
    by_shard = {}
    for r in heads:
        by_shard.setdefault(r.shard, []).append((r.position, r.seq))
    assert sorted(by_shard[0]) == [(i + 1, 100 + i) for i in range(20)]
    assert sorted(by_shard[1]) == [(i + 1, i) for i in range(20)]


def test_latest_events_compare_instants_not_text(spark):
    # 01:10+00:00 is 20 minutes after 01:30+01:00, though it sorts lower as text.
    log = _log(spark, [
        (0, 1, T0, "a", _b64({"timestamp": "2026-10-25T01:30:00+01:00", "artist": "first"})),
        (0, 2, T0, "a", _b64({"timestamp": "2026-10-25T01:10:00+00:00", "artist": "second"})),
        (1, 3, T0, "b", _b64({"artist": "no time"})),
        (1, 4, T0, "b", "bad!"),
    ])
    assert [r.artist for r in lg.latest_events(log, k=20).collect()] == ["second", "first", "no time"]
    text_order = lg.latest_events_by_shard_heads(log, since=T0).collect()
    assert [r.artist for r in text_order] == ["first", "second", "no time"]
    assert text_order[-1].timestamp == ""


def _items(spark, rows):
    return spark.createDataFrame(rows, EVENT_ITEMS)


# Made-up stored items for the test: a full item, one with junk text and
# one processed later.
ITEM_ROWS = [
    ("e1", "2026-07-30T23:30:00", "2026-07-31T00:30:00+01:00", "A", "t", None, 5, "12.7", "1785450600.0",
     None, None, None, '{"k": 1}'),
    ("e2", "pending", None, None, None, None, None, "abc", "x", 3.5, "IE", "Like", None),
    ("e3", "2026-07-31T10:00:00", "2026-07-31T10:00:00Z", "A", "t", None, 5, "12.7", "1785450600.0",
     12.0, None, None, None),
]


def test_event_table_rerun_replaces(spark, scratch):
    items = _items(spark, ITEM_ROWS)
    for _ in range(2):
        sk.write_event_table(sk.typed_items(items), scratch)
    back = sk.read_event_table(spark, scratch).orderBy("event_id").collect()
    assert [r.event_id for r in back] == ["e1", "e2", "e3"]
    assert back[0].event_date == dt.date(2026, 7, 30) and back[0].playcount == 12
    assert back[1].processed_at is None and back[1].event_date is None and back[1].sent_time is None


def test_archive_dates_and_round_trip(spark, scratch):
    items = _items(spark, ITEM_ROWS)
    docs = sk.archive_docs(items)
    sk.write_event_lake(docs, scratch)
    back = {r.event_id: r for r in sk.read_event_lake_docs(spark, scratch).collect()}
    assert set(back) == {"e1", "e3"}
    assert (back["e1"].year, back["e1"].month, back["e1"].day) == ("2026", "07", "30")
    assert back["e1"].object_key == "events/2026/07/30/e1.json"
    doc = json.loads(back["e1"].doc)
    assert doc["latency_ms"] is None and doc["playcount"] == "12.7" and doc["extra"] == '{"k": 1}'
    assert "album" not in doc
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    assert os.path.isdir(os.path.join(local, "year=2026", "month=07", "day=30"))


def test_lake_files_and_reconcile(spark, scratch):
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(os.path.join(local, "events/2026/07/30"))
    body = {"event_id": "e1", "artist": "A", "playcount": 12.7, "listeners": "7", "latency_ms": None,
            "processed_at": "2026-07-30T23:30:00"}
    with open(os.path.join(local, "events/2026/07/30/e1.json"), "w") as f:
        json.dump(body, f, indent=4)
    events = read_lake_files(spark, scratch).collect()
    assert [(e.event_id, e.playcount, e.listeners, e.path_date) for e in events] == [
        ("e1", 12, 7, dt.date(2026, 7, 30))]
    objects = spark.createDataFrame([("k1", json.dumps(body)), ("k2", json.dumps({"event_id": "e9"}))],
                                    "object_key STRING, body STRING")
    table = _items(spark, ITEM_ROWS).select("event_id", "processed_at")
    got = {(r.event_id, r.in_table, r.in_lake) for r in au.sink_reconcile(table, lake_event_ids(objects)).collect()}
    assert got == {("e2", True, False), ("e3", True, False), ("e9", False, True)}
    lake = lake_events(objects).collect()
    assert {r.event_id for r in lake} == {"e1", "e9"}


def test_redelivered_items(spark):
    rows = [r for r in ITEM_ROWS] + [("e0", "2026-07-30T23:29:00", *ITEM_ROWS[0][2:])]
    got = au.redelivered_items(_items(spark, rows)).collect()
    assert [(r.copies, r.first_event_id, r.extra_playcount) for r in got] == [(2, "e0", 12)]


def test_landed_chart_responses(spark, scratch):
    from encore.operators.charts import chart_entries
    from encore.sources.charts import read_chart_snapshots
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(local)
    # Made-up chart responses for the test: one good poll, one failed poll.
    good = {"tracks": {"track": [{"name": f"T{i}", "artist": {"name": "A"}, "listeners": "5",
                                  "playcount": "n/a", "url": "u"} for i in range(12)]}}
    with open(os.path.join(local, "poll-1.json"), "w") as f:
        json.dump(good, f, indent=2)
    with open(os.path.join(local, "poll-2.json"), "w") as f:
        json.dump({"error": 8}, f)
    entries = chart_entries(read_chart_snapshots(spark, scratch)).collect()
    assert sorted(r["rank"] for r in entries) == list(range(1, 11))
    assert {(r.listeners, r.playcount) for r in entries} == {(5, None)}


def test_numbers_are_truncated_and_may_be_very_long(spark):
    # Made-up records for the test.
    texts = ['{"artist": "A", "playcount": 12.9999999}', '{"artist": "A", "playcount": -12.9999999}',
             '{"artist": "A", "playcount": 3, "other": %s}' % ("7" * 5_000)]
    log = _log(spark, [(0, k, T0, "k", _b64(t.encode())) for k, t in enumerate(texts)])
    rows = ing.accepted_events(log, F.lit(T0).cast("timestamp")).orderBy("seq").collect()
    assert [(r.artist, r.playcount) for r in rows] == [("A", 12), ("A", -12), ("A", 3)]


def test_archived_objects_are_parsed_once(spark):
    objects = spark.createDataFrame([("events/2026/08/02/x.json", "{}")], "object_key STRING, body STRING")
    plan = lake_events(objects)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_lag_percentiles_are_exact_in_small_groups(spark):
    # Made-up records for the test: delays of 1 to 20 seconds.
    rows = [(0, k, T0 + dt.timedelta(seconds=k), "k", _b64({"timestamp": "2026-07-14T21:00:00Z"})) for k in range(1, 21)]
    row = lg.shard_lag_percentiles(_log(spark, rows)).collect()
    assert [tuple(r) for r in row] == [(0, T0, 20, 10_000.0, 19_000.0)]


def test_an_unreadable_bound_is_an_error(spark):
    log = spark.createDataFrame([(0, 1, T0, "k", None)], STREAM_LOG)
    assert lg.replay_log(log, "2026-07-14").count() == 1 and lg.replay_log(log, "2026-07-15").count() == 0
    with pytest.raises(Exception, match="not an ISO instant"):
        lg.replay_log(log, "yesterday").collect()
