"""Trending over stored events: windows, defaults, ties and history."""

import datetime as dt

import pytest

from encore.operators import trending as tr
from encore.schemas import EVENT_ITEMS

AS_OF = dt.datetime(2026, 7, 14, 21, 0, 0)


def _items(spark, rows):
    """Made-up stored items for the tests, from rows of (event_id,
    processed_at, timestamp, artist, track, playcount)."""
    full = [(eid, pa, ts, artist, track, None, None, pc, None, None, None, None, None)
            for eid, pa, ts, artist, track, pc in rows]
    return spark.createDataFrame(full, EVENT_ITEMS)


def _ago(minutes):
    return (AS_OF - dt.timedelta(minutes=minutes)).isoformat()


@pytest.fixture
def three_plays(spark):
    # Made-up plays for the test: naive timestamps, no processed_at; three
    # plays of one song within 4 minutes and one of another 12 minutes back.
    return _items(spark, [
        ("e1", None, _ago(0), "Mira Sol", "Tidal", "31"),
        ("e2", None, _ago(3), "Mira Sol", "Tidal", "4"),
        ("e3", None, _ago(4), "Mira Sol", "Tidal", "8"),
        ("e4", None, _ago(12), "The Kilns", "Ember", "19"),
    ])


def test_five_minute_window(spark, three_plays):
    rows = tr.trending_now(three_plays, as_of=AS_OF, window="5 minutes").collect()
    assert [(r.artist, r.track, r.play_count, r.window) for r in rows] == [
        ("Mira Sol", "Tidal", 43, "5_minutes")]


def test_fifteen_minute_window(spark, three_plays):
    rows = tr.trending_now(three_plays, as_of=AS_OF).collect()
    assert [(r.rank, r.track, r.play_count) for r in rows] == [(1, "Tidal", 43), (2, "Ember", 19)]
    assert rows[0].updated_at == "2026-07-14T22:00:00.000000+01:00"


def test_window_is_closed_at_both_ends(spark):
    us = dt.timedelta(microseconds=1)
    start = AS_OF - dt.timedelta(minutes=15)
    items = _items(spark, [
        ("in-start", None, start.isoformat(), "a", "t1", "1"),
        ("in-end", None, AS_OF.isoformat(), "a", "t2", "1"),
        ("out-before", None, (start - us).isoformat(), "a", "t3", "1"),
        ("out-after", None, (AS_OF + us).isoformat(), "a", "t4", "1"),
    ])
    got = {r.event_id for r in tr.events_in_window(items, as_of=AS_OF).collect()}
    assert got == {"in-start", "in-end"}


def test_processed_at_choice_and_no_fallback(spark):
    items = _items(spark, [
        ("empty", "", _ago(1), "a", "t", "1"),
        ("junk", "pending", _ago(1), "a", "t", "1"),
        ("none", None, None, "a", "t", "1"),
        ("proc", _ago(2), "junk", "a", "t", "1"),
    ])
    got = {r.event_id: r.source for r in tr.effective_times(items).collect()}
    assert got == {"empty": "timestamp", "proc": "processed_at"}


def test_defaults_and_ties(spark):
    items = _items(spark, [
        ("1", None, _ago(1), None, "x", "12.7"),
        ("2", None, _ago(1), "", "x", "abc"),
        ("3", None, _ago(1), " b", None, None),
        ("4", None, _ago(1), "b", "y", "12"),
        ("5", None, _ago(1), "a", "y", "12"),
    ])
    rows = [(r.rank, r.artist, r.track, r.play_count) for r in tr.trending_now(items, as_of=AS_OF).collect()]
    assert rows == [(1, "Unknown", "x", 12), (2, "a", "y", 12), (3, "b", "y", 12),
                    (4, "", "x", 0), (5, " b", "Unknown", 0)]


def test_history_equals_trending_at_each_minute(spark):
    rows = [(str(i), None, (AS_OF - dt.timedelta(seconds=37 * i)).isoformat(), f"a{i % 3}", f"t{i % 4}",
             str(i)) for i in range(60)]
    rows.append(("edge", None, (AS_OF - dt.timedelta(minutes=20)).isoformat(), "a9", "t9", "1000"))
    items = _items(spark, rows)
    history = tr.trending_history(items).collect()
    minutes = sorted({r.as_of for r in history})
    for m in minutes[::7]:
        want = [(r.rank, r.artist, r.track, r.play_count) for r in tr.trending_now(items, as_of=m).collect()]
        got = sorted((r.rank, r.artist, r.track, r.play_count) for r in history if r.as_of == m)
        assert got == want, m


def test_empty_table_gives_no_rows(spark):
    items = spark.createDataFrame([], EVENT_ITEMS)
    assert tr.trending_now(items).collect() == []
    assert tr.trending_history(items).collect() == []
