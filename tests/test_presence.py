"""Peaks, distinct listeners, chart ranks, outliers and misspelled names on
made-up rows, against plain versions."""

import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from encore.operators import charts, presence, spelling, telemetry
from encore.plans import history
from encore.schemas import CHART_SNAPSHOTS, EVENT_ITEMS
from encore.sources.listens import listens_table
from tests.conftest import data_dir

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def utc(t):
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t


def test_peaks_equal_a_plain_sweep(spark):
    draw = random.Random(3)
    spans = [(START + timedelta(minutes=a), START + timedelta(minutes=a + draw.choice([0, 0, 5, 30, 60, 200]))) for a in draw.choices(range(0, 900, 5), k=150)]
    got = {utc(r.hour_start): (r.listeners, utc(r.peak_at)) for r in presence.peak_listeners(spark.createDataFrame(spans, "session_start timestamp, session_end timestamp")).collect()}
    want = {}
    for h in (START + k * HOUR for k in range(24)):
        at = {h, *(a for a, _ in spans if h <= a < h + HOUR)}
        most, first = max((sum(a <= t <= b for a, b in spans), -t.timestamp()) for t in at)
        if most:
            want[h] = most, datetime.fromtimestamp(-first, timezone.utc)
    assert got == want


def test_saved_summaries_answer_any_span_within_the_error(spark, scratch):
    folder = data_dir("sf0.01")
    near = lambda a, b: abs(a - b) <= max(1, 0.05 * b)
    rows = history.active_listeners(spark, folder, f"{scratch}/days").collect()
    plays = listens_table(spark, folder).where("username IS NOT NULL AND played_at IS NOT NULL")
    of = {}
    for r in plays.select(F.to_date("played_at").alias("d"), "username").distinct().collect():
        of.setdefault(r.d, set()).add(r.username)
    days = [min(of) + timedelta(k) for k in range((max(of) - min(of)).days + 1)]
    assert sorted(r.day for r in rows) == days
    exact = lambda last, n: len(set().union(*[of.get(last - timedelta(k), set()) for k in range(n)]))
    for r in rows:
        assert near(r.daily, exact(r.day, 1)) and near(r.weekly, exact(r.day, 7)) and near(r.monthly, exact(r.day, 30))
    saved = spark.read.parquet(f"{scratch}/days")
    assert saved.count() == len(of) and saved.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    assert near(presence.listeners_between(saved, days[10], days[99]).first()[0], exact(days[99], 90))
    assert presence.listeners_between(saved, date(2000, 1, 1), date(2000, 1, 2)).first()[0] == 0


def test_rank_at_play_equals_a_nested_loop(spark):
    draw = random.Random(4)
    entry = lambda a: None if a is None else {"name": "song", "artist": {"name": a}, "listeners": None, "playcount": None, "url": None}
    polls = [(k, START + timedelta(minutes=draw.randint(60, 3_000)), draw.choice([None, [], *[[draw.choice(["a", "b", "A", None]) for _ in range(4)]] * 5])) for k in range(60)]
    snapshots = spark.createDataFrame([(k, t, None if s is None else {"track": [entry(a) for a in s]}) for k, t, s in polls + polls[:9]], CHART_SNAPSHOTS)
    plays = [(k, draw.choice(["a", "b", "c", None]), "song", draw.choice([None, *[START + timedelta(minutes=draw.randint(0, 4_000))] * 9])) for k in range(400)]
    plays += [(1000 + k, "a", "song", t) for k, (_, t, _) in enumerate(polls)]
    table = spark.createDataFrame(plays + plays[:20], "listen_id long, artist string, track string, played_at timestamp")
    got = {r.listen_id: (r.snapshot_id, r.chart_rank) for r in charts.chart_rank_at_play(table, snapshots).collect()}
    for k, artist, _, t in plays:
        made = [(at, i, s) for i, at, s in polls if t and at <= t and s and any(s)]
        _, poll, songs = max(made, default=(None, None, []))
        assert got.pop(k) == (poll, songs.index(artist) + 1 if artist and artist in songs else None)
    assert not got


def test_names_one_edit_apart_equal_brute_force(spark):
    draw = random.Random(5)
    names = sorted({"".join(draw.choices("abé😀", k=draw.randint(1, 5))) for _ in range(250)})
    rows = [(n,) for n in names for _ in range(draw.randint(1, 3))] + [(None,)]
    plays = {n: rows.count((n,)) for n in names}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    want = {(a, b, plays[a], plays[b]) for a in names for b in names if one_edit(a, b) and (-plays[a], a) > (-plays[b], b)}
    got = [tuple(r) for r in spelling.misspelled_artists(spark.createDataFrame(rows, "artist string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_planted_outliers_are_found_and_a_calm_series_has_none(spark):
    def items(counts):
        """As many events in each hour, with a latency that follows the time of day."""
        rows = [(f"{h}-{k}", (START + h * HOUR).replace(tzinfo=None).isoformat(), *[None] * 7, 100.0 + h % 24, *[None] * 3) for h, n in enumerate(counts) for k in range(n)]
        return spark.createDataFrame(rows, EVENT_ITEMS)

    calm = [5 + h % 24 for h in range(24 * 6)]
    assert telemetry.telemetry_outliers(telemetry.hourly_metrics(items(calm))).count() == 0
    calm[30], calm[77] = 0, 90  # an outage and a burst
    found = telemetry.telemetry_outliers(telemetry.hourly_metrics(items(calm))).collect()
    assert {(r.metric, utc(r.hour_start), r.value) for r in found} == {("events", START + 30 * HOUR, 0.0), ("events", START + 77 * HOUR, 90.0)}
    assert telemetry.telemetry_outliers(telemetry.hourly_metrics(items([]))).count() == 0
