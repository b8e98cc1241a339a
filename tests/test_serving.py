"""Serving: each snapshot section equals its own query; fallback; KPIs."""

import pytest
from pyspark.sql import functions as F

from encore.operators import leaderboards as lb
from encore.operators import serving as sv
from encore.operators import telemetry as tm
from encore.operators import trending as tr
from encore.schemas import EVENT_ITEMS
from encore.sources.listens import listens_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.01")
    return listens_table(spark, folder), spark.read.parquet(f"{folder}/event_items.parquet")


def test_snapshot_sections_equal_their_queries(spark, tables):
    listens, items = tables
    snap = sv.dashboard_snapshot(listens, items).first()
    for board in ("artist", "track", "album"):
        want = [(r["rank"], r[board], r.listen_count) for r in lb.top_listened(listens, board).collect()]
        assert [(e["rank"], e.name, e.listen_count) for e in snap[f"top_{board}s"]] == want
    trend = tr.trending_now(items).collect()
    assert [(e["rank"], e.artist, e.track, e.play_count) for e in snap.trending] == \
        [(r["rank"], r.artist, r.track, r.play_count) for r in trend]
    assert snap.updated_at == trend[0].updated_at
    lat = tm.latency_summary(items).first()
    assert (snap.average_latency_ms, snap.samples) == (lat.average_latency_ms, lat.samples)


def test_snapshot_of_empty_input(spark, tables):
    listens, _ = tables
    empty_items = spark.createDataFrame([], EVENT_ITEMS)
    snap = sv.dashboard_snapshot(listens.limit(0), empty_items).first()
    assert snap.top_artists == [] and snap.trending == []
    assert (snap.average_latency_ms, snap.samples, snap.updated_at) == (0.0, 0, None)


def test_fallback_uses_listens_only_without_events(spark, tables):
    listens, items = tables
    events_side = sv.top_artists_with_fallback(items, listens).collect()
    assert {r.source for r in events_side} == {"events"} and len(events_side) == 10
    empty_items = spark.createDataFrame([], EVENT_ITEMS)
    fallback = sv.top_artists_with_fallback(empty_items, listens).collect()
    assert {r.source for r in fallback} == {"listens"}
    assert [(r["rank"], r.artist, r["count"]) for r in fallback] == \
        [(r["rank"], r.artist, r.listen_count) for r in lb.top_artists(listens).collect()]


def test_latency_summary_cases(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (None,)], "latency_ms DOUBLE")
    assert tuple(tm.latency_summary(df).first()) == (10.0, 3)
    assert tuple(tm.latency_summary(df, skip_missing=True).first()) == (15.0, 2)
    assert tuple(tm.latency_summary(df.limit(0)).first()) == (0.0, 0)


def test_throughput_summary_example(spark):
    series = spark.createDataFrame([(float(v),) for v in (120, 450, 950, 1900, 4800, 9800)],
                                   "events_per_second DOUBLE")
    assert tuple(tm.throughput_summary(series).first()) == (9800.0, 3003, 6)
    assert tm.throughput_summary(series.limit(0)).collect() == []


def test_percentiles_within_rank_error(spark, tables):
    _, items = tables
    values = sorted(r.latency_ms for r in items.where(F.col("latency_ms").isNotNull()).collect())
    n = len(values)
    got = tm.latency_percentiles(items).first()
    assert got.samples == n
    for q, v in ((0.5, got.p50), (0.95, got.p95), (0.99, got.p99)):
        ideal = -(-int(q * n * 1000) // 1000)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - ideal) for r in ranks) <= 0.01 * n


def test_approx_kpis_within_five_percent(spark, tables):
    listens, items = tables
    got = tm.approx_kpis(listens, items).first()
    exact = {
        "listen_artists": listens.select("artist").where("artist IS NOT NULL").distinct().count(),
        "listen_tracks": listens.select("track").where("track IS NOT NULL").distinct().count(),
        "event_artists": items.select("artist").where("artist IS NOT NULL").distinct().count(),
        "event_tracks": items.select("track").where("track IS NOT NULL").distinct().count(),
    }
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, name


def test_artist_merge_keeps_both_sides(spark):
    # Made-up artists for the test.
    listens = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "artist STRING")
    items = spark.createDataFrame([("A", "5"), ("C", "x"), (None, "7")], "artist STRING, playcount STRING")
    got = sorted(tuple(r) for r in sv.serving_artist_merge(listens, items).collect())
    assert got == [("A", 2, 5), ("B", 1, 0), ("C", 0, 0)]


def test_artist_percentiles_within_rank_error(spark, tables):
    _, items = tables
    by_artist = {}
    for r in items.where("artist IS NOT NULL AND latency_ms IS NOT NULL").select("artist", "latency_ms").collect():
        by_artist.setdefault(r.artist, []).append(r.latency_ms)
    got = {r.artist: r for r in tm.artist_latency_percentiles(items).collect()}
    assert set(got) == set(by_artist)
    for artist, values in by_artist.items():
        values.sort()
        n = len(values)
        assert got[artist].samples == n
        for q, v in ((0.5, got[artist].p50), (0.95, got[artist].p95)):
            ideal = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - ideal) for r in ranks) <= max(1, 0.01 * n), (artist, q)
