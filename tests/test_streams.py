"""Streams: equal to batch, and restarts that add nothing."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from encore.operators import ingest as ing
from encore.plans import streams
from encore.streaming import ingest as si
from encore.streaming import summaries as sm
from encore.streaming import windows as wn
from tests.conftest import data_dir

SCALE = "sf0.001"


@pytest.fixture
def tables(scratch):
    """A private copy of the small tables, so a test can add files to it."""
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    folder = os.path.join(local, "tables")
    os.makedirs(folder)
    for name in ("stream_log", "deliveries", "event_items", "chart_snapshots", "listens"):
        shutil.copyfile(os.path.join(data_dir(SCALE), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def _finish(q):
    q.awaitTermination()
    assert q.exception() is None


def test_log_ingest_equals_batch_and_restart_adds_nothing(spark, tables, scratch):
    sinks = si.IngestSinks.under(scratch + "/ingest")
    _finish(si.run_ingest(si.log_records_stream(spark, tables), sinks))
    first = si.read_ingested(spark, sinks)
    log = spark.read.parquet(f"{tables}/stream_log.parquet")
    batch = ing.accepted_events(log, F.current_timestamp())
    cols = ["event_id", "shard", "seq", "event_time", "artist", "track", "listeners", "playcount",
            "sent_time", "payload"]
    assert sorted(first.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    rejects = spark.read.parquet(sinks.rejects).count()
    assert first.count() + rejects == log.count()
    _finish(si.run_ingest(si.log_records_stream(spark, tables), sinks))
    assert si.read_ingested(spark, sinks).count() == first.count()
    assert spark.read.text(sinks.lake).count() == first.count()


def test_stop_between_the_two_writes_then_restart(spark, tables, scratch):
    sinks = si.IngestSinks.under(scratch + "/ingest")

    def stop(batch_id):
        raise RuntimeError("stopped between the table and archive writes")

    q = si.run_ingest(si.log_records_stream(spark, tables), sinks, between_writes=stop)
    with pytest.raises(Exception):
        q.awaitTermination()
    assert spark.read.parquet(sinks.table).count() > 0
    _finish(si.run_ingest(si.log_records_stream(spark, tables), sinks))
    table = si.read_ingested(spark, sinks)
    lake_ids = spark.read.text(sinks.lake).select(F.get_json_object("value", "$.event_id").alias("id"))
    assert table.count() == table.select("event_id").distinct().count()
    assert lake_ids.count() == lake_ids.distinct().count() == table.count()
    assert table.select("processed_at").distinct().count() == 1


def test_delivery_ingest_stores_each_position_once(spark, tables, scratch):
    out = streams.stream_ingest(spark, tables, root=scratch + "/deliveries")
    deliveries = spark.read.parquet(f"{tables}/deliveries.parquet")
    flat = ing.decode_records(ing.unnest_deliveries(deliveries))
    accepted_ids = flat.where(F.col("status") == "ok").select("event_source_id").distinct().count()
    assert out.count() == accepted_ids == out.select("shard", "seq").distinct().count()
    late = out.where(F.col("processed_at") < F.lit("2026-10-18").cast("timestamp")).count()
    assert late == 0


def test_new_files_are_picked_up_incrementally(spark, tables, scratch):
    sinks = si.IngestSinks.under(scratch + "/ingest")
    log = spark.read.parquet(f"{tables}/stream_log.parquet")
    log.where(F.col("shard") < 2).coalesce(1).write.parquet(f"{scratch}/part1")
    log.where(F.col("shard") >= 2).coalesce(1).write.parquet(f"{scratch}/part2")
    os.remove(os.path.join(tables, "stream_log.parquet"))
    shutil.copy(next(p for p in _files(f"{scratch}/part1")), os.path.join(tables, "stream_log-1.parquet"))
    _finish(si.run_ingest(si.log_records_stream(spark, tables), sinks))
    n1 = si.read_ingested(spark, sinks).count()
    shutil.copy(next(p for p in _files(f"{scratch}/part2")), os.path.join(tables, "stream_log-2.parquet"))
    _finish(si.run_ingest(si.log_records_stream(spark, tables), sinks))
    total = si.read_ingested(spark, sinks)
    assert n1 < total.count()
    assert total.count() == total.select("seq").distinct().count()


def _files(folder):
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    return [os.path.join(local, f) for f in os.listdir(local) if f.endswith(".parquet")]


def test_trending_windows_restart_emits_no_window_twice(spark, tables, scratch):
    out, ck = scratch + "/out", scratch + "/ck"
    _finish(wn.run_trending_windows(spark, tables, out, ck))
    first = spark.read.parquet(out).count()
    _finish(wn.run_trending_windows(spark, tables, out, ck))
    back = spark.read.parquet(out)
    assert back.count() == first
    assert back.select("window_start", "rank").distinct().count() == first


def test_publisher_keys_each_artist_to_one_shard(spark, tables, scratch):
    out = streams.chart_poll_publish(spark, tables, root=scratch + "/pub")
    stored = spark.read.parquet(scratch + "/pub/log")
    assert stored.groupBy("key").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0
    assert out.count() == out.select("snapshot_id", "rank").distinct().count()
    row = out.where(F.col("track").isNotNull()).first()
    parsed = out.sparkSession.createDataFrame([(row.data,)], "d STRING").select(
        F.from_json("d", "timestamp STRING, track STRING, artist STRING, listeners BIGINT, "
                         "playcount BIGINT, sent_time DOUBLE").alias("p")).first().p
    assert (parsed.timestamp, parsed.track, parsed.artist, parsed.listeners, parsed.playcount,
            parsed.sent_time) == (row.timestamp, row.track, row.artist, row.listeners, row.playcount,
                                  row.sent_time)


def test_incremental_refresh_equals_batch(spark, tables, scratch):
    from encore.operators import log as lg
    from encore.streaming import refresh as rf
    log = spark.read.parquet(f"{tables}/stream_log.parquet")
    log.where(F.col("shard") < 2).coalesce(1).write.parquet(f"{scratch}/part1")
    log.where(F.col("shard") >= 2).coalesce(1).write.parquet(f"{scratch}/part2")
    want = [tuple(r) for r in lg.latest_events(log).collect()]
    accepted = len(lg.decoded_events(log).collect())
    # Stored before the job starts; the last event is made up and recent enough to trend.
    items = spark.read.parquet(f"{tables}/event_items.parquet")
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    fresh = items.limit(1).withColumns({"processed_at": now, "artist": F.lit("Made Up"), "track": F.lit("Stored"), "playcount": F.lit(str(10**15))})
    stored = items.count() + 1
    items.unionByName(fresh).coalesce(1).write.parquet(f"{scratch}/items")
    shutil.copy(_files(f"{scratch}/items")[0], os.path.join(tables, "event_items.parquet"))
    os.remove(os.path.join(tables, "stream_log.parquet"))
    out, ck = f"{scratch}/views", f"{scratch}/ck"
    for part in ("part1", "part2"):
        shutil.copy(_files(f"{scratch}/{part}")[0], os.path.join(tables, f"stream_log-{part}.parquet"))
        _finish(rf.run_refresh(spark, tables, out, ck, available_now=True))
    got = [tuple(r) for r in spark.read.parquet(f"{out}/views/latest_events").orderBy("rank").collect()]
    assert got == want
    snap = spark.read.parquet(f"{out}/views/dashboard_snapshot").first()
    assert snap.samples == accepted + stored and len(snap.top_artists) == 10
    assert spark.read.parquet(f"{out}/refreshes").select("batch_id").distinct().count() == 2
    # Both batches lie within the window, so all accepted events count, after the stored one.
    trend = [tuple(r) for r in spark.read.parquet(f"{out}/views/trending_now").orderBy("rank").collect()]
    name = lambda c: F.coalesce(F.col(c), F.lit("Unknown"))
    sums = (spark.read.parquet(f"{out}/events").groupBy(name("artist").alias("artist"), name("track").alias("track"))
            .agg(F.sum(F.coalesce("playcount", F.lit(0))).alias("n")))
    assert [r[1:] for r in trend] == [("Made Up", "Stored", 10**15)] + [
        tuple(r) for r in sums.orderBy(F.desc("n"), "artist", "track").limit(4).collect()]


def _parts(spark, tables, name, order):
    """Replace a table by a folder of two part files, sorted by a column."""
    rows = spark.read.parquet(f"{tables}/{name}.parquet")
    staged = f"{tables}/staged-{name}"
    rows.repartitionByRange(2, order).write.parquet(staged)
    os.remove(os.path.join(tables, f"{name}.parquet"))
    return sorted(_files(staged))


@pytest.mark.parametrize("name, order, run", [
    ("deliveries", "received_at", streams.stream_ingest), ("chart_snapshots", "fetched_at", streams.chart_poll_publish),
    ("event_items", "event_id", streams.telemetry_stream), ("stream_log", "seq", streams.log_ingest)])
def test_a_table_may_be_a_folder_of_part_files(spark, tables, scratch, name, order, run):
    want = run(spark, tables, root=f"{scratch}/file").count()
    folder = os.path.join(tables, f"{name}.parquet")
    parts = _parts(spark, tables, name, order)
    os.makedirs(folder)
    for p in parts:
        shutil.copy(p, folder)
    assert run(spark, tables, root=f"{scratch}/folder").count() == want > 0


@pytest.mark.parametrize("newest_first", [False, True])
def test_each_position_is_stored_once_whatever_the_order(spark, tables, scratch, newest_first):
    flat = ing.decode_records(ing.unnest_deliveries(spark.read.parquet(f"{tables}/deliveries.parquet")))
    want = {(r.shard, r.seq) for r in flat.where("status = 'ok'").select("shard", "seq").distinct().collect()}
    parts = _parts(spark, tables, "deliveries", "received_at")
    parts += [parts[0]]  # the oldest deliveries once more, after all others
    for n, part in enumerate(reversed(parts) if newest_first else parts):
        shutil.copy(part, os.path.join(tables, f"deliveries-{n}.parquet"))
        stored = streams.stream_ingest(spark, tables, root=f"{scratch}/out")
    got = [(r.shard, r.seq) for r in stored.select("shard", "seq").collect()]
    assert len(got) == len(want) and set(got) == want
    assert spark.read.text(f"{scratch}/out/event_lake").count() == len(want)


def test_late_snapshots_are_published_and_a_restart_adds_nothing(spark, tables, scratch):
    want = streams.chart_poll_publish(spark, tables, root=f"{scratch}/one").count()
    for n, part in enumerate(reversed(_parts(spark, tables, "chart_snapshots", "fetched_at"))):
        shutil.copy(part, os.path.join(tables, f"chart_snapshots-{n}.parquet"))
        assert streams.chart_poll_publish(spark, tables, root=f"{scratch}/two").count() <= want
    assert streams.chart_poll_publish(spark, tables, root=f"{scratch}/two").count() == want


def test_files_do_not_grow_with_the_number_of_events(spark, tables, scratch):
    """Sequence numbers lie far apart; the stored positions still fill a few files a day."""
    stored = streams.stream_ingest(spark, tables, root=f"{scratch}/out")
    far = stored.select(F.count_distinct(F.floor(F.col("seq") / 1_000_000)).alias("n")).first().n
    files = spark.read.parquet(f"{scratch}/out/positions").select(F.input_file_name()).distinct().count()
    assert far > 100 and files <= 2 * 15


@pytest.mark.parametrize("newest_first", [False, True])
def test_late_polls_correct_the_moves_they_change(spark, tables, scratch, newest_first):
    want = sorted(map(str, streams.chart_moves_stream(spark, tables, root=f"{scratch}/one").collect()))
    rows = spark.read.parquet(f"{tables}/chart_snapshots.parquet")
    mixed = rows.repartition(3, "snapshot_id")
    mixed.write.parquet(f"{scratch}/mixed")
    os.remove(os.path.join(tables, "chart_snapshots.parquet"))
    parts = sorted(_files(f"{scratch}/mixed"), reverse=newest_first)
    for n, part in enumerate([*parts, parts[0]]):  # the first polls once more
        shutil.copy(part, os.path.join(tables, f"chart_snapshots-{n}.parquet"))
        got = streams.chart_moves_stream(spark, tables, root=f"{scratch}/two")
    assert len(want) > 20 and sorted(map(str, got.collect())) == want


def test_a_replayed_batch_of_polls_replaces_its_moves(spark, tables, scratch):
    from encore.streaming import moves
    rows = spark.read.parquet(f"{tables}/chart_snapshots.parquet")
    write = moves.move_writer(f"{scratch}/polls", f"{scratch}/moves")
    odd, even = rows.where("snapshot_id % 2 = 1"), rows.where("snapshot_id % 2 = 0")
    for batch_id, batch in [(0, odd), (1, even), (1, even), (2, odd)]:
        write(batch, batch_id)
    want = streams.chart_moves_stream(spark, tables, root=f"{scratch}/once")
    assert sorted(map(str, moves.read_moves(spark, scratch).collect())) == sorted(map(str, want.collect()))


def test_many_polls_are_compared_in_several_tasks(spark, tables, scratch, monkeypatch):
    from encore.streaming import moves
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")  # it would merge the few rows of this test
    try:
        for name, polls in (("whole", 10**6), ("split", 1)):
            monkeypatch.setattr(moves, "POLLS_PER_TASK", polls)
            moves.move_writer(f"{scratch}/{name}/polls", f"{scratch}/{name}/moves")(spark.read.parquet(f"{tables}/chart_snapshots.parquet"), 0)
    finally:
        spark.conf.set(merge, before)
    assert len(_files(f"{scratch}/whole/moves/batch_id=0")) == 1 < len(_files(f"{scratch}/split/moves/batch_id=0"))
    whole, split = (sorted(map(str, moves.read_moves(spark, f"{scratch}/{name}").collect())) for name in ("whole", "split"))
    assert whole == split and len(whole) > 20


def test_song_summaries_of_fixed_size_keep_their_bound(spark, tables, scratch):
    # Made-up events: song n is heard about 5000 / n times, 2,000 songs, of which 192 are followed.
    heard = (spark.range(1, 2001).select(F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), (5000 / F.col("id")).cast("int")))).alias("n"), "id")
             .select(F.lit("a").alias("artist"), F.concat(F.lit("song "), "id").alias("track"),
                     F.timestamp_seconds(F.lit(1_790_000_000) + F.pmod(F.xxhash64("id", "n"), F.lit(7200))).alias("effective_time")))
    true = {r.track: r.n for r in heard.groupBy("track").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = sm.busiest_songs(sm.song_summaries(heard, "10 minutes", 192), "365 days", 200, 192).collect()
    assert got[0].track == "song 1" and 0 < got[0].most_off < 600
    assert all(abs(r.events - true[r.track]) <= r.most_off for r in got)
    assert {t for t, n in true.items() if n > 2 * got[0].most_off} <= {r.track for r in got}


def test_daily_charts_from_summaries_equal_plain_counts(spark, tables, scratch):
    from encore.operators import trending as tr
    got = streams.busiest_songs_stream(spark, tables, scratch + "/songs")
    closed = spark.read.parquet(f"{scratch}/songs/summaries").select(F.max("start")).first()[0]
    items = tr.clean_fields(tr.with_effective_time(spark.read.parquet(f"{tables}/event_items.parquet")))
    plain = (items.where(F.date_trunc("hour", "effective_time") <= F.lit(closed))
             .groupBy(F.date_trunc("day", "effective_time").alias("d"), "artist", "track").agg(F.count(F.lit(1)).alias("n")))
    want = {(r.d, r.artist, r.track): r.n for r in plain.collect()}
    rows = got.collect()
    assert rows and all(want[r.period_start, r.artist, r.track] == r.events and r.most_off == 0 for r in rows)
    for day in {r.period_start for r in rows}:
        counts = sorted((n for (d, *_), n in want.items() if d == day), reverse=True)[:5]
        assert [r.events for r in sorted(rows, key=lambda r: r.rank) if r.period_start == day] == counts
