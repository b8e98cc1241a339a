"""Reports over the listen history on small made-up rows."""

from datetime import datetime, timedelta, timezone

from encore.operators import audit, charts, history

SCHEMA = "listen_id long, username string, artist string, track string, album string, played_at timestamp"
MIDNIGHT = datetime(2026, 3, 9, tzinfo=timezone.utc)  # a Monday


def listens(spark, rows):
    """Rows of (id, username, artist, minutes after midnight)."""
    at = [None if m is None else MIDNIGHT + timedelta(minutes=m) for *_, m in rows]
    return spark.createDataFrame([(i, u, a, "song", None, t) for (i, u, a, _), t in zip(rows, at)], SCHEMA)


def test_sessions_run_past_midnight_and_end_after_the_gap(spark):
    rows = [(1, "u", "a", -10), (2, "u", "b", 10), (3, "u", None, 40), (3, "u", None, 40), (4, "u", "b", 40),
            (5, "u", "a", 71), (6, "v", "a", 20), (7, None, "a", 20), (8, "u", "a", None)]
    rows += [(100 + k, "w", "a", 25 * k) for k in range(150)]  # two and a half days without a pause
    got = {(r.username, r.plays, r.artists): r.session_end - r.session_start
           for r in history.listening_sessions(listens(spark, rows)).collect()}
    assert got == {("u", 4, 2): timedelta(minutes=50), ("u", 1, 1): timedelta(0), ("v", 1, 1): timedelta(0),
                   ("w", 150, 1): timedelta(minutes=25 * 149)}
    assert history.listening_sessions(listens(spark, rows).limit(0)).count() == 0


def test_weekly_chart_looks_back_one_calendar_week(spark):
    week = 7 * 24 * 60
    rows = [(1, "u", "a", -1), (2, "u", "a", 0), (3, "u", "b", 0), (4, "u", "b", 5), (4, "u", "b", 5), (5, "u", "b", 3 * week)]
    got = [tuple(r)[1:] for r in history.weekly_song_chart(listens(spark, rows)).orderBy("week_start", "rank").collect()]
    assert got == [(1, "a", "song", 1, None, 1, 1), (1, "b", "song", 2, None, 1, 1), (2, "a", "song", 1, 1, 1, 2),
                   (1, "b", "song", 1, None, 1, 2)]


def test_clean_history_uses_the_most_frequent_spelling(spark):
    names = ["Ab c", " Ab c ", "AB C", "ab  c", "É", "é", "E", " ", "", None]
    rows = [(k, "u", a, k) for k, a in enumerate(names)]
    clean = history.clean_listens(listens(spark, rows + rows[2:3] * 5))
    got = [r.artist for r in clean.orderBy("listen_id").collect()]
    assert got == ["Ab c", "Ab c", "Ab c", "ab  c", "É", "É", "E", None, None, None]


def test_recap_of_a_year(spark):
    day = 24 * 60
    rows = [(k, "u", a, m) for k, (a, m) in enumerate([("b", 0), ("b", 5), ("a", day), (None, 2 * day), ("a", 9 * day), ("c", 30 * day)])]
    rows += [(90, "u", "a", -100 * day), (91, None, "a", 0), (92, "u", "a", None)]  # another year; no listener; no time
    got = {(r.username, r.year): r for r in history.listener_recap(listens(spark, rows), k=2).collect()}
    assert set(got) == {("u", 2026), ("u", 2025)}
    r = got["u", 2026]
    assert (r.plays, r.artists, r.busiest_month, r.longest_streak) == (6, 3, 3, 3)
    assert [tuple(a) for a in r.top_artists] == [("a", 2), ("b", 2)]
    assert [tuple(s) for s in r.top_songs] == [("a", "song", 2), ("b", "song", 2)]
    silent = history.listener_recap(listens(spark, [(1, "u", None, 0)])).first()
    assert (silent.artists, silent.top_artists, silent.top_songs) == (0, [], [])


def test_song_gains_come_from_the_growth_of_totals(spark):
    schema = ("snapshot_id long, fetched_at timestamp, "
              "tracks struct<track: array<struct<name: string, artist: struct<name: string>, playcount: string>>>")
    polls = [(0, {"x": "100", "y": "7"}), (60, {"x": "130", "y": "n/a"}), (1500, {"x": "125", "y": "9"}), (1560, {"x": "150", None: "5"}), (3000, {"x": "150"})]
    rows = [(k, MIDNIGHT + timedelta(minutes=m), ([(name, ("a",), n) for name, n in songs.items()] + [None],)) for k, (m, songs) in enumerate(polls)]
    want = [(9, 1, "x", 30), (10, 1, "x", 20), (10, 2, "y", 2)]
    for given in (rows, rows + rows[:2] + [(9, MIDNIGHT + timedelta(minutes=4000), None)]):
        got = charts.daily_song_gains(spark.createDataFrame(given, schema)).orderBy("day", "rank").collect()
        assert [(r.day.day, r.rank, r.track, r.plays_gained) for r in got] == want


def test_records_without_an_intact_copy(spark):
    log = spark.createDataFrame([(0, k, MIDNIGHT, "key", d) for k, d in enumerate(["a", "b", "c", None, "e"])],
                                "shard int, seq long, arrival_time timestamp, key string, data string")
    schema = "Records array<struct<eventID: string, kinesis: struct<data: string>>>"
    copies = [(0, ("a",)), (0, None), (1, None), (1, None), (2, ("C",)), (2, None), (3, (None,)), (77, ("z",))]
    sent = [([(f"shardId-000000000000:{seq}", payload)],) for seq, payload in copies] + [(None,), ([],)]
    lost = lambda rows: {r.seq: (r.copies, r.reason) for r in audit.undelivered_records(log, spark.createDataFrame(rows, schema)).collect()}
    assert lost(sent) == {1: (2, "without_payload"), 2: (2, "altered"), 4: (0, "never_delivered")}
    assert lost(sent + [([("shardId-000000000000:2", ("c",))],)]) == {1: (2, "without_payload"), 4: (0, "never_delivered")}
