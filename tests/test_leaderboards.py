"""Batch leaderboards: grouping, ranking, CSV round trip and the reader."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.operators import leaderboards as lb
from encore.operators.ranking import complete_rank
from encore.sinks.results import read_result, write_boards, write_result
from encore.sources.listens import read_listens, to_listens
from tests.conftest import data_dir

# Made-up listen rows: odd names, nulls, a title shared by two artists.
ROWS = [
    (1, "u1", "Beyoncé", "Say \"Hi\", ok", "NA"),
    (2, "u1", "Beyoncé", "Say \"Hi\", ok", None),
    (3, "u2", " X", "1979", "  spaced"),
    (4, "u2", "X", "1979", None),
    (5, "u3", None, "Line\nbreak", "Album, with comma"),
    (6, "u3", "x", None, ""),
]
SCHEMA = "listen_id BIGINT, Username STRING, Artist STRING, Track STRING, Album STRING"


@pytest.fixture
def listens(spark):
    return to_listens(spark.createDataFrame(ROWS, SCHEMA))


def test_required_columns_fail_without_a_job(spark):
    df = spark.createDataFrame([(1, "a", "b", "c")], "listen_id BIGINT, artist STRING, Track STRING, Album STRING")
    before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    with pytest.raises(ValueError, match="Artist.*available columns"):
        to_listens(df)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == before


def test_boards_group_exact_values_and_break_ties(spark, listens):
    boards = lb.batch_leaderboards(listens).collect()
    artist = [(r.name, r.listen_count, r.rank) for r in boards if r.board == "artist"]
    assert artist == [("Beyoncé", 2, 1), (" X", 1, 2), ("X", 1, 3), ("x", 1, 4), (None, 1, 5)]
    track = {(r.name, r.listen_count) for r in boards if r.board == "track"}
    assert ("1979", 2) in track and (None, 1) in track
    for board in ("artist", "track", "album"):
        assert sum(r.listen_count for r in boards if r.board == board) == len(ROWS)


def test_complete_rank_matches_a_sorted_list(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 37).alias("k"), F.col("id").cast("string").alias("name"))
    ranked = complete_rank(df, [F.col("k").desc(), F.col("name").asc()]).collect()
    want = sorted(((r.k, r.name) for r in ranked), key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.k, r.name) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, 5001))


def test_boards_survive_the_csv_round_trip(spark, listens, scratch):
    boards = lb.batch_leaderboards(listens)
    write_boards(boards, scratch)
    for board in ("artist", "track", "album"):
        back = (spark.read.schema("name STRING, listen_count BIGINT").options(
            header="true", escape='"', nullValue="\\N", multiLine="true")
            .csv(f"{scratch}/board={board}").collect())
        want = Counter((r.name, r.listen_count) for r in boards.where(F.col("board") == board).collect())
        assert Counter((r.name, r.listen_count) for r in back) == want


def test_listens_csv_reader_keeps_text(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_result(df, scratch)
    back = read_listens(spark, scratch, fmt="csv").collect()
    assert Counter((r.artist, r.track, r.album) for r in back) == Counter(r[2:] for r in ROWS)


def test_reader_skips_bad_lines_and_needs_csv(spark, scratch):
    df = spark.createDataFrame([(f"a{i}", 100 - i) for i in range(15)], "artist STRING, listen_count BIGINT")
    write_result(df.repartition(3), scratch)
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    with open(os.path.join(local, "part-bad.csv"), "w") as f:
        f.write("artist,listen_count\nshort\nz,1000,extra\ny,2.5\n")
    with open(os.path.join(local, "notes.txt"), "w") as f:
        f.write("w,5000\n")
    got = [(r["rank"], r.artist, r.listen_count) for r in read_result(spark, scratch).collect()]
    assert got == [(i + 1, f"a{i}", 100 - i) for i in range(10)]
    empty = scratch + "-empty"
    os.makedirs(empty[len("file:"):] if empty.startswith("file:") else empty)
    with pytest.raises(FileNotFoundError):
        read_result(spark, empty)


def test_heavy_hitters_bounds(spark):
    listens = to_listens(spark.read.parquet(f"{data_dir('sf0.01')}/listens.parquet")).repartition(6)
    n = listens.count()
    exact = {r.artist: r["count"] for r in listens.groupBy("artist").count().collect()}
    got = {r.artist: r.est_count for r in lb.heavy_hitters(listens).collect()}
    for artist, c in exact.items():
        if c > 0.01 * n:
            assert artist in got
        if c < 0.005 * n:
            assert artist not in got
    assert all(est == exact[a] for a, est in got.items())


def test_heavy_hitters_keep_a_null_group(spark):
    # Made-up listens for the test: a null artist holds a third of the rows.
    rows = [("a",)] * 40 + [(None,)] * 40 + [("b",)] * 30 + [(f"x{i}",) for i in range(10)]
    got = [(r["rank"], r.artist, r.est_count)
           for r in lb.heavy_hitters(spark.createDataFrame(rows, "artist STRING"), support=0.05).collect()]
    assert got == [(1, "a", 40), (2, None, 40), (3, "b", 30)]


def test_display_labels(spark, listens):
    rows = lb.leaderboard_display(listens).collect()
    assert {r.board for r in rows} == {"track", "album"}
    assert all(r.count_text == f"{r.listen_count:,}" for r in rows)
