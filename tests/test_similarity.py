"""Similar artists and recommendations on made-up listeners."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest

from encore.operators import similarity as sm

SCHEMA = "listen_id long, username string, artist string, played_at timestamp"
START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def listens(spark, rows):
    """Rows of (username, artist, days after the start)."""
    return spark.createDataFrame([(k, u, a, None if d is None else START + timedelta(days=d)) for k, (u, a, d) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("block", [2, 1_000])
def test_similarity_equals_brute_force(spark, block):
    draw = random.Random(1)
    names = ["A", "a", " a", "é", "", *map(str, range(15))]
    rows = [(f"u{draw.randint(1, 12)}", draw.choice(names), 0) for _ in range(120)]
    rows += [("all", n, 0) for n in names] * 2 + [(None, "A", 0), ("u1", None, 0), ("u2", "2", None)]
    of = {n: {u for u, a, _ in rows if a == n and u is not None} for n in names}
    want = []
    for n in names:
        found = [(-len(of[n] & of[m]) / len(of[n] | of[m]), -len(of[n] & of[m]), m) for m in names if m != n and of[n] & of[m]]
        want += [(n, k, m, -s, -j) for k, (j, s, m) in enumerate(sorted(found)[:10], 1)]
    got = [tuple(r) for r in sm.similar_artists(listens(spark, rows), block=block).collect()]
    assert sorted(got) == sorted(want)
    assert sm.similar_artists(listens(spark, rows[:1])).count() == 0


def test_an_active_listener_is_spread_over_block_pairs(spark):
    """No key pairs more artists than two blocks hold."""
    rows = listens(spark, [("all", str(k), 0) for k in range(300)])
    pairs = sm.shared_listeners(sm.artist_listeners(rows), block=20)
    assert pairs.count() == 300 * 299 // 2
    assert "low" in pairs._jdf.queryExecution().toString() and "CartesianProduct" not in pairs._jdf.queryExecution().toString()


def test_no_join_lists_the_pairs_of_a_listener(spark):
    """Joins only look up names and numbers, a row for each that a listener played."""
    rows = listens(spark, [(u, str(k), 0) for u in "ab" for k in range(30)])
    for found in (sm.similar_artists(rows), sm.artist_recommendations(rows, START + timedelta(days=1))):
        joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
        assert joins and not any("username" in line for line in joins)


@pytest.mark.parametrize("many", [0, 9, 10**6])
def test_counts_of_shared_listeners(many):
    draw = random.Random(3)
    lists = [[draw.sample(range(12), draw.randint(0, 8)) for _ in range(40)] for _ in "lr"]
    want, got = np.zeros((12, 12), int), np.zeros((12, 12), np.int32)
    for left, right in zip(*lists):
        for a in left:
            for b in right:
                want[a, b] += 1
    sm._add_shared(got, *(pa.array(side, pa.list_(pa.int32())) for side in lists), many=many, rows=7)
    assert (got == want).all()


def test_recommendations_follow_the_listener(spark):
    draw = random.Random(2)
    rows = []
    for u in range(60):  # two tastes that share no artist, and one artist that all play
        own = [f"{'rock' if u % 2 else 'jazz'} {k:02}" for k in range(16)]
        rows += [(f"u{u:02}", a, draw.randint(0, 50)) for a in draw.sample(own, 8)] + [(f"u{u:02}", "hit", 1)]
        rows += [(f"u{u:02}", a, 70) for a in own]
    rows += [("new", "jazz 00", 69), ("everything", "hit", 1)] + [("everything", a, 2) for _, a, d in rows if d != 70]
    table = listens(spark, rows)
    cutoff = START + timedelta(days=60)
    before = {}
    for u, a, d in rows:
        if d < 60:
            before.setdefault(u, set()).add(a)
    artists, got = set().union(*before.values()), {}
    for r in sm.artist_recommendations(table, cutoff).orderBy("username", "rank").collect():
        got.setdefault(r.username, []).append((r.rank, r.artist, r.score))
    assert set(got) == {u for u in before if before[u] != artists}
    for u, found in got.items():
        names, scores = [a for _, a, _ in found], [s for *_, s in found]
        assert [r for r, *_ in found] == list(range(1, min(10, len(artists - before[u])) + 1))
        assert len(set(names)) == len(names) and not before[u] & set(names) and scores == sorted(scores, reverse=True)
        taste = "rock" if int(u[1:]) % 2 else "jazz"
        assert all(a.startswith(taste) for a in names[:len([a for a in artists - before[u] if a.startswith(taste)])])
    hits = {r["method"]: (r.listeners, r.hits) for r in sm.recommendation_hits(table, cutoff).collect()}
    assert hits["own plays"] == (60, 60) and 3 * hits["own plays"][1] >= hits["popularity"][1]
